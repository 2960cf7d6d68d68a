"""Column expressions for the engineered features. Results are not rounded.

Arguments are double columns. A null operand, a zero divisor or an undefined logarithm returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercraft.functions.numeric import clamp


def commit_velocity(commits: Column, years: Column) -> Column:
    """Return the number of commits per active week."""
    return F.try_divide(commits, years * 52 + 1)


def recency_score(recent_commits: Column, commits: Column) -> Column:
    """Return the fraction of all commits made in the last 90 days."""
    return F.try_divide(recent_commits, commits + 1)


def repos_per_year(repos: Column, years: Column) -> Column:
    """Return the number of repositories created per active year."""
    return F.try_divide(repos, years + 1)


def pr_merge_rate(pull_requests: Column, issues: Column) -> Column:
    """Return merged pull requests as a fraction of merged pull requests plus closed issues."""
    return F.try_divide(pull_requests, pull_requests + issues + 1)


def execution_quality(tests: Column, readme: Column, ci: Column) -> Column:
    """Return the weighted average of the fractions of repositories with tests, a README and CI."""
    return 0.4 * tests + 0.3 * readme + 0.3 * ci


def impact_weight(stars: Column, repos: Column) -> Column:
    """Return the product of the log-scaled star and repository counts."""
    return F.log1p(stars) * F.log1p(repos)


def growth_momentum(slope: Column, years: Column) -> Column:
    """Return the commit trend slope normalized by active years."""
    return F.try_divide(slope, years + 1)


def consistency_index(decay: Column) -> Column:
    """Return a score that is 1 for steady activity and decreases as the absolute decay rate increases."""
    return 1 / (1 + F.abs(decay))


def tech_diversity(entropy: Column, frameworks: Column) -> Column:
    """Return language entropy discounted for low framework counts, clamped to [0, 3]."""
    return clamp(F.try_divide(entropy * frameworks, frameworks + 3), 0.0, 3.0)


def quality_volume_ratio(
    tests: Column, readme: Column, ci: Column, commits: Column
) -> Column:
    """Return the ratio of execution quality to log-scaled commit volume, clamped to [0, 5]."""
    return clamp(
        F.try_divide(
            execution_quality(tests, readme, ci), F.log1p(commits) / 10 + 0.01
        ),
        0.0,
        5.0,
    )


def collab_index(pull_requests: Column, issues: Column, repos: Column) -> Column:
    """Return the ratio of pull requests plus issues to owned repositories (both log-scaled), clamped to [0, 5]."""
    return clamp(
        F.try_divide(F.log1p(pull_requests + issues), F.log1p(repos + 1)), 0.0, 5.0
    )


def recent_activity_ratio(
    recent_commits: Column, commits: Column, years: Column
) -> Column:
    """Return the ratio of commits in the last quarter to the quarterly average, clamped to [0, 10]."""
    quarters = years * 4
    commits_per_quarter = commits / F.when(quarters < 1, 1.0).otherwise(quarters)
    return clamp(F.try_divide(recent_commits, commits_per_quarter + 1), 0.0, 10.0)
