"""Aggregate accounts, repositories and the event feed into one row of signals per developer.

Bot accounts can heavily skew the feed. Events are therefore shuffled by ``event_id``, and all per-account
metrics use partial aggregation; accounts are joined one-to-one only after aggregating.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.functions.languages import NO_LANGUAGE, entropy_of_counts
from tiercraft.functions.numeric import sum_counts
from tiercraft.schema import PROFILE_COLUMNS

ACCOUNT = "account_id"
AS_OF_DATE = "as_of_date"
RECENT_DAYS = 90
TREND_MONTHS = 12
CONSISTENCY_WEEKS = 52
# Maps each total column to the event kind it counts.
WORK_EVENT_KINDS = {
    "total_commits": "commit",
    "pull_requests_merged": "pr_merged",
    "issues_closed": "issue_closed",
}
# Maps each profile flag to its source text column in the accounts table.
FLAG_SOURCES = {
    "has_bio": "bio_text",
    "has_company": "company_name",
    "has_location": "location_text",
    "has_blog": "blog_url",
}


def activity_rollup(
    accounts: DataFrame, events: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute work totals, recent activity and mean commit message length from the events before ``as_of``."""
    return join_signals_to_accounts(
        accounts,
        _deduplicate_events(events, as_of).groupBy(ACCOUNT).agg(*_work_totals()),
    )


def commit_trend(accounts: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Count commits in each of the twelve full months before ``as_of``, and add their slope and decay rate."""
    start = dt.date(as_of.year - 1, as_of.month, 1)
    monthly = (
        _deduplicate_events(_commits_since(events, start), as_of)
        .groupBy(ACCOUNT)
        .agg(_monthly_commits(as_of))
    )
    return with_trend(join_signals_to_accounts(accounts, monthly))


def commit_consistency(
    accounts: DataFrame, events: DataFrame, as_of: dt.date
) -> DataFrame:
    """Score how evenly each account's commits are distributed over the last 52 weeks, from 0 to 1.

    ``consistency_score`` is Jain's fairness index of the weekly counts: 1 for the same number every week,
    ``k / n`` for equal counts in ``k`` of ``n`` weeks, and 0 without commits. It does not depend on volume. A
    newer account is scored on the weeks since it was created, or since its first commit if that is earlier.
    """
    commits = _deduplicate_events(
        _commits_since(events, as_of - dt.timedelta(weeks=CONSISTENCY_WEEKS)), as_of
    )
    weekly_counts = commits.groupBy(
        ACCOUNT, F.ceil(F.col("days_ago") / 7).alias("weeks_ago")
    ).count()
    commit_stats = weekly_counts.groupBy(ACCOUNT).agg(
        F.sum("count").alias("n_commits"),
        F.count("*").cast("int").alias("active_weeks"),
        F.sum(F.col("count") ** 2).alias("squares"),
        F.max("weeks_ago").alias("earliest"),
    )
    age_weeks = F.least(F.ceil(_age_in_days(as_of) / 7), F.lit(CONSISTENCY_WEEKS))
    fairness = F.col("n_commits") ** 2 / (F.col("observed_weeks") * F.col("squares"))
    return (
        accounts.join(commit_stats, ACCOUNT, "left")
        .withColumn("observed_weeks", F.greatest(age_weeks, "earliest").cast("int"))
        .select(
            ACCOUNT,
            "n_commits",
            "active_weeks",
            "observed_weeks",
            fairness.alias("consistency_score"),
        )
        .fillna(0)
    )


def repo_rollup(accounts: DataFrame, repos: DataFrame) -> DataFrame:
    """Aggregate stars, quality indicators, fork ratio and framework count over each account's repositories."""
    return join_signals_to_accounts(accounts, _repo_signals(repos))


def language_rollup(accounts: DataFrame, repos: DataFrame) -> DataFrame:
    """Compute each account's language count, entropy and primary language, weighting languages by repository count."""
    return join_signals_to_accounts(accounts, _language_signals(repos))


def profiles_from_activity(
    accounts: DataFrame, repos: DataFrame, events: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return ``account_id`` and every profile column derivable from raw activity, scanning the events once."""
    account_signals = accounts.select(
        ACCOUNT,
        F.col("login").alias("developer_id"),
        *_profile_flags(),
        _age_in_days(as_of).alias("account_age_days"),
        (_age_in_days(as_of) / 365).alias("years_active"),
    )
    event_signals = (
        _deduplicate_events(events, as_of)
        .groupBy(ACCOUNT)
        .agg(*_work_totals(), _monthly_commits(as_of))
    )
    for signals in (event_signals, _repo_signals(repos), _language_signals(repos)):
        account_signals = account_signals.join(signals, ACCOUNT, "left")
    profiles = with_trend(_fill_inactive_defaults(account_signals))
    return profiles.select(
        ACCOUNT, *[name for name in PROFILE_COLUMNS if name in profiles.columns]
    )


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all first-of-month dates between ``start`` and ``end``, inclusive."""
    days = (
        dt.date(year, month, 1)
        for year in range(start.year, end.year + 1)
        for month in range(1, 13)
    )
    return [day for day in days if start <= day <= end]


def profile_history(
    accounts: DataFrame, repos: DataFrame, events: DataFrame, dates: Sequence[dt.date]
) -> DataFrame:
    """Compute point-in-time rule score inputs for each account and each ``as_of_date`` after its creation.

    Each snapshot includes only earlier events and repositories. The feed is scanned once and pre-aggregated to a few
    rows per account and month, which then contribute to every later snapshot.
    """
    join_keys = [ACCOUNT, AS_OF_DATE]
    all_dates = F.lit(list(dates))

    def dates_after(time_col: str) -> Column:
        return F.filter(
            all_dates, lambda date: F.col(time_col) < date.cast("timestamp_ntz")
        )

    def explode_dates(df: DataFrame) -> DataFrame:
        return df.withColumn(AS_OF_DATE, F.explode(dates_after("created_at")))

    # A month's events can be aggregated together if they fall on the same side of every snapshot and recency cutoff.
    ages = [F.col("days_ago") - (max(dates) - date).days for date in dates]
    age_bucket = sum(
        (age > 0).cast("int") + (age > RECENT_DAYS).cast("int") for age in ages
    )
    counts = [
        F.count_if(f"is_{kind}").alias(name) for name, kind in WORK_EVENT_KINDS.items()
    ]
    buckets = _deduplicate_events(events, max(dates)).groupBy(
        ACCOUNT, "month_no", age_bucket.alias("standing")
    )
    buckets = buckets.agg(
        F.date_sub(F.lit(max(dates)), F.min("days_ago")).alias("day"), *counts
    )

    def sum_commits_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("total_commits")).otherwise(0))

    months_ago = F.year(AS_OF_DATE) * 12 + F.month(AS_OF_DATE) - F.col("month_no")
    snapshot_buckets = buckets.withColumn(AS_OF_DATE, F.explode(dates_after("day")))
    event_signals = snapshot_buckets.groupBy(*join_keys).agg(
        *(F.sum(name).alias(name) for name in WORK_EVENT_KINDS),
        sum_commits_if(F.datediff(AS_OF_DATE, "day") <= RECENT_DAYS).alias(
            "commits_last_90d"
        ),
        F.array(
            *(sum_commits_if(months_ago == lag) for lag in range(TREND_MONTHS, 0, -1))
        ).alias("monthly_commits"),
    )
    snapshots = explode_dates(accounts).select(*join_keys, *_profile_flags())
    repos = explode_dates(repos)
    for signals in (
        event_signals,
        _repo_signals(repos, join_keys),
        _language_signals(repos, join_keys),
    ):
        snapshots = snapshots.join(signals, join_keys, "left")
    return with_trend(_fill_inactive_defaults(snapshots))


def _profile_flags() -> list[Column]:
    return [
        (F.trim(source) != "").cast("int").alias(flag)
        for flag, source in FLAG_SOURCES.items()
    ]


def join_signals_to_accounts(accounts: DataFrame, signals: DataFrame) -> DataFrame:
    """Left join signals to accounts, filling missing values with the defaults for an inactive account."""
    return _fill_inactive_defaults(
        accounts.select(ACCOUNT).join(signals, ACCOUNT, "left")
    )


def _fill_inactive_defaults(df: DataFrame) -> DataFrame:
    string_defaults = {"languages_used": "", "primary_language": NO_LANGUAGE}
    return df.fillna(0).fillna(
        {
            name: default
            for name, default in string_defaults.items()
            if name in df.columns
        }
    )


def start_of_day(day: dt.date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _days_before(as_of: dt.date, time_col: str) -> Column:
    return F.datediff(start_of_day(as_of), time_col)


def _age_in_days(as_of: dt.date) -> Column:
    return F.greatest(_days_before(as_of, "created_at"), F.lit(0))


def _commits_since(events: DataFrame, start: dt.date) -> DataFrame:
    return events.where(
        (F.col("event_kind") == "commit")
        & (F.col("occurred_at") >= start_of_day(start))
    )


def _deduplicate_events(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Deduplicate the events before ``as_of``. String columns are reduced to flags and lengths before the shuffle."""
    return (
        events.where(
            F.isnotnull(ACCOUNT) & (F.col("occurred_at") < start_of_day(as_of))
        )
        .select(
            "event_id",
            ACCOUNT,
            "repo_id",
            *[
                (F.col("event_kind") == kind).alias(f"is_{kind}")
                for kind in WORK_EVENT_KINDS.values()
            ],
            _days_before(as_of, "occurred_at").alias("days_ago"),
            (F.year("occurred_at") * 12 + F.month("occurred_at")).alias("month_no"),
            F.length("commit_message").alias("message_length"),
        )
        .dropDuplicates(["event_id"])
    )


def _work_totals() -> list[Column]:
    # Count distinct recent days with a bitmap of 64-bit words to avoid a second distinct aggregation.
    day_count_exprs = [
        f"bit_count(bit_or(if(days_ago <= {RECENT_DAYS} AND days_ago DIV 64 = {word}, 1L << days_ago % 64, 0L)))"
        for word in range(RECENT_DAYS // 64 + 1)
    ]
    return [
        F.count_if("is_commit").alias("total_commits"),
        F.expr(f"count_if(is_commit AND days_ago <= {RECENT_DAYS})").alias(
            "commits_last_90d"
        ),
        F.count_if("is_pr_merged").alias("pull_requests_merged"),
        F.count_if("is_issue_closed").alias("issues_closed"),
        F.expr(" + ".join(day_count_exprs)).cast("bigint").alias("active_days_last_90"),
        F.count_distinct("repo_id").alias("repos_touched"),
        F.expr("avg(if(is_commit, message_length, NULL))").alias(
            "commit_message_avg_len"
        ),
    ]


def _monthly_commits(as_of: dt.date) -> Column:
    end = as_of.year * 12 + as_of.month
    counts = [
        F.expr(f"count_if(is_commit AND month_no = {month})")
        for month in range(end - TREND_MONTHS, end)
    ]
    return F.array(*counts).alias("monthly_commits")


def with_trend(df: DataFrame) -> DataFrame:
    """Add the least-squares slope of the monthly counts, and the decay rate between their two halves."""
    half = TREND_MONTHS // 2
    midpoint = (TREND_MONTHS - 1) / 2
    cross_products = F.transform(
        "monthly_commits", lambda count, month: (month - midpoint) * count
    )
    sum_squares = sum((month - midpoint) ** 2 for month in range(TREND_MONTHS))
    old, recent = (
        sum_counts(F.slice("monthly_commits", start, half)) for start in (1, half + 1)
    )
    zero_counts = F.array_repeat(F.lit(0).cast("bigint"), TREND_MONTHS)
    return df.withColumn(
        "monthly_commits", F.coalesce("monthly_commits", zero_counts)
    ).withColumns(
        {
            "commit_trend_slope": F.aggregate(
                cross_products, F.lit(0.0), lambda acc, x: acc + x
            )
            / sum_squares,
            "old_commits": old,
            "recent_commits": recent,
            "activity_decay_lambda": (0.0 - F.log((recent + 1) / (old + 1))) / half,
        }
    )


def _explode_repo_names(repos: DataFrame, array_col: str) -> DataFrame:
    """Explode each owned repository into one row per distinct array element, plus a row with a null ``name``.

    The null row represents the repository, so one scan and aggregation give both per-repository and per-name metrics.
    """
    names = F.array_distinct(
        F.array_prepend(F.coalesce(array_col, F.array()), F.lit(None).cast("string"))
    )
    owned_repos = repos.where(F.isnotnull("owner_id")).withColumnRenamed(
        "owner_id", ACCOUNT
    )
    return owned_repos.withColumn("name", F.explode(names))


def _repo_signals(repos: DataFrame, keys: Sequence[str] = (ACCOUNT,)) -> DataFrame:
    def per_repo(value: Column | str) -> Column:
        return F.when(F.isnull("name"), F.zeroifnull(value))

    def repo_fraction(flag: str) -> Column:
        return F.avg(per_repo(F.col(flag).cast("int")))

    return (
        _explode_repo_names(
            repos.withColumn("description_length", F.length("repo_description")),
            "framework_names",
        )
        .groupBy(*keys)
        .agg(
            F.count_if(F.isnull("name")).alias("total_repos"),
            F.sum(per_repo("stars")).alias("stars_received"),
            repo_fraction("has_readme").alias("has_readme_pct"),
            repo_fraction("has_tests").alias("has_tests_pct"),
            repo_fraction("has_ci").alias("has_ci_pct"),
            repo_fraction("is_fork").alias("fork_to_original_ratio"),
            F.avg(per_repo("description_length")).alias("avg_repo_description_len"),
            F.count_distinct("name").cast("int").alias("framework_count"),
        )
    )


def _language_signals(repos: DataFrame, keys: Sequence[str] = (ACCOUNT,)) -> DataFrame:
    # The collected list has one entry per distinct language, the same as ``languages_used`` in the output.
    is_language = F.isnotnull("name")
    account_languages = (
        _explode_repo_names(repos, "language_names")
        .groupBy(*keys, "name")
        .agg(F.count("*").alias("weight"))
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_language, F.struct("name", "weight")))
            ).alias("languages"),
            F.sum(F.when(is_language, F.col("weight"))).alias("n_uses"),
            F.sum(F.when(~is_language, F.col("weight"))).alias("n_repos"),
        )
    )
    names = F.col("languages.name")
    weights = F.col("languages.weight")
    return account_languages.select(
        *keys,
        F.size(names).alias("language_count"),
        F.array_join(names, ",").alias("languages_used"),
        F.get(
            names, F.array_position(weights, F.array_max(weights)).cast("int") - 1
        ).alias("primary_language"),
        entropy_of_counts(weights, F.col("n_uses")).alias("language_entropy"),
        (F.col("n_uses") / F.col("n_repos")).alias("languages_per_repo_avg"),
    )
