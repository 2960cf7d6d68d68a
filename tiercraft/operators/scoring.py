"""Rule-based and blended developer scores.

The rule score (0 to 1) is computed per row. The blended score (0 to 100) combines a model's predicted tier with the
row's percentile ranks, so it also depends on the other rows in the batch. Both weight the same five dimensions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.functions.features import execution_quality, recency_score
from tiercraft.functions.languages import language_count
from tiercraft.functions.numeric import (
    clamp,
    double_array,
    round_half_even,
    total,
    round_for_comparison,
)
from tiercraft.functions.tiers import (
    ALL_TIERS,
    has_probabilities,
    argmax_tier,
    tier_from_score,
    tier_groups,
    tier_name,
    weighted_mean,
)
from tiercraft.operators.ranks import percentile_ranks
from tiercraft.operators.reshape import nullify_non_finite, fill_missing_groups
from tiercraft.schema import (
    COHORT,
    PROBABILITIES,
    PROFILE_FLAGS,
    PROFILE_TYPES,
    ROW_ID,
    TIER_NAMES,
    TIERS,
)

DIMENSION_WEIGHTS = {
    "work_dim": 0.3,
    "skill_dim": 0.25,
    "execution_dim": 0.2,
    "thinking_dim": 0.15,
    "growth_dim": 0.1,
}
# The features whose percentile ranks make up each dimension of the blended score.
DIMENSION_FEATURES = {
    "work_dim": (
        "log_total_commits",
        "commit_velocity",
        "log_pull_requests_merged",
        "recency_score",
    ),
    "skill_dim": (
        "language_entropy",
        "language_count",
        "framework_count",
        "tech_diversity",
    ),
    "execution_dim": (
        "execution_quality",
        "has_tests_pct",
        "consistency_score",
        "quality_volume_ratio",
    ),
    "thinking_dim": ("impact_weight", "profile_completeness", "collab_index"),
    "growth_dim": ("growth_momentum", "consistency_index", "recent_activity_ratio"),
}
RANKED_FEATURES = tuple(name for names in DIMENSION_FEATURES.values() for name in names)
# Minimum and maximum tier allowed for each boundary cohort.
COHORT_TIER_RANGES = {"boundary_0_1": (0, 1), "boundary_1_2": (1, 2)}
# The blended score is a weighted average of a row's percentile score and the midpoint of its tier.
TIER_MIDPOINTS = (16.5, 46.5, 83.0)
STANDING_WEIGHT, MIDPOINT_WEIGHT = 0.65, 0.35
VOTE_WEIGHTS = {"gbm": 3, "mlp": 2, "svm": 2}
CONFIDENCE_THRESHOLD = 0.8

PREDICTION_COLUMNS = (
    "tier",
    "tier_name",
    "confidence",
    "prob_beginner",
    "prob_intermediate",
    "prob_expert",
)


def _weighted_dimension_sum() -> Column:
    return total(weight * F.col(name) for name, weight in DIMENSION_WEIGHTS.items())


def _clean_signal(name: str) -> Column:
    """Return a rule input as a double, replacing nulls and negative counts with 0."""
    return F.expr(
        f"coalesce({name}, 0D)"
        if PROFILE_TYPES[name] == "double"
        else f"greatest({name}, 0D)"
    )


def _rule_dimensions() -> dict[str, Column]:
    commits = _clean_signal("total_commits")
    work = (
        0.3 * F.log1p(commits) / 10
        + 0.2 * F.log1p(_clean_signal("stars_received")) / 8
        + 0.2 * F.log1p(_clean_signal("pull_requests_merged")) / 7
        + 0.15 * F.log1p(_clean_signal("issues_closed")) / 7
        + 0.15 * recency_score(_clean_signal("commits_last_90d"), commits)
    )
    skill = (
        _clean_signal("language_entropy") / 3 * 0.5
        + language_count("languages_used") / 15 * 0.3
        + _clean_signal("framework_count") / 10 * 0.2
    )
    thinking = _clean_signal("languages_per_repo_avg") / 4 * 0.4 + 0.15 * total(
        map(_clean_signal, PROFILE_FLAGS)
    )
    growth = (
        0.5
        + _clean_signal("commit_trend_slope") / 10
        - _clean_signal("activity_decay_lambda") / 2
    )
    return {
        "work_dim": clamp(work, 0.0, 1.0),
        "skill_dim": clamp(skill, 0.0, 1.0),
        "execution_dim": execution_quality(
            *map(_clean_signal, ("has_tests_pct", "has_readme_pct", "has_ci_pct"))
        ),
        "thinking_dim": clamp(thinking, 0.0, 1.0),
        "growth_dim": clamp(growth, 0.0, 1.0),
    }


def rule_scores(
    profiles: DataFrame, keys: Sequence[str] = (ROW_ID,), unrounded: bool = False
) -> DataFrame:
    """Return ``keys``, the five rule dimensions, their weighted ``score`` and the tier.

    The tier is always derived from the score rounded to four decimals.
    """
    score = clamp(_weighted_dimension_sum(), 0.0, 1.0)
    tier = score_tier = tier_from_score(round_half_even(score, 4))
    if COHORT in profiles.columns:
        for cohort, (min_tier, max_tier) in COHORT_TIER_RANGES.items():
            tier = F.when(
                F.col(COHORT) == cohort, clamp(score_tier, min_tier, max_tier)
            ).otherwise(tier)
    return (
        nullify_non_finite(profiles)
        .withColumns(_rule_dimensions())
        .withColumns(
            {"score": score if unrounded else round_half_even(score, 4), "tier": tier}
        )
        .select(
            *keys,
            *DIMENSION_WEIGHTS,
            "score",
            "tier",
            tier_name("tier").alias("tier_name"),
        )
    )


def with_score_changes(scores: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Add ``previous_tier`` and ``score_change`` since each key's previous date; both are null on its first date."""
    window = Window.partitionBy(key_col).orderBy(date_col)
    change = F.col("score") - F.lag("score").over(window)
    return scores.withColumns(
        {"previous_tier": F.lag("tier").over(window), "score_change": change}
    )


def rule_tier_summary(scores: DataFrame) -> DataFrame:
    """Aggregate ``rule_scores`` into developer count, mean score and mean execution quality for all three tiers."""
    report = scores.groupBy("tier").agg(
        F.count("*").alias("n_developers"),
        F.avg("score").alias("mean_score"),
        F.avg("execution_dim").alias("mean_execution_quality"),
    )
    tiers = fill_missing_groups(
        report, zip(TIERS, TIER_NAMES), "tier int, tier_name string"
    )
    return tiers.fillna(0, ["n_developers"])


def format_predictions(
    probabilities: DataFrame, keys: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Return ``keys`` and ``PREDICTION_COLUMNS``. The tier is derived from the unrounded probabilities."""
    tier = argmax_tier()
    rounded = [
        round_half_even(value, 3)
        for value in (F.greatest(*PROBABILITIES), *map(F.col, PROBABILITIES))
    ]
    return probabilities.select(*keys, tier, tier_name(tier), *rounded).toDF(
        *keys, *PREDICTION_COLUMNS
    )


def soft_vote(
    outputs: DataFrame, weights: Mapping[str, float] = VOTE_WEIGHTS
) -> DataFrame:
    """Compute the weighted mean of logged probabilities for rows scored by every ensemble member."""
    member_outputs = outputs.where(
        F.col("model_name").isin(*weights) & has_probabilities()
    )
    model_filters = [F.col("model_name") == name for name in weights]
    mean_probabilities = [
        weighted_mean(
            [F.max(F.when(cond, F.col(p))) for cond in model_filters],
            list(weights.values()),
        ).alias(p)
        for p in PROBABILITIES
    ]
    return (
        member_outputs.groupBy(ROW_ID)
        .agg(*mean_probabilities)
        .dropna()
        .withColumn("predicted", argmax_tier())
    )


def percentile_dimensions(
    matrix: DataFrame,
    ranker: Callable[[DataFrame, Sequence[str]], DataFrame] = percentile_ranks,
) -> DataFrame:
    """Compute the five dimensions as mean percentile ranks within ``matrix``, and their weighted ``raw_score``."""
    ranks = ranker(
        matrix.withColumns(
            {name: round_for_comparison(F.col(name)) for name in RANKED_FEATURES}
        ),
        RANKED_FEATURES,
    )
    dimensions = {
        dimension: total(F.col(f"rank_{name}") for name in names) / len(names)
        for dimension, names in DIMENSION_FEATURES.items()
    }
    return ranks.withColumns(dimensions).select(
        ROW_ID, *dimensions, _weighted_dimension_sum().alias("raw_score")
    )


def blended_scores(
    batch: DataFrame, leading_cols: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Return ``leading_cols``, the blended ``score`` (0 to 100) and ``PREDICTION_COLUMNS``.

    ``leading_cols`` may include any batch column, the five dimensions and ``raw_score``. ``batch`` must contain
    ``row_id``, ``RANKED_FEATURES`` and the probabilities. It is scanned several times, so it should be materialized.
    """
    passthrough_cols = [
        name for name in batch.columns if name == ROW_ID or name in leading_cols
    ]
    midpoint = F.get(double_array(TIER_MIDPOINTS), "tier")
    blend = STANDING_WEIGHT * (F.col("raw_score") * 100) + MIDPOINT_WEIGHT * midpoint
    return (
        percentile_dimensions(batch)
        .join(format_predictions(batch, passthrough_cols), ROW_ID)
        .select(
            *leading_cols,
            round_half_even(clamp(blend, 0.0, 100.0), 1).alias("score"),
            *PREDICTION_COLUMNS,
        )
    )


def dimension_points() -> list[Column]:
    """Return each percentile dimension's contribution to the blended score as ``<dimension>_points``."""
    return [
        (100 * STANDING_WEIGHT * weight * F.col(name)).alias(
            name.replace("_dim", "_points")
        )
        for name, weight in DIMENSION_WEIGHTS.items()
    ]


def score_summary(scores: DataFrame) -> DataFrame:
    """Compute summary statistics of ``blended_scores``, overall and for each non-empty tier."""
    report = (
        scores.withColumn("group_name", F.explode(tier_groups("tier")))
        .groupBy("group_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.avg("score").alias("mean_score"),
            F.avg("confidence").alias("mean_confidence"),
            (
                F.count_if(F.col("confidence") > CONFIDENCE_THRESHOLD) / F.count("*")
            ).alias("confident_share"),
        )
    )
    return (
        fill_missing_groups(
            report, [(name,) for name in (ALL_TIERS, *TIER_NAMES)], "group_name string"
        )
        .where(F.isnotnull("n_rows") | (F.col("group_name") == ALL_TIERS))
        .fillna(0, ["n_rows"])
    )


def score_by_confidence(scores: DataFrame) -> DataFrame:
    """Count ``blended_scores`` rows by tier, score and confidence (both already rounded) for a scatter plot."""
    return scores.groupBy("tier", "tier_name", "score", "confidence").agg(
        F.count("*").alias("n_rows")
    )
