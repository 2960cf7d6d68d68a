"""Scores and tiers derived from rules, percentile ranks and logged model probabilities."""

from pyspark.sql import DataFrame, SparkSession

from tiercraft.functions.tiers import has_probabilities
from tiercraft.operators import ranks, scoring
from tiercraft.operators.features import build_extended_matrix
from tiercraft.operators.reshape import repartition_if_small
from tiercraft.schema import ROW_ID
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_profiles, read_table
from tiercraft.storage import materialize

RANKED_SIGNALS = (
    "total_commits",
    "pull_requests_merged",
    "language_entropy",
    "framework_count",
    "has_tests_pct",
    "consistency_score",
)


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile from 0 to 1 with five weighted rules and bucket the scores into tiers. Requires no labels."""
    return scoring.rule_scores(read_profiles(spark, data_dir))


def tier_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted tier, tier name and confidence for each successful logged model call."""
    predictions = read_table(spark, data_dir, "model_outputs").where(
        has_probabilities()
    )
    return scoring.format_predictions(
        predictions.dropDuplicates([ROW_ID, "model_name"]), [ROW_ID, "model_name"]
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble the logged boosting, neural and kernel model predictions by soft voting, weighted 3:2:2."""
    return scoring.soft_vote(read_table(spark, data_dir, "model_outputs"))


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each developer's exact percentile rank on six raw signals, averaging ties."""
    return ranks.percentile_ranks(
        repartition_if_small(read_profiles(spark, data_dir)), RANKED_SIGNALS
    )


def _load_ranked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    # The language code is not ranked, so drop the language to avoid the scan that fits its encoding.
    profiles = repartition_if_small(read_profiles(spark, data_dir)).drop(
        "primary_language"
    )
    return build_extended_matrix(profiles).select(ROW_ID, *scoring.RANKED_FEATURES)


def percentile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five dimension scores and a weighted raw score for each profile from table-wide percentile ranks."""
    return scoring.percentile_dimensions(_load_ranked_features(spark, data_dir))


def approx_percentile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``percentile_dimensions`` to within 0.005 using only scans, for tables too large to shuffle."""
    return scoring.percentile_dimensions(
        _load_ranked_features(spark, data_dir), ranks.approx_percentile_ranks
    )


def _compute_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _load_ranked_features(spark, data_dir).join(
        soft_vote(spark, data_dir), ROW_ID
    )
    return scoring.blended_scores(materialize(batch))


def blended_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score profiles with an ensemble prediction from 0 to 100 by in-batch percentile and tier. Writes ``scores``."""
    return OutputFolder.open(spark, out_dir, "blended_score").export(
        "scores", _compute_ensemble_scores(spark, data_dir)
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the blended scores and their confidence, overall and per predicted tier."""
    return scoring.score_summary(_compute_ensemble_scores(spark, data_dir))
