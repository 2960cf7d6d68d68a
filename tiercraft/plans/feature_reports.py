"""Reports for validating the engineered features of the cleaned profiles before model training.

Cleaning imputes a missing tier with 0, so per-tier reports count unlabelled developers as Beginners.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.tiers import is_labelled
from tiercraft.operators import correlation, distributions
from tiercraft.operators.cleaning import Cleaning
from tiercraft.operators.features import (
    DERIVED_COLUMNS,
    LOG_TRANSFORM_COLUMNS,
    build_base_matrix,
    build_training_matrix,
)
from tiercraft.schema import DEVELOPER_ID, LABEL, ROW_ID
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_profiles
from tiercraft.storage import materialize

# Features plotted per tier.
HISTOGRAM_BINS = dict.fromkeys(
    ("commit_velocity", "recency_score", "growth_momentum", "consistency_index"), 40
)
BOX_PLOT_FEATURES = ("execution_quality", "impact_weight")
COMMIT_BINS = dict.fromkeys(("total_commits", "log_total_commits"), 60)


def _load_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_matrix(read_profiles(spark, data_dir))


def log_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the log transform reduces the skewness of the cleaned count columns."""
    counts = read_profiles(spark, data_dir).select(
        ROW_ID, DEVELOPER_ID, "primary_language", *LOG_TRANSFORM_COLUMNS
    )
    return distributions.log_effect(Cleaning.of(counts).rows(), LOG_TRANSFORM_COLUMNS)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engineered feature's mean, standard deviation and skewness to detect constant or skewed features."""
    return distributions.moments(
        _load_training_matrix(spark, data_dir), DERIVED_COLUMNS
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the rate and growth features per tier to check class separation. A missing tier counts as Beginner."""
    return distributions.histograms(
        _load_training_matrix(spark, data_dir).where(is_labelled()),
        HISTOGRAM_BINS,
        [LABEL],
    )


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-tier box plot stats for the two quality composites. A missing tier counts as Beginner."""
    return distributions.box_stats(
        _load_training_matrix(spark, data_dir), BOX_PLOT_FEATURES
    )


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List highly correlated pairs of engineered features."""
    return correlation.redundant_pairs(
        _load_training_matrix(spark, data_dir), DERIVED_COLUMNS
    )


def explore_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all feature reports and return the graded pairwise correlations of the engineered features.

    Writes ``correlation_matrix``, ``commit_histograms`` (before and after the log transform), and this module's other
    reports under their function names. The profiles are cleaned once and reused across reports.
    """
    cleaned = materialize(Cleaning.of(read_profiles(spark, data_dir)).rows())
    matrix = materialize(build_base_matrix(cleaned))
    commits = cleaned.withColumn("log_total_commits", F.log1p("total_commits"))

    def build_correlation_matrix() -> DataFrame:
        pairs = correlation.graded_correlations(
            matrix, sorted(DERIVED_COLUMNS), *correlation.REDUNDANCY_LEVELS
        )
        return pairs.toDF("feature_a", "feature_b", "n_rows", "pearson_r", "grade")

    reports = {
        "feature_summary": lambda: distributions.moments(matrix, DERIVED_COLUMNS),
        "log_effect_report": lambda: distributions.log_effect(
            cleaned, LOG_TRANSFORM_COLUMNS
        ),
        "commit_histograms": lambda: distributions.histograms(commits, COMMIT_BINS),
        "feature_histograms": lambda: distributions.histograms(
            matrix.where(is_labelled()), HISTOGRAM_BINS, [LABEL]
        ),
        "feature_box_stats": lambda: distributions.box_stats(matrix, BOX_PLOT_FEATURES),
        "redundant_features": lambda: correlation.redundant_pairs(
            matrix, DERIVED_COLUMNS
        ),
        "correlation_matrix": build_correlation_matrix,
    }
    return OutputFolder.open(spark, out_dir, "explore_features").reports(reports)[
        "correlation_matrix"
    ]
