"""Exploratory reports on the raw profile table. Developers are not deduplicated, and non-finite values become null."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.tiers import is_labelled
from tiercraft.operators import (
    correlation,
    distributions,
    features,
    profiling,
    tier_reports,
)
from tiercraft.operators.pca import PrincipalComponents
from tiercraft.operators.reshape import complete_cases, repartition_if_small
from tiercraft.operators.scaling import z_scores
from tiercraft.schema import (
    ACTIVITY_COUNTS,
    LABEL,
    NUMERIC_COLUMNS,
    RATING,
    ROW_ID,
    SIGNAL_COLUMNS,
)
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_profiles, read_table

# Input columns for each report.
HISTOGRAM_BINS = {
    "assessed_score": 40,
    "language_entropy": 35,
    "activity_decay_lambda": 40,
}
BOX_PLOT_COLUMNS = (*ACTIVITY_COUNTS, "language_entropy")
HABIT_COLUMNS = ("language_entropy", "has_readme_pct", "has_tests_pct", "has_ci_pct")
NORMAL_FIT_COLUMNS = (
    "total_commits",
    "stars_received",
    "pull_requests_merged",
    "language_entropy",
    "has_readme_pct",
    "commit_trend_slope",
)
PCA_COLUMNS = (
    *ACTIVITY_COUNTS,
    "language_entropy",
    "framework_count",
    "has_readme_pct",
    "has_tests_pct",
    "has_ci_pct",
    "commit_trend_slope",
    "activity_decay_lambda",
    "fork_to_original_ratio",
    "languages_per_repo_avg",
    "years_active",
    "commit_message_avg_len",
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three profiles in load order."""
    return profiling.preview(read_profiles(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, duplicate ids, duplicate rows and inactive accounts as a basic data quality check."""
    return profiling.overview(read_profiles(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column with its type, first value, and exact null and distinct counts."""
    return profiling.column_profile(read_profiles(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column, overall and per tier, without shuffling the distinct values."""
    return profiling.approx_distinct_counts(
        repartition_if_small(read_profiles(spark, data_dir))
    )


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog signals are available after feature engineering, and the coverage of each dimension."""
    profile_features = features.engineer_features(read_profiles(spark, data_dir))
    return profiling.signal_coverage(
        profile_features, read_table(spark, data_dir, "signal_catalog")
    )


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent languages across profiles."""
    return profiling.top_languages(read_profiles(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of every numeric column."""
    return distributions.describe(
        repartition_if_small(read_profiles(spark, data_dir)), NUMERIC_COLUMNS
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of every numeric column in one scan."""
    return distributions.approx_quantiles(
        repartition_if_small(read_profiles(spark, data_dir)), NUMERIC_COLUMNS
    )


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-tailed columns that need a log transform before modelling."""
    return distributions.skewness_report(
        repartition_if_small(read_profiles(spark, data_dir)), NUMERIC_COLUMNS
    )


def tier_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tier histograms of the rating, language entropy and activity decay."""
    return distributions.histograms(
        read_profiles(spark, data_dir).where(is_labelled()), HISTOGRAM_BINS, [LABEL]
    )


def normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare log-transformed key signals with a normal distribution to reveal power-law tails."""
    return distributions.normal_fit(read_profiles(spark, data_dir), NORMAL_FIT_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the activity count columns, using a threshold of three interquartile ranges."""
    return distributions.iqr_outliers(read_profiles(spark, data_dir), ACTIVITY_COUNTS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the activity counts and language entropy, overall and per tier."""
    return distributions.box_stats(read_profiles(spark, data_dir), BOX_PLOT_COLUMNS)


def profile_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of every signal for each profile to highlight unusual values."""
    return z_scores(read_profiles(spark, data_dir), SIGNAL_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the raw signals and flag highly correlated pairs."""
    return correlation.graded_correlations(
        read_profiles(spark, data_dir), SIGNAL_COLUMNS
    )


def entropy_score_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to measure how well language entropy predicts the assessed rating."""
    return correlation.linear_fit(
        read_profiles(spark, data_dir), "language_entropy", RATING
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tiers for class imbalance and compute balanced class weights for training."""
    return tier_reports.class_balance(read_profiles(spark, data_dir))


def cohort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's size and tier distribution."""
    return tier_reports.cohort_distribution(read_profiles(spark, data_dir))


def tier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare language entropy and README, test and CI adoption across tiers."""
    return tier_reports.tier_stats(read_profiles(spark, data_dir), HABIT_COLUMNS)


def tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expert-to-beginner ratios for test adoption and language diversity."""
    return tier_reports.tier_gap(read_profiles(spark, data_dir))


def growth_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each tier with growing or stable activity."""
    return tier_reports.growth_shares(read_profiles(spark, data_dir))


def growth_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per tier by whether activity is growing and whether the commit trend is rising."""
    return tier_reports.growth_quadrants(read_profiles(spark, data_dir))


def _load_complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = (LABEL, *PCA_COLUMNS)
    return complete_cases(
        read_profiles(spark, data_dir).select(ROW_ID, *columns), columns
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance of the top ten principal components, and how many are needed to reach 80%."""
    return PrincipalComponents.fit(
        _load_complete_profiles(spark, data_dir), PCA_COLUMNS
    ).variance_report(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every complete profile onto ten principal components to assess tier separability."""
    profiles = _load_complete_profiles(spark, data_dir)
    return PrincipalComponents.fit(profiles, PCA_COLUMNS).project(
        profiles, [ROW_ID, LABEL]
    )


REPORTS = (
    preview_rows,
    dataset_overview,
    column_profile,
    signal_coverage,
    describe_columns,
    class_balance,
    skewness_report,
    normal_fit,
    tier_histograms,
    correlation_matrix,
    entropy_score_fit,
    iqr_outliers,
    box_stats,
    tier_stats,
    tier_gap,
    growth_shares,
    growth_quadrants,
    top_languages,
    pca_variance,
)


def explore_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each report in ``REPORTS`` under its own name and return one row of summary metrics."""
    out = OutputFolder.open(spark, out_dir, "explore_profiles")
    reports = out.reports(
        {report.__name__: partial(report, spark, data_dir) for report in REPORTS}
    )
    summary_metrics = {
        "gini": ("class_balance", F.max("gini")),
        "is_balanced": ("class_balance", F.max("is_balanced")),
        "n_outliers": ("iqr_outliers", F.sum("n_outliers")),
        "n_skewed_columns": ("skewness_report", F.count_if("needs_log")),
        "n_correlated_pairs": (
            "correlation_matrix",
            F.count_if(F.col("grade") != "low"),
        ),
    }
    return reports["dataset_overview"].withColumns(
        {
            name: reports[report].agg(agg_expr).scalar()
            for name, (report, agg_expr) in summary_metrics.items()
        }
    )
