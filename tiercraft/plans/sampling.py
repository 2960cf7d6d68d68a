"""Samples, splits and training tables. Results are deterministic for a given seed, regardless of input layout."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tiercraft.operators import sampling
from tiercraft.operators.tier_reports import cohort_distribution, tier_sizes
from tiercraft.schema import COHORT, LABEL, ROW_ID, SEED
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_profiles

SPLIT_SCHEMES = {
    "split_80_20": sampling.SPLIT_80_20,
    "split_80_10_10": sampling.SPLIT_80_10_10,
    "split_70_15_15": sampling.SPLIT_70_15_15,
}


def seeded_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample 2,000 profiles for inspection or plotting."""
    return sampling.seeded_sample(read_profiles(spark, data_dir), seed=seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign labelled profiles to train, validation and test sets, stratified by tier."""
    labels = read_profiles(spark, data_dir).select(ROW_ID, LABEL)
    return sampling.stratified_split(labels, SPLIT_SCHEMES, seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign labelled profiles to five cross-validation folds, stratified by tier."""
    return sampling.stratified_folds(
        read_profiles(spark, data_dir).select(ROW_ID, LABEL), seed=seed
    )


def inject_label_noise(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Reassign about 8% of labels to another tier to test a model's robustness to label noise."""
    return sampling.inject_label_noise(
        read_profiles(spark, data_dir).select(ROW_ID, LABEL), seed=seed
    )


def assemble_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cohorts: Mapping[str, DataFrame] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Balance the tiers by downsampling the larger ones, then number the sampled rows in random order.

    ``cohorts`` replaces the profile table with separate tables, whose ``row_id`` values must not overlap. Writes
    ``training_set``, ``tier_counts`` and ``cohort_counts``.
    """
    out = OutputFolder.open(spark, out_dir, "assemble_training_set")
    candidates = (
        sampling.union_cohorts(cohorts) if cohorts else read_profiles(spark, data_dir)
    )
    training_set = sampling.shuffle_rows(
        sampling.rebalance_tiers(candidates, seed=seed), seed=seed
    )
    out.reports(
        {
            "training_set": lambda: training_set,
            "tier_counts": lambda: tier_sizes(training_set),
            "cohort_counts": lambda: cohort_distribution(training_set),
        }
    )
    return training_set.select("shuffle_no", ROW_ID, LABEL, COHORT)
