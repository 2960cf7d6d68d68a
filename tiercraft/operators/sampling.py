"""Deterministic samples, splits and folds of exact sizes.

Each row gets a pseudo-random key from a hash of its ``row_id``. A split is a set of cut points on that key,
computed per tier as exact quantiles. Assigning rows is then a comparison, with no shuffle or sort.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.functions.numeric import double_array, total, uniform
from tiercraft.functions.tiers import is_labelled
from tiercraft.operators.ordering import with_row_number
from tiercraft.operators.quantiles import Positions, values_at_positions
from tiercraft.schema import COHORT, LABEL, ROW_ID, SEED, TIERS

SPLIT_80_20 = {"train": 80, "test": 20}
SPLIT_80_10_10 = {"train": 80, "validation": 10, "test": 10}
SPLIT_70_15_15 = {"train": 70, "validation": 15, "test": 15}


def seeded_sample(df: DataFrame, size: int = 2000, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, numbered in random order as ``sample_no``."""
    random_key = uniform("sample", seed)
    # Pre-filtering keeps the final merge small regardless of the partition count. It oversamples by twelve
    # standard deviations so that enough rows remain.
    fraction = (size + 12 * math.sqrt(size) + 150) / max(df.count(), 1)
    sampled_df = df.where(random_key < fraction).orderBy(random_key, ROW_ID).limit(size)
    return sampled_df.select(
        F.row_number()
        .over(Window.orderBy(random_key, ROW_ID))
        .cast("bigint")
        .alias("sample_no"),
        "*",
    )


def shuffle_rows(
    df: DataFrame, output_column: str = "shuffle_no", seed: int = SEED
) -> DataFrame:
    """Number all rows from 1 in a random order."""
    return with_row_number(df, [uniform("shuffle", seed), ROW_ID], output_column)


def stratified_split(
    df: DataFrame,
    schemes: Mapping[str, Mapping[str, int]],
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with one split column per scheme. Each scheme maps split names to weights.

    Within each tier, every split's size differs from its exact proportion by less than one row.
    """
    labelled_df = df.where(is_labelled(label))
    split_indices = _assign_stratified_splits(
        labelled_df,
        label,
        uniform("split", seed),
        [list(splits.values()) for splits in schemes.values()],
    )
    return labelled_df.withColumns(
        {
            name: F.get(F.lit(list(splits)), split_index)
            for (name, splits), split_index in zip(schemes.items(), split_indices)
        }
    )


def stratified_folds(
    df: DataFrame, n_folds: int = 5, label: str = LABEL, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with ``fold_no``. Within each tier, fold sizes differ by at most one."""
    labelled_df = df.where(is_labelled(label))
    (fold,) = _assign_stratified_splits(
        labelled_df, label, uniform("fold", seed), [[1] * n_folds]
    )
    return labelled_df.withColumn("fold_no", fold)


def rebalance_tiers(
    df: DataFrame, max_extra_rows: int = 133, label: str = LABEL, seed: int = SEED
) -> DataFrame:
    """Downsample each tier to at most the size of the smallest tier plus ``max_extra_rows``."""
    labelled_df = df.where(is_labelled(label))
    max_tier_size = (
        min(tier_counts(labelled_df, label).values(), default=0) + max_extra_rows
    )
    random_key = uniform("rebalance", seed)
    (cut_point,) = _cut_points(
        labelled_df, label, random_key, lambda n: [min(n, max_tier_size) - 1], 1
    )
    return labelled_df.where(random_key <= cut_point)


def inject_label_noise(
    df: DataFrame, rate: float = 0.08, label: str = LABEL, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with ``noisy_tier``, which differs from the label with probability ``rate``."""
    is_changed = uniform("noise", seed) < rate
    tier_offset = 1 + (uniform("noise target", seed) * (len(TIERS) - 1)).cast("int")
    noisy_tier = (F.col(label) + F.when(is_changed, tier_offset).otherwise(0)) % len(
        TIERS
    )
    return df.where(is_labelled(label)).withColumns(
        {"noisy_tier": noisy_tier, "is_changed": is_changed}
    )


def union_cohorts(cohorts: Mapping[str, DataFrame]) -> DataFrame:
    """Union cohorts by column name, tagging each row with its cohort name as ``profile_type``."""
    tagged_dfs = [df.withColumn(COHORT, F.lit(name)) for name, df in cohorts.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def tier_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Return the row count of each tier present in the data."""
    return dict(df.where(is_labelled(label)).groupBy(label).count().collect())


def _assign_stratified_splits(
    df: DataFrame, label: str, random_key: Column, schemes: Sequence[Sequence[int]]
) -> list[Column]:
    """For each list of weights, return an expression for the index of the row's split."""
    if any(len(weights) < 2 or min(weights) <= 0 for weights in schemes):
        raise ValueError("A split needs at least two parts, each with a positive share")
    boundaries = [
        (scheme_index, cumulative_weight, sum(weights))
        for scheme_index, weights in enumerate(schemes)
        for cumulative_weight in accumulate(weights[:-1])
    ]
    cut_points = _cut_points(
        df,
        label,
        random_key,
        lambda n: [
            (n * cumulative_weight - 1) // total_weight
            for _, cumulative_weight, total_weight in boundaries
        ],
        len(boundaries),
    )
    above_cut_flags = [
        (scheme_index, (random_key > cut_point).cast("int"))
        for (scheme_index, _, _), cut_point in zip(boundaries, cut_points)
    ]
    return [
        total(flag for scheme_index, flag in above_cut_flags if scheme_index == i)
        for i in range(len(schemes))
    ]


def _cut_points(
    df: DataFrame,
    label: str,
    random_key: Column,
    positions: Positions,
    n_positions: int,
) -> list[Column]:
    """For each position, return an expression for the ``random_key`` value at that rank within the row's tier."""
    values_by_group = values_at_positions(
        df.select(label, random_key.alias("value")), positions
    )
    cut_points_by_tier = [
        values_by_group.get((tier,), [1.0] * n_positions) for tier in TIERS
    ]
    return [
        F.get(double_array(cut_points), F.col(label).cast("int"))
        for cut_points in zip(*cut_points_by_tier)
    ]
