"""Measure feature drift between a model's training data and new data."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.functions.numeric import double_array, round_for_comparison
from tiercraft.functions.statistics import mean, population_deviation
from tiercraft.operators.reshape import melt, fill_missing_groups
from tiercraft.schema import SEED
from tiercraft.storage import materialize

_DATASET_NAMES = ("train", "new")
# Target size of each range partition of a feature's values. Boundaries are estimated from a small random sample.
_ROWS_PER_RANGE = 1_000_000
_SAMPLES_PER_RANGE = 250
_ROWS_PER_BATCH = 200_000


def feature_drift(
    train: DataFrame, new: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute per-feature counts, means, ``mean_shift`` and the exact ``ks_distance`` for two null-free datasets.

    The shift is in training standard deviations, or in raw units for a feature that is constant in training. If a
    dataset is empty, its mean and both drift metrics are null.
    """
    tagged_dfs = [
        df.select(F.lit(dataset).alias("side"), *features)
        for dataset, df in zip(_DATASET_NAMES, (train, new))
    ]
    combined = materialize(tagged_dfs[0].union(tagged_dfs[1]))
    melted = melt(combined, features, ["side"])
    value_by_dataset = {
        dataset: F.when(F.col("side") == dataset, F.col("value"))
        for dataset in _DATASET_NAMES
    }
    counts = [
        F.count(value).alias(f"n_{dataset}")
        for dataset, value in value_by_dataset.items()
    ]
    means = [
        mean(value).alias(f"{dataset}_mean")
        for dataset, value in value_by_dataset.items()
    ]
    scale = F.coalesce(
        F.nullif(population_deviation(value_by_dataset["train"]), F.lit(0.0)),
        F.lit(1.0),
    )
    shift = (mean(value_by_dataset["new"]) - mean(value_by_dataset["train"])) / scale
    moments = melted.groupBy("column_name").agg(
        *counts, *means, shift.alias("mean_shift")
    )
    distances = _ks_distances(_value_counts(combined, features))
    report = fill_missing_groups(
        moments.join(distances, "column_name", "left"),
        zip(features),
        "column_name string",
    )
    return report.fillna(0, ["n_train", "n_new"]).withColumnRenamed(
        "column_name", "feature_name"
    )


def _value_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each task's distinct feature values (``at``) and per-dataset ``counts``, packed as binary per range."""
    n_rows = max(rows.count(), 1)
    n_ranges, bounds = math.ceil(n_rows / _ROWS_PER_RANGE), {}
    if n_ranges > 1:
        sample = melt(
            rows.sample(min(_SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0), SEED),
            features,
        )
        levels = double_array(i / n_ranges for i in range(1, n_ranges))
        bounds = dict(
            sample.groupBy("column_name")
            .agg(F.percentile_approx("value", levels, 8 * n_ranges))
            .collect()
        )

    def pack_counts(table: pa.Table) -> Iterator[tuple]:
        is_new = table["is_new"].to_numpy()
        for name, column in zip(features, table.columns):
            values = column.to_numpy()
            uniques, inverse = np.unique(
                values[(is_finite := np.isfinite(values))], return_inverse=True
            )
            counts = (
                np.bincount(2 * inverse + is_new[is_finite], minlength=2 * len(uniques))
                .astype(np.int32)
                .reshape(-1, 2)
            )
            splits = np.searchsorted(uniques, bounds.get(name) or [])
            for part, (part_values, part_counts) in enumerate(
                zip(np.split(uniques, splits), np.split(counts, splits))
            ):
                if len(part_values):
                    yield name, part, *part_counts.sum(
                        axis=0
                    ).tolist(), part_values.tobytes(), part_counts.tobytes()

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < _ROWS_PER_BATCH
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            if packed := list(pack_counts(pa.Table.from_batches(buffer))):
                yield pa.record_batch(
                    list(map(list, zip(*packed))),
                    ["column_name", "part", *_DATASET_NAMES, "at", "counts"],
                )

    columns = [
        round_for_comparison(F.col(name).cast("double")).alias(f"at_{i}")
        for i, name in enumerate(features)
    ]
    schema = (
        "column_name string, part long, train long, new long, at binary, counts binary"
    )
    return materialize(
        rows.select(*columns, F.expr("side = 'new' AS is_new")).mapInArrow(
            count_values, schema
        )
    )


def _ks_distances(packed: DataFrame) -> DataFrame:
    """Compute each feature's two-sample Kolmogorov-Smirnov statistic from the output of ``_value_counts``.

    Cumulative sums are computed within each range. Only the range totals go through a window over the whole feature.
    """
    window = Window.partitionBy("column_name")
    range_keys = ["column_name", "part"]
    totals = packed.groupBy(*range_keys).agg(
        *(F.sum(dataset).alias(dataset) for dataset in _DATASET_NAMES)
    )
    offsets = totals.select(
        *range_keys,
        *(
            (F.sum(dataset).over(window.orderBy("part")) - F.col(dataset)).alias(
                f"{dataset}_below"
            )
            for dataset in _DATASET_NAMES
        ),
        *(
            F.sum(dataset).over(window).alias(f"{dataset}_rows")
            for dataset in _DATASET_NAMES
        ),
    )

    def compute_max_cdf_gap(group: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            np.frombuffer(b"".join(group["at"].to_pylist())), return_inverse=True
        )
        counts = np.frombuffer(b"".join(group["counts"].to_pylist()), np.int32).reshape(
            -1, 2
        )
        train_cdf, new_cdf = (
            (
                group[f"{dataset}_below"][0].as_py()
                + np.bincount(inverse, weights).cumsum()
            )
            / group[f"{dataset}_rows"][0].as_py()
            for dataset, weights in zip(_DATASET_NAMES, counts.T)
        )
        return pa.table(
            {
                "column_name": group["column_name"][:1],
                "gap": [np.abs(train_cdf - new_cdf).max()],
            }
        )

    ranges = packed.join(
        F.broadcast(offsets.where("train_rows > 0 AND new_rows > 0")), range_keys
    ).groupBy(*range_keys)
    gaps = ranges.applyInArrow(compute_max_cdf_gap, "column_name string, gap double")
    return gaps.groupBy("column_name").agg(F.max("gap").alias("ks_distance"))
