"""Quantile-bin features into one byte each, which is sufficient for trees and cuts shuffle size to an eighth."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.operators.partials import reduce_partitions, to_matrix
from tiercraft.operators.sampling import seeded_sample

N_BINS = 128
# Per feature, the upper edges of all bins but the last.
BinEdges = list[list[float]]

# Each sketch cell covers the doubles that share a sign, an exponent and the first 9 mantissa bits.
_DROPPED_BITS = 43


def fit_bin_edges(examples: DataFrame, n_bins: int = N_BINS) -> BinEdges:
    """Compute bin edges at approximate quantiles over all rows. Low-cardinality features get one bin per value.

    Rows are counted on a fixed grid that is finer near the median of a small sample. Unlike a rank sketch, these counts
    merge to the same result in any order, so the edges do not depend on partitioning.
    """
    sample = [
        row.features for row in seeded_sample(examples, 9).select("features").collect()
    ]
    if not sample:
        raise ValueError("Cannot train without examples")
    centres = np.median(sample, axis=0)

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            columns = zip(to_matrix(batch["features"]).T, centres)
            yield [
                _aggregate_grid_cells(np.stack([values, np.ones(len(values))]), centre)
                for values, centre in columns
            ]

    def merge_sketches(left: list, right: list) -> list:
        return [
            _aggregate_grid_cells(np.hstack(cells), centre)
            for *cells, centre in zip(left, right, centres)
        ]

    edges = []
    for max_values, counts in reduce_partitions(
        examples.select("features"), build_sketches, merge_sketches
    ):
        edge_indices = np.unique(
            np.searchsorted(
                counts.cumsum(), np.arange(1, n_bins) / n_bins * counts.sum()
            )
        )
        edges.append(
            (
                max_values[:-1]
                if len(max_values) <= n_bins
                else max_values[edge_indices]
            ).tolist()
        )
    return edges


def _aggregate_grid_cells(cells: np.ndarray, centre: float) -> np.ndarray:
    """Aggregate values and their counts into the maximum value and total count of each non-empty grid cell."""
    values, counts = cells[:, np.argsort(cells[0])]
    cell_ids = (values - centre + 0.0).view(np.int64) >> _DROPPED_BITS
    last_indices = np.append(np.flatnonzero(np.diff(cell_ids)), len(cell_ids) - 1)
    return np.stack(
        [values[last_indices], np.diff(counts.cumsum()[last_indices], prepend=0)]
    )


def to_bins(edges: BinEdges, features: np.ndarray) -> np.ndarray:
    """Return the bin index of every value in a feature matrix."""
    return np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T)]
    ).astype(np.uint8, order="C")


def binned_features(edges: BinEdges) -> Column:
    """Return a binary column holding the bin indices of ``features``, one byte per feature."""

    @F.arrow_udf("binary")
    def to_bytes(features: pa.Array) -> pa.Array:
        bins = to_bins(edges, to_matrix(features))
        return pa.Array.from_buffers(
            pa.binary(bins.shape[1]), len(bins), [None, pa.py_buffer(bins)]
        ).cast("binary")

    return to_bytes("features")


def concat_binary_column(values: pa.ChunkedArray, dtype: type = np.uint8) -> np.ndarray:
    """Concatenate the values of a binary column into a flat array of ``dtype``."""
    return np.frombuffer(b"".join(values.to_numpy()), dtype)
