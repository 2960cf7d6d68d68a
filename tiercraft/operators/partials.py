"""Aggregation with NumPy, for matrix-valued sums that would take thousands of SQL aggregates."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Partial = TypeVar("Partial")

# Maximum number of partial aggregates merged by a single process.
FAN_IN = 32
_SCHEMA = StructType().add("part", "long").add("partial", "binary")


def reduce_partitions(
    df: DataFrame,
    aggregate: Callable[[Iterator[pa.RecordBatch]], Iterator[Partial]],
    merge: Callable[[Partial, Partial], Partial],
    n_partitions: int | None = None,
    fan_in: int = FAN_IN,
) -> Partial | None:
    """Merge the fixed-size partials that ``aggregate`` yields for each partition, or return None if there are none.

    Partials are tree-reduced on the executors in partition order, so the result is deterministic.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = aggregate(batches)
        for first in partials:
            payload = pickle.dumps(reduce(merge, partials, first))
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "partial": [payload]}
            )

    def merge_table(partials: pa.Table) -> Partial:
        return reduce(
            merge, map(pickle.loads, partials.sort_by("part")["partial"].to_pylist())
        )

    def merge_group(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": partials["parent"][:1],
                "partial": [pickle.dumps(merge_table(partials))],
            }
        )

    partials_df = df.mapInArrow(aggregate_partition, _SCHEMA)
    n_partials = n_partitions or df.rdd.getNumPartitions()
    while n_partials > fan_in:
        grouped_partials = partials_df.selectExpr(
            "*", f"part DIV {fan_in} AS parent"
        ).groupBy("parent")
        partials_df = grouped_partials.applyInArrow(merge_group, _SCHEMA)
        n_partials = math.ceil(n_partials / fan_in)
    final_partials = partials_df.toArrow()
    return merge_table(final_partials) if final_partials.num_rows else None


def add(left, right):
    """Recursively add two matching structures of tuples, lists and dicts whose leaves are numbers or arrays."""
    if isinstance(left, dict):
        return {key: add(value, right[key]) for key, value in left.items()}
    if isinstance(left, (tuple, list)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def enable_memory_reuse() -> None:
    """Make this process reuse the memory of temporary arrays, which is faster than allocating new pages for each.

    glibc's allocator returns freed memory to the OS unless a larger block, of up to 32 MB, was freed earlier.
    """
    np.empty(31 << 20, np.uint8)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix without copying."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
