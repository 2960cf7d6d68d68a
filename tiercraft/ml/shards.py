"""Training data partitioned and cached across the cluster for iterative algorithms.

This is the only module that uses the RDD API: gradient boosting makes well over a thousand passes, and planning a
query for each would take longer than the passes themselves.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.numeric import uniform
from tiercraft.operators.partials import FAN_IN, add, to_matrix
from tiercraft.schema import ROW_ID, TIERS
from tiercraft.session import CachedPickle
from tiercraft.storage import delete_scratch_dir, get_scratch_root

# Algorithms with early stopping use this fold for validation and all other folds for training.
VALIDATION_FOLD = 0
_BLOCK_ROWS = 10_000
_MIN_ROWS_PER_CORE = 50_000
_UPDATES_PER_CHECKPOINT = 4
_MAX_TRACKED_OBJECTS = 20_000
# Above this many shards, merging the partial sums on the executors is worth the extra stage.
_MAX_COLLECTED_PARTIALS = 8


class Sharding(NamedTuple):
    """Policy for choosing the shard count. It is independent of cluster size, so the fitted model is too.

    The default is ``usual`` shards. The count increases if shards would exceed ``most_rows``, and decreases to a
    minimum of two if they would fall below ``fewest_rows``, where task startup overhead dominates.
    """

    usual: int = 8
    fewest_rows: int = 1_000
    most_rows: int = 500_000

    def for_cores(self, spark: SparkSession, n_rows: int) -> "Sharding":
        """Shard large inputs to use every core. Only for algorithms whose sums are exact under any partitioning."""
        cores = spark.sparkContext.defaultParallelism
        if n_rows < cores * _MIN_ROWS_PER_CORE:
            return self
        return self._replace(usual=cores * math.ceil(n_rows / self.most_rows / cores))

    def deal(self, examples: DataFrame, n_rows: int) -> DataFrame:
        """Repartition to one partition per shard. ``row_id`` determines a row's shard and pseudorandom position."""
        if not n_rows:
            raise ValueError("Cannot train without examples")
        n_shards = max(
            2,
            min(self.usual, n_rows // self.fewest_rows),
            math.ceil(n_rows / self.most_rows),
        )
        return examples.repartition(n_shards, ROW_ID).sortWithinPartitions(
            uniform("shard order")
        )


class Block(NamedTuple):
    """Consecutive rows of a shard, as arrays. ``state`` holds algorithm-specific data between passes."""

    shard_no: int
    features: np.ndarray
    row_id: np.ndarray
    actual: np.ndarray
    fold_no: np.ndarray
    state: object = None


class Shards:
    """Cached blocks of examples, checkpointed initially and then every few updates.

    Checkpointing allows the blocks of a lost executor to be recovered exactly from a recent copy. It also truncates
    the RDD lineage, which would otherwise take longer to send to each task than a short pass takes to run.
    """

    def __init__(self, spark: SparkSession, blocks: RDD):
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
        self._spark = spark
        self.n_shards = blocks.getNumPartitions()
        self._n_updates = 0
        self._sum_shard, self._merge, self._change_block = map(
            CachedPickle, (_sum_shard, _merge, _change_block)
        )
        self._merge_series = CachedPickle(_merge_series)
        self._series: list[RDD] = []
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._keep(blocks)

    def sum(self, summarise: Callable[..., Iterator] | CachedPickle, *arguments):
        """Run one pass and sum the nested arrays yielded by ``summarise``, using a tree reduction in shard order.

        ``summarise`` is called with ``arguments`` followed by a shard's blocks.
        """
        partials = self._sums(summarise, arguments)
        merge = self._merge
        if self.n_shards > _MAX_COLLECTED_PARTIALS:
            partials = partials.repartition(1).mapPartitions(
                lambda numbered: [(0, merge(numbered))]
            )
        total = _sum_partials_in_order(partials.collect())
        self.release(n_kept=1)
        return total

    def decide(
        self,
        decide_fn: Callable[[list], object],
        summarise: Callable | CachedPickle,
        arguments: tuple,
        continue_series: bool,
    ):
        """Run one aggregation pass, apply ``decide_fn`` on an executor and collect only its result.

        ``decide_fn`` receives the sum of each pass in the series, ending with this one. A new series starts unless
        ``continue_series`` is set. Earlier sums are re-read from shuffle output, so their checkpoints are retained
        until the next series starts.
        """
        previous = self._series if continue_series else []
        merge_series = self._merge_series
        pass_no = len(previous)
        partials = (
            self._sums(summarise, arguments)
            .map(lambda numbered: (pass_no, numbered))
            .repartition(1)
        )
        self._series = [*previous, partials]
        series_rdd = (
            self._spark.sparkContext.union(self._series).coalesce(1)
            if previous
            else partials
        )
        (decision,) = series_rdd.mapPartitions(
            lambda parts: [decide_fn(merge_series(parts))]
        ).collect()
        self._uncache(n_kept=1)
        if not continue_series:
            self.release(n_kept=1)
        return decision

    def tier_counts(self) -> np.ndarray:
        """Count rows per tier, excluding the validation fold."""
        return self.sum(lambda blocks: map(_count_tiers, blocks))

    def update(self, change: Callable[..., Block] | CachedPickle, *arguments) -> None:
        """Replace each block with ``change(*arguments, block)``, evaluated lazily on the next pass."""
        change_block = self._change_block
        self._n_updates += 1
        self._keep(
            self._cached[-1].map(lambda block: change_block(block, change, arguments))
        )

    def release(self, n_kept: int = 0) -> None:
        """Unpersist cached RDDs and delete checkpoints, except for the latest ``n_kept`` of each."""
        self._uncache(n_kept)
        while len(self._checkpointed) > n_kept:
            if checkpoint_dir := self._checkpointed.pop(0).getCheckpointFile():
                delete_scratch_dir(self._spark, checkpoint_dir)

    def _sums(self, summarise: Callable | CachedPickle, arguments: tuple) -> RDD:
        """Return the shards' (index, partial sum) pairs, tree-reduced to at most ``FAN_IN`` partitions."""
        blocks_rdd = self._cached[-1]
        sum_shard = self._sum_shard
        n_partitions = self.n_shards
        partials = blocks_rdd.mapPartitionsWithIndex(
            lambda idx, blocks: sum_shard(idx, blocks, summarise, arguments)
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partials = partials.groupBy(
                lambda numbered: numbered[0] // FAN_IN, n_partitions, int
            ).mapValues(_merge)
        return partials

    def _uncache(self, n_kept: int) -> None:
        while len(self._cached) > n_kept:
            self._cached.pop(0).unpersist()

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
            self._checkpointed.append(blocks)


@contextmanager
def sharded(examples: DataFrame, sharding: Sharding = Sharding()) -> Iterator[Shards]:
    """Cache ``examples`` as ``Shards`` and release them on exit. Requires a ``fold_no`` column."""

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_to_block_size(batches):
            features, *other_cols = batch.columns
            block = Block(
                TaskContext.get().partitionId(),
                to_matrix(features),
                *(col.to_numpy() for col in other_cols),
            )
            yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})

    partitioned_df = sharding.deal(
        examples.select("features", ROW_ID, "actual", "fold_no"), examples.count()
    )
    blocks_df = partitioned_df.mapInArrow(serialise_blocks, "block binary")
    shards = Shards(
        partitioned_df.sparkSession,
        blocks_df.rdd.map(lambda row: pickle.loads(row.block)),
    )
    try:
        yield shards
    finally:
        shards.release()


def union_with_validation(
    examples: DataFrame, validation: DataFrame | None
) -> DataFrame:
    """Union the training rows with any validation rows, labelling each set with ``fold_no``."""
    train_df = examples.withColumn("fold_no", F.lit(VALIDATION_FOLD + 1))
    return (
        train_df
        if validation is None
        else train_df.unionByName(
            validation.withColumn("fold_no", F.lit(VALIDATION_FOLD))
        )
    )


def _rebatch_to_block_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``_BLOCK_ROWS``, yielding each as soon as it is full."""
    buffered = []
    for batch in batches:
        while len(batch):
            rows_needed = _BLOCK_ROWS - sum(map(len, buffered))
            buffered.append(batch[:rows_needed])
            if len(batch) >= rows_needed:
                yield pa.concat_batches(buffered)
                buffered = []
            batch = batch[rows_needed:]
    if buffered:
        yield pa.concat_batches(buffered)


def _sum_shard(
    shard_no: int, blocks: Iterator[tuple], summarise: Callable, arguments: tuple
) -> Iterator[tuple]:
    # Workers run GC after each task, and scanning the objects created by imports takes longer than a short pass.
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.freeze()
    summaries = summarise(*arguments, map(Block._make, blocks))
    return ((shard_no, _compress(reduce(add, summaries, first))) for first in summaries)


def _change_block(block: tuple, change: Callable, arguments: tuple) -> tuple:
    return tuple(change(*arguments, Block._make(block)))


def _count_tiers(block: Block) -> np.ndarray:
    return np.bincount(
        block.actual[block.fold_no != VALIDATION_FOLD], minlength=len(TIERS)
    )


def _compress(summary: object) -> tuple[bytes, int]:
    """Pickle and compress a summary. Histograms at deep tree levels are sparse and slower to transfer than to build."""
    pickled = pickle.dumps(summary, pickle.HIGHEST_PROTOCOL)
    return pa.compress(pickled, asbytes=True), len(pickled)


def _merge(numbered: Iterable[tuple]) -> tuple[bytes, int]:
    return _compress(_sum_partials_in_order(numbered))


def _merge_series(parts: Iterable[tuple]) -> list:
    by_pass = groupby(sorted(parts, key=itemgetter(0)), itemgetter(0))
    return [_sum_partials_in_order(map(itemgetter(1), group)) for _, group in by_pass]


def _sum_partials_in_order(numbered: Iterable[tuple]):
    return reduce(
        add,
        (
            pickle.loads(pa.decompress(*summary))
            for _, summary in sorted(numbered, key=itemgetter(0))
        ),
    )
