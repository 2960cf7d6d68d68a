"""Approximate Euclidean nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell. A query probes cells
in order of summed distance to the two centroids until it has enough candidates, which are then reranked exactly.

Cells are concatenated and partitioned into equal-sized blocks, so a large cell spans many blocks. Each task reranks one
block for a bounded group of queries, so a block is shuffled once per query group and unprobed blocks are not shuffled.
Only the centroids and cell sizes are ever held in full on one node.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiercraft.functions.hashing import GOLDEN_GAMMA, mix64
from tiercraft.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_lists,
)
from tiercraft.llm.frames import bounded_sample, deduplicate_by_key, salt
from tiercraft.storage import Scratch, materialize

log = logging.getLogger(__name__)

_ENTRIES_PER_CELL = 3
_GROUP_QUERIES = 2048
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "cell": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second vector halves. Cell ``i * len(second) + j`` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Fit k-means on each half of the sample vectors, which must be in random order."""
        return cls(
            *(_k_means(half, n_centroids) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by ascending summed distance, using a heap over the grid of the two sorted codebooks."""
        halves = zip((self.first, self.second), np.array_split(query, 2))
        distances = (
            np.square(centroids - half).sum(axis=1).tolist()
            for centroids, half in halves
        )
        rows, columns = (
            sorted(zip(half_distances, range(len(half_distances))))
            for half_distances in distances
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i][1] * len(columns) + columns[j][1]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (rows[i][0] + columns[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (rows[i + 1][0] + columns[0][0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: codebooks, per-cell entry counts, and materialized entries with cell and block ids."""

    codebooks: Codebooks
    sizes: np.ndarray
    entries: DataFrame
    block_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 32_768,
        max_centroids: int = 1024,
        block_rows: int = 4096,
        seed: int = 42,
    ) -> "MultiIndex":
        """Index every valid ``vec_id`` and ``embedding``, fitting the centroids on at most ``sample_rows`` rows.

        The grid grows with the row count until each half has ``max_centroids``; beyond that, cells get larger. Every
        task holds 8 bytes per cell. A row is invalid if its id or vector is null, or if the vector is zero or contains
        a null or non-finite value. Valid vectors of mixed dimensions raise ``ValueError``; use ``find_neighbours`` for
        those. Rows are deduplicated by id. Other columns are ignored.
        """
        with Scratch() as scratch:
            vectors = scratch.store(_filter_valid_embeddings(embeddings))
            (dimension, n_rows), *other_dimensions = vectors.groupBy(
                F.size("vector")
            ).count().take(2) or [(1, 0)]
            if other_dimensions:
                raise ValueError("The vectors of one index must have the same length")
            sample = _to_matrix(
                bounded_sample(vectors, sample_rows, "vec_id", seed).toArrow()[
                    "vector"
                ],
                dimension,
            )
            codebooks = Codebooks.fit(
                sample, min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, max_centroids)
            )

            @F.arrow_udf("long")
            def assign_cell(batch: pa.Array) -> pa.Array:
                return pa.array(codebooks.cells(_to_matrix(batch, dimension)))

            quantised = scratch.store(vectors.withColumn("cell", assign_cell("vector")))
            cell_counts = quantised.groupBy("cell").count().toArrow()
            sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
            sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

            @F.arrow_udf("long")
            def assign_block(ids: pa.Array, cells: pa.Array) -> pa.Array:
                hashes = mix64(ids.to_numpy().view(np.uint64) + GOLDEN_GAMMA).view(
                    np.int64
                )
                cell_ids = cells.to_numpy()
                return pa.array(
                    (lengths_to_offsets(sizes)[cell_ids] + hashes % sizes[cell_ids])
                    // block_rows
                )

            entries = materialize(
                quantised.withColumn("block", assign_block("vec_id", "cell"))
            )
        return cls(codebooks, sizes, entries, block_rows)

    def search(
        self, queries: DataFrame, k: int = 10, candidates: int | None = None
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours among each query's first ``candidates`` entries.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. If ``candidates`` is None, the search is brute force.
        The score is the exact distance in double precision, and ties go to the smaller id. An entry with the query's
        own id is skipped. Invalid queries and empty indexes produce no rows.
        """
        with Scratch() as scratch:
            return materialize(
                self._search(self._fitting(queries), k, candidates, scratch).drop(
                    "cell"
                )
            )

    def search_to_recall(
        self, queries: DataFrame, k: int = 10, recall: float = 0.93, n_eval: int = 256
    ) -> DataFrame:
        """Run ``search`` with enough candidates to reach the target recall.

        One brute-force search computes ground truth for ``n_eval`` sampled queries. The candidate count is estimated
        from half of them, then increased until recall on the full sample meets the target. Adds ``measured_recall``
        and ``reranked_share``, the fraction of entries at which each traversal stopped.
        """
        with Scratch() as scratch:
            queries = scratch.store(self._fitting(queries))
            eval_queries = scratch.store(
                bounded_sample(queries, n_eval, "vec_id", seed=2)
            )
            truth = scratch.store(self._search(eval_queries, k, None, scratch))
            tuning_queries = bounded_sample(
                eval_queries, (n_eval + 1) // 2, "vec_id", seed=1
            )
            candidates = max(
                self._candidates_for(recall + (1 - recall) / 10, tuning_queries, truth),
                k + 1,
            )
            while True:
                results, n_true = (
                    scratch.store(self._search(queries, k, candidates, scratch)),
                    truth.count(),
                )
                measured = (
                    results.join(F.broadcast(truth), ["query_id", "vec_id"]).count()
                    / n_true
                    if n_true
                    else 1.0
                )
                log.info(
                    "%d of %d entries per query give recall %.3f",
                    candidates,
                    self.sizes.sum(),
                    measured,
                )
                if measured >= min(recall, 1.0):
                    reranked_share = min(
                        candidates / max(int(self.sizes.sum()), 1), 1.0
                    )
                    metrics = {
                        "measured_recall": F.lit(measured),
                        "reranked_share": F.lit(reranked_share),
                    }
                    return materialize(results.drop("cell").withColumns(metrics))
                candidates = math.ceil(1.25 * candidates)

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_embeddings(queries).where(
            F.size("vector") == self.codebooks.dimension
        )

    def _candidates_for(
        self, recall: float, queries: DataFrame, truth: DataFrame
    ) -> int:
        """Estimate the candidate count needed to reach ``recall`` against the queries' ground-truth neighbours."""
        true_cells = truth.groupBy("query_id").agg(
            F.collect_list("cell").alias("cells")
        )
        depths = []
        for query in queries.join(
            true_cells, F.col("vec_id") == F.col("query_id")
        ).collect():
            n_scanned = 0
            pending_cells = list(query.cells)
            traversal = self.codebooks.traverse(np.array(query.vector))
            while pending_cells:
                cell = next(traversal)
                while cell in pending_cells:
                    pending_cells.remove(cell)
                    depths.append(n_scanned + 1)
                n_scanned += self.sizes[cell]
        return int(np.quantile(depths or [0], min(recall, 1.0), method="higher"))

    def _search(
        self, queries: DataFrame, k: int, candidates: int | None, scratch: Scratch
    ) -> DataFrame:
        codebooks = self.codebooks
        sizes = self.sizes
        block_rows = self.block_rows
        n_groups = math.ceil(max(queries.count(), 1) / _GROUP_QUERIES)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = lengths_to_offsets(sizes)
            size_list = sizes.tolist()
            nonempty = np.flatnonzero(sizes)
            for batch in batches:
                for row, query in enumerate(
                    _to_matrix(batch["vector"], codebooks.dimension)
                ):
                    cells = (
                        nonempty
                        if candidates is None
                        else _select_probe_cells(
                            codebooks, size_list, query, candidates
                        )
                    )
                    blocks, cells = _group_cells_by_block(cells, offsets, block_rows)
                    repeated = batch.take(np.full(len(blocks), row))
                    yield repeated.append_column("block", blocks).append_column(
                        "cells", cells
                    )

        partitioned = queries.repartition(
            max(n_groups, queries.sparkSession.sparkContext.defaultParallelism),
            "vec_id",
        )
        probes = partitioned.mapInArrow(
            route_queries,
            "vec_id long, vector array<double>, block long, cells array<long>",
        )
        probes, salted_entries = salt(
            scratch.store(probes), self.entries, "block", _GROUP_QUERIES, scratch
        )
        grouped = probes.groupBy("block", "salt").cogroup(
            salted_entries.groupBy("block", "salt")
        )
        top_k = grouped.applyInArrow(
            lambda group, block: _rerank(group, block, k),
            from_arrow_schema(_NEIGHBOUR_SCHEMA),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "cell"
        ).where(F.col("rank") <= k)


def find_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run ``MultiIndex.search_to_recall`` with one index per query dimension, as distances require equal dimensions."""
    dims = sorted(
        dim
        for (dim,) in _filter_valid_embeddings(queries)
        .select(F.size("vector"))
        .distinct()
        .collect()
    )
    indexes = (
        MultiIndex.build(embeddings.where(F.size("embedding") == dim))
        for dim in dims or [0]
    )
    return reduce(
        DataFrame.union, (index.search_to_recall(queries, k) for index in indexes)
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_key(
        df.where(is_finite & F.exists("vector", lambda value: value != 0)),
        "vec_id",
        "vector",
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(half_sq_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, k: int, iterations: int = 12) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:k]]
    for _ in range(iterations):
        labels = _nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _select_probe_cells(
    codebooks: Codebooks, sizes: list[int], query: np.ndarray, candidates: int
) -> np.ndarray:
    """Return the nearest non-empty cells needed to cover ``candidates`` entries, sorted by cell id."""
    cells = []
    for cell in codebooks.traverse(query):
        if candidates <= 0:
            break
        if sizes[cell]:
            cells.append(cell)
            candidates -= sizes[cell]
    return np.sort(np.array(cells, np.int64))


def _group_cells_by_block(
    cells: np.ndarray, offsets: np.ndarray, block_rows: int
) -> tuple[pa.Array, pa.Array]:
    """Return the blocks spanned by the sorted ``cells``, and the list of those cells in each block."""
    first_block = offsets[cells] // block_rows
    n_blocks = (offsets[cells + 1] - 1) // block_rows - first_block + 1
    blocks = concat_ranges(first_block, n_blocks)
    run_starts = np.flatnonzero(run_start_mask(blocks))
    return pa.array(blocks[run_starts]), to_lists(
        np.repeat(cells, n_blocks), np.append(run_starts, len(blocks))
    )


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries in this block, considering only the cells it probes."""
    if not len(queries) or not len(entries):
        return _NEIGHBOUR_SCHEMA.empty_table()
    entries, dimension = entries.sort_by("vec_id"), len(entries["vector"][0])
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    results = []
    vectors = _to_matrix(entries["vector"], dimension)
    query_vectors = _to_matrix(queries["vector"], dimension)
    for query_id, query, probed_cells in zip(
        queries["vec_id"].to_numpy(), query_vectors, queries["cells"]
    ):
        rows = np.flatnonzero(
            np.isin(cells, probed_cells.values.to_numpy()) & (ids != query_id)
        )
        diffs = vectors.take(rows, axis=0)
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                cells[rows[top_k]],
                distances[top_k],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOUR_SCHEMA
    )
