"""Shuffle-based scoring for forests that are too large to broadcast.

Subtree groups (bundles) of adjacent trees form a size-bounded *section*. Rows are batched into *packs*, and each pack
sends one *payload* per section, which includes a row only once even if it reaches several of the section's trees. Each
section is replicated across tasks in proportion to its payload size, so task size is independent of data and model size.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.ml.binning import concat_binary_column
from tiercraft.ml.forest.crowns import TOP_TREES_ID, Bundles
from tiercraft.ml.forest.trees import SUBTREE_ROOT, SubforestSpec, Trees, init_votes
from tiercraft.operators.partials import from_matrix, enable_memory_reuse
from tiercraft.session import share, limit_arrow_batch_size, create_local_dataframe
from tiercraft.storage import Scratch, materialize

# Approximate per-task memory budget for trees. Payloads and their votes get a second budget of the same size.
_SECTION_BYTES = 64 << 20
# Number of low key bits that hold a row's position within its pack. The remaining bits are the pack ID.
_POSITION_BITS = 15
_TOP_TREE_TRAVERSALS_PER_BATCH = 100_000
_VOTES_SCHEMA = "pack long, votes binary"


def load_top_trees(model_row: Mapping) -> tuple[Trees, Bundles]:
    """Deserialize the top trees from a model table row and build their bundle lookup."""
    top_trees = Trees.from_bytes(model_row["trees"])
    return top_trees, Bundles.of(top_trees.feature == SUBTREE_ROOT, model_row["firsts"])


def vote_in_top_trees(
    top_trees: Trees,
    bundles: Bundles,
    roots: range,
    bins: np.ndarray,
    subforests: Sequence[SubforestSpec],
    votes: np.ndarray,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Score all rows from ``roots``, updating ``votes``. Return (bundle ID, rows, subtree roots) per bundle reached."""
    root, row = np.indices((len(roots), len(bins))).reshape(2, -1)
    _, final_nodes = top_trees.vote(root + roots.start, row, bins, subforests, votes)
    return [
        (bundle_id, row.take(positions), subtree_roots)
        for bundle_id, positions, subtree_roots in bundles.sort(final_nodes)
    ]


def vote_by_shuffle(
    binned_df: DataFrame, model_df: DataFrame, subforests: Sequence[SubforestSpec]
) -> DataFrame:
    """Return ``_key`` and a ``_votes`` array for rows with ``bins`` and a unique, mostly consecutive ``_key``."""
    bundle_sizes = defaultdict(dict)
    running_totals = []
    for batch_id, bundle_id, n_bytes in (
        model_df.where(F.col("bundle") != TOP_TREES_ID)
        .select("batch", "bundle", "n_bytes")
        .collect()
    ):
        bundle_sizes[batch_id][bundle_id] = n_bytes

    def sum_votes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vote_sums = np.ascontiguousarray(init_votes(1 << _POSITION_BITS, subforests))
        is_used = np.zeros(1 << _POSITION_BITS, bool)
        for positions, votes in (
            pickle.loads(serialized.as_py())
            for batch in batches
            for serialized in batch["votes"]
        ):
            vote_sums[positions], is_used[positions] = (
                vote_sums.take(positions, axis=0) + votes,
                True,
            )
        yield pa.record_batch(
            {
                "pack": [key[0]],
                "votes": [pickle.dumps((np.flatnonzero(is_used), vote_sums[is_used]))],
            }
        )

    with Scratch() as scratch, limit_arrow_batch_size(binned_df.sparkSession):
        packs_df = binned_df.groupBy(F.shiftright("_key", _POSITION_BITS)).applyInArrow(
            _pack_rows, "pack long, rows binary"
        )
        packs_df = scratch.store(
            packs_df.repartition(binned_df.sparkSession.sparkContext.defaultParallelism)
        )
        for model_row in model_df.where(F.col("bundle") == TOP_TREES_ID).collect():
            top_trees, bundles = load_top_trees(model_row)
            sections = _assign_sections(
                top_trees, bundles, bundle_sizes[model_row.batch]
            )
            payloads_df = scratch.store(
                _build_section_payloads(
                    packs_df, top_trees, bundles, sections, subforests
                )
            )
            subtrees_df = model_df.where(
                (F.col("batch") == model_row.batch) & (F.col("bundle") != TOP_TREES_ID)
            )
            top_votes_df = payloads_df.where(F.col("section") == TOP_TREES_ID).select(
                "pack", F.col("contents").alias("votes")
            )
            votes_df = reduce(
                DataFrame.union,
                running_totals,
                top_votes_df.union(
                    _vote_in_subtrees(payloads_df, subtrees_df, sections, subforests)
                ),
            )
            previous_totals, running_totals = running_totals, [
                scratch.store(
                    votes_df.groupBy("pack").applyInArrow(sum_votes, _VOTES_SCHEMA)
                )
            ]
            scratch.release(payloads_df, *previous_totals)
        return materialize(
            running_totals[0].mapInArrow(_unpack, "_key long, _votes array<double>")
        )


def _pack_rows(rows: pa.Table) -> pa.Table:
    pack_ids, positions = np.divmod(rows["_key"].to_numpy(), 1 << _POSITION_BITS)
    serialized = pickle.dumps(
        (
            positions.astype(np.uint16),
            concat_binary_column(rows["bins"]).reshape(len(rows), -1),
        )
    )
    return pa.table({"pack": pack_ids[:1], "rows": [serialized]})


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], column_name: str
) -> Iterator[tuple]:
    """Yield each pack's ID followed by the deserialized contents of the given column."""
    enable_memory_reuse()
    for batch in batches:
        for pack_id, serialized in zip(batch["pack"].to_pylist(), batch[column_name]):
            yield pack_id, *pickle.loads(serialized.as_buffer())


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pack_id, positions, votes in _unpack_batches(batches, "votes"):
        yield pa.record_batch(
            {
                "_key": (pack_id << _POSITION_BITS) + positions,
                "_votes": from_matrix(votes),
            }
        )


def _assign_sections(
    top_trees: Trees, bundles: Bundles, bundle_sizes: Mapping[int, int]
) -> dict[int, int]:
    """Map each bundle to a section, given the bundle sizes in bytes."""
    tree_by_bundle = dict(
        zip(bundles.bundle_of_node.tolist(), top_trees.owners().tolist())
    )
    sections, total_bytes = {}, 0
    for bundle_id in sorted(
        bundle_sizes, key=lambda bundle_id: (tree_by_bundle[bundle_id], bundle_id)
    ):
        sections[bundle_id], total_bytes = (
            total_bytes // _SECTION_BYTES,
            total_bytes + bundle_sizes[bundle_id],
        )
    return sections


def _build_section_payloads(
    packs_df: DataFrame,
    top_trees: Trees,
    bundles: Bundles,
    sections: dict,
    subforests: Sequence[SubforestSpec],
) -> DataFrame:
    """Build a payload and its ``load`` in bytes per pack and section. Section ``TOP_TREES_ID`` holds top-tree votes."""
    shared = share(packs_df.sparkSession, (top_trees, bundles, sections))
    roots = range(len(top_trees.tree_no))

    def split_by_section(
        positions: np.ndarray, bins: np.ndarray
    ) -> Iterator[tuple[int, tuple, int]]:
        (*trees_and_bundles, section_by_bundle), batch_size = shared.value, max(
            _TOP_TREE_TRAVERSALS_PER_BATCH // len(bins), 1
        )
        votes = init_votes(len(bins), subforests)
        traversals_by_section = defaultdict(list)
        for start in roots[::batch_size]:
            for bundle_id, row, subtree_roots in vote_in_top_trees(
                *trees_and_bundles,
                roots[start : start + batch_size],
                bins,
                subforests,
                votes,
            ):
                bundle_traversals = (
                    bundle_id,
                    row.astype(np.uint16),
                    subtree_roots.astype(np.min_scalar_type(subtree_roots.max())),
                )
                traversals_by_section[section_by_bundle[bundle_id]].append(
                    bundle_traversals
                )
        yield TOP_TREES_ID, (positions, votes), 0
        for section_id, section_traversals in traversals_by_section.items():
            in_payload = np.zeros(len(bins), bool)
            in_payload[np.concatenate([row for _, row, _ in section_traversals])] = True
            payload_rows, row_mapping = np.flatnonzero(in_payload), (
                in_payload.cumsum() - 1
            ).astype(np.uint16)
            traversals = [
                (bundle_id, row_mapping.take(row), subtree_roots)
                for bundle_id, row, subtree_roots in section_traversals
            ]
            yield section_id, (
                positions.take(payload_rows),
                bins.take(payload_rows, axis=0),
                traversals,
            ), len(payload_rows) * votes[0].nbytes

    def build_payload_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pack_id, positions, bins in _unpack_batches(batches, "rows"):
            for section_id, contents, vote_bytes in split_by_section(positions, bins):
                serialized = pickle.dumps(contents)
                columns = [
                    [pack_id],
                    [section_id],
                    [len(serialized) + vote_bytes],
                    [serialized],
                ]
                yield pa.record_batch(columns, ["pack", "section", "load", "contents"])

    return packs_df.mapInArrow(
        build_payload_batches, "pack long, section long, load long, contents binary"
    )


def _vote_in_subtrees(
    payloads_df: DataFrame,
    subtrees_df: DataFrame,
    sections: dict,
    subforests: Sequence[SubforestSpec],
) -> DataFrame:
    """Compute each payload's votes from the subtrees in its section."""
    spark = payloads_df.sparkSession
    payloads_df = payloads_df.where(F.col("section") != TOP_TREES_ID)
    section_stats = sorted(
        payloads_df.groupBy("section").agg(F.sum("load"), F.count("*")).collect()
    )
    bytes_per_task = min(
        _SECTION_BYTES,
        sum(n_bytes for _, n_bytes, _ in section_stats)
        / spark.sparkContext.defaultParallelism,
    )
    task_ranges, n_tasks = [], 0
    for section_id, n_bytes, n_payloads in section_stats:
        task_ranges.append(
            (section_id, n_tasks, min(math.ceil(n_bytes / bytes_per_task), n_payloads))
        )
        n_tasks += task_ranges[-1][-1]

    def repartition_by_task(rows: DataFrame, task_expr: str) -> DataFrame:
        rows = rows.join(
            F.broadcast(
                create_local_dataframe(
                    spark, task_ranges, "section long, first_task int, copies int"
                )
            ),
            "section",
        )
        return rows.withColumn("task", F.expr(task_expr)).repartitionById(
            max(n_tasks, 1), "task"
        )

    def compute_votes(payloads: pa.Table, subtrees: pa.Table) -> pa.Table:
        if not len(payloads):
            return pa.table(
                {"pack": pa.array([], pa.int64()), "votes": pa.array([], pa.binary())}
            )
        pack_ids, positions, bins, traversals = zip(
            *_unpack_batches(payloads.to_batches(), "contents")
        )
        offsets = np.cumsum([0, *map(len, bins)])
        bins = np.concatenate(bins)
        traversals_by_bundle = defaultdict(list)
        for offset, payload_traversals in zip(offsets, traversals):
            for bundle_id, row, subtree_roots in payload_traversals:
                traversals_by_bundle[bundle_id].append((offset, row, subtree_roots))
        votes = init_votes(len(bins), subforests)
        for bundle_id, serialized in zip(
            subtrees["bundle"].to_pylist(), subtrees["trees"]
        ):
            if bundle_id in traversals_by_bundle:
                roots_and_rows = map(
                    np.concatenate,
                    zip(
                        *(
                            (subtree_roots, offset + row)
                            for offset, row, subtree_roots in traversals_by_bundle[
                                bundle_id
                            ]
                        )
                    ),
                )
                Trees.from_bytes(serialized.as_py()).vote(
                    *roots_and_rows, bins, subforests, votes
                )
        return pa.table(
            {
                "pack": pack_ids,
                "votes": list(
                    map(pickle.dumps, zip(positions, np.split(votes, offsets[1:-1])))
                ),
            }
        )

    subtrees_df = subtrees_df.join(
        F.broadcast(
            create_local_dataframe(spark, sections.items(), "bundle long, section long")
        ),
        "bundle",
    )
    partitioned_payloads_df = repartition_by_task(
        payloads_df, "first_task + pmod(hash(pack), copies)"
    )
    replicated_subtrees_df = repartition_by_task(
        subtrees_df, "explode(sequence(first_task, first_task + copies - 1))"
    )
    return (
        partitioned_payloads_df.groupBy("task")
        .cogroup(replicated_subtrees_df.groupBy("task"))
        .applyInArrow(compute_votes, _VOTES_SCHEMA)
    )
