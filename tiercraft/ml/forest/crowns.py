"""Subtree training. Consecutive subtree roots form a size-bounded group (a *bundle*) that is trained in one task.

The rows at a subtree root are shuffled once and shared by all split rules whose top trees reach that node.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiercraft.ml.binning import concat_binary_column
from tiercraft.ml.forest.splits import (
    Draws,
    DistinctSplits,
    Request,
    Splits,
    best_splits,
    select_rows,
)
from tiercraft.ml.forest.trees import Growth, Nodes, SplitRules, grow_trees
from tiercraft.ml.forest.trunks import resample, root_keys
from tiercraft.ml.forest.twigs import Twigs
from tiercraft.operators.partials import enable_memory_reuse
from tiercraft.session import share, create_local_dataframe

# Sentinel bundle ID under which the top trees are stored.
TOP_TREES_ID = -1
# Target number of bootstrap samples per bundle.
_SAMPLES_PER_GROUP = 80_000
_GROUPS_PER_TASK = 8


@dataclass(frozen=True)
class Bundles:
    """Lookup from each top-tree node to its subtree's bundle ID and root index within that bundle."""

    bundle_of_node: np.ndarray
    root_of_node: np.ndarray

    @classmethod
    def of(cls, is_subtree_root: np.ndarray, offsets: Sequence[int]) -> "Bundles":
        """Build the lookup from a subtree root mask and each bundle's start offset, followed by the root count."""
        root_indices = np.where(is_subtree_root, is_subtree_root.cumsum() - 1, -1)
        offsets = np.asarray(offsets)
        bundle_ids = np.searchsorted(offsets, root_indices, "right") - 1
        # Use the smallest dtype, since integers of up to 16 bits sort in linear time.
        return cls(
            bundle_ids.astype(np.min_scalar_type(-len(offsets))),
            (root_indices - offsets[bundle_ids]).astype(np.int32),
        )

    def locate(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's bundle ID (-1 if it is not a subtree root) and its root index within that bundle."""
        return self.bundle_of_node.take(nodes), self.root_of_node.take(nodes)

    def sort(self, nodes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group the subtree roots in ``nodes`` by bundle, yielding (bundle ID, input positions, root indices)."""
        bundle_ids, roots = self.locate(nodes)
        order = np.argsort(bundle_ids, kind="stable")
        for positions in np.split(
            order, np.flatnonzero(np.diff(bundle_ids.take(order), prepend=-1) > 0)
        )[1:]:
            yield int(bundle_ids[positions[0]]), positions, roots.take(positions)


class Tips(NamedTuple):
    """Ordered subtree roots, each bundle's start offset followed by the root count, and the bundle lookup."""

    nodes: Nodes
    firsts: np.ndarray
    bundles: Bundles

    @classmethod
    def of(cls, top_trees: Growth) -> "Tips":
        """Group the subtree roots of the top trees into bundles by sample count."""
        nodes = top_trees.tips()
        sizes = nodes.counts.sum(axis=1)
        offsets = np.append(
            np.unique(
                (sizes.cumsum() - sizes) // _SAMPLES_PER_GROUP, return_index=True
            )[1],
            len(sizes),
        )
        return cls(
            nodes,
            offsets,
            Bundles.of(
                np.concatenate([level.is_tip for level in top_trees.levels]), offsets
            ),
        )


def grow_subtrees(
    binned_df: DataFrame, top_trees: Growth, rules: SplitRules, seed: int
) -> DataFrame:
    """Train the subtrees and return one row per ``rule_no`` and ``bundle``, serialized in ``trees``.

    An extra row per rule holds its top trees, with each bundle's subtree root offset in ``firsts``.
    """
    subtree_roots = Tips.of(top_trees)
    offsets_by_rule = np.pad(
        subtree_roots.nodes.rules.cumsum(axis=0), ((1, 0), (0, 0))
    )[subtree_roots.firsts].T.tolist()
    top_tree_rows = [
        (rule_no, TOP_TREES_ID, top_trees.trees(rule_no).to_bytes(), offsets)
        for rule_no, offsets in enumerate(offsets_by_rule)
    ]
    top_trees_df = create_local_dataframe(
        binned_df.sparkSession,
        top_tree_rows,
        "rule_no long, bundle long, trees binary, firsts array<long>",
    )
    if not len(subtree_roots.nodes.key):
        return top_trees_df

    def grow_bundle(roots: Nodes, draws: Draws, payloads: pa.Table) -> pa.Table:
        subtrees = grow_trees(roots, rules, LocalTrainingRows(draws))
        rule_nos = np.flatnonzero(roots.rules.any(axis=0))
        trees = [subtrees.trees(rule_no).to_bytes() for rule_no in rule_nos]
        return pa.table(
            {
                "rule_no": rule_nos,
                "bundle": [payloads["bundle"][0]] * len(trees),
                "trees": trees,
            }
        )

    subtrees_df = map_subtree_groups(
        binned_df,
        top_trees,
        subtree_roots,
        seed,
        grow_bundle,
        "rule_no long, bundle long, trees binary",
    )
    return top_trees_df.unionByName(subtrees_df, allowMissingColumns=True)


def map_subtree_groups(
    binned_df: DataFrame,
    top_trees: Growth,
    subtree_roots: Tips,
    seed: int,
    func: Callable[[Nodes, Draws, pa.Table], pa.Table],
    schema: str,
    extra_payloads_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each bundle's roots, samples and payloads, including any extra payloads keyed by ``bundle``."""
    shared = share(binned_df.sparkSession, (subtree_roots.nodes, subtree_roots.firsts))

    def process_bundle(payloads: pa.Table) -> pa.Table:
        enable_memory_reuse()
        (all_roots, offsets), bundle_id = shared.value, payloads["bundle"][0].as_py()
        node, weights, records = (
            concat_binary_column(payloads[name].drop_null())
            for name in ("roots", "weights", "records")
        )
        node = node.view(np.int32).astype(np.intp)
        records = records.reshape(len(weights), -1)
        draws = Draws(
            records, records[:, -1].copy(), node, np.arange(len(node)), weights
        )
        return func(
            all_roots.take(slice(*offsets[bundle_id : bundle_id + 2])), draws, payloads
        )

    # Bundles are small but CPU-intensive: AQE would coalesce their partitions, and hash partitioning would cause skew.
    n_bundles = len(subtree_roots.firsts) - 1
    n_cores = binned_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_bundles, n_cores), n_bundles // _GROUPS_PER_TASK // n_cores * n_cores, 1
    )
    payloads_df = _pack_samples_by_group(
        binned_df, top_trees, subtree_roots.bundles, seed
    )
    if extra_payloads_df is not None:
        payloads_df = payloads_df.unionByName(
            extra_payloads_df, allowMissingColumns=True
        )
    partitioned_df = payloads_df.withColumn(
        "task", payloads_df.bundle.cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned_df.groupBy("task").applyInArrow(process_bundle, schema)


def _pack_samples_by_group(
    binned_df: DataFrame, top_trees: Growth, bundles: Bundles, seed: int
) -> DataFrame:
    """Serialize each bundle's bootstrap samples as root indices, weights, and records of bins and tier labels."""
    keys = root_keys(top_trees.levels[0].nodes.tree_no, seed)
    shared = share(
        binned_df.sparkSession,
        ([(level.is_tip, level.forks()[0]) for level in top_trees.levels], bundles),
    )

    def serialize_samples(draws: Draws) -> Iterator[tuple]:
        (levels, bundle_lookup), node_offset = shared.value, 0
        records = np.column_stack([draws.bins, draws.actual.astype(np.uint8)])
        for is_subtree_root, splits in levels:
            sample_indices = np.flatnonzero(is_subtree_root.take(draws.node))
            rows = draws.row[sample_indices]
            weights = draws.weight[sample_indices]
            for bundle_id, positions, roots in bundle_lookup.sort(
                draws.node[sample_indices] + node_offset
            ):
                yield bundle_id, roots.tobytes(), weights[
                    positions
                ].tobytes(), records.take(rows[positions], 0).tobytes()
            draws = draws.descend(splits)
            node_offset = node_offset + len(is_subtree_root)

    def build_payload_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for draws in resample(batches, keys):
            if payloads := list(serialize_samples(draws)):
                yield pa.record_batch(
                    list(map(list, zip(*payloads))),
                    ["bundle", "roots", "weights", "records"],
                )

    return binned_df.mapInArrow(
        build_payload_batches,
        "bundle long, roots binary, weights binary, records binary",
    )


class LocalTrainingRows:
    """Training rows held entirely in one task, so every node can be split locally."""

    def __init__(self, draws: Draws):
        self.draws = draws
        self._twigs = Twigs.up_to(
            int(np.bincount(draws.node, draws.weight).max(initial=0))
        )

    def can_split(self, nodes: Nodes) -> bool:
        return True

    def best_splits(self, node_mask: np.ndarray, request: Request) -> Splits:
        is_small_node = request.n_rows <= self._twigs.limit(request.candidates.shape[1])
        node_indices = np.flatnonzero(node_mask)
        results = []
        for in_subset, find_splits in (
            (~is_small_node, _find_histogram_splits),
            (is_small_node, self._twigs.best_splits),
        ):
            if in_subset.any():
                subset_mask = np.zeros_like(node_mask)
                subset_mask[node_indices] = in_subset
                results.append(
                    find_splits(self.draws.within(subset_mask), request.take(in_subset))
                )
        if len(results) == 1:
            return results[0]
        from_small_node = is_small_node.take(
            np.flatnonzero(request.asking) // request.asking.shape[1]
        )
        order = (
            np.where(
                from_small_node,
                from_small_node.cumsum() + len(results[0].feature),
                (~from_small_node).cumsum(),
            )
            - 1
        )
        return Splits(*select_rows(map(np.concatenate, zip(*results)), order))

    def descend(self, splits: DistinctSplits) -> None:
        self.draws = self.draws.descend(splits)


def _find_histogram_splits(draws: Draws, request: Request) -> Splits:
    return best_splits(*draws.histogram(request.candidates), request)
