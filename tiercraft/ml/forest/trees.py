"""Decision tree training and inference. Trees are processed level by level, vectorizing each step over many nodes.

Trees for several *rules* (hyperparameter settings) are trained jointly on one bootstrap sample. They share nodes, rows
and histograms as long as they choose the same splits. Where they diverge, each distinct split gets its own children.
"""

import io
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np

from tiercraft.functions.hashing import hash_keys
from tiercraft.ml.forest.splits import (
    LEAF,
    DistinctSplits,
    Request,
    Splits,
    weighted_gini_purity,
    select_rows,
)
from tiercraft.schema import TIERS

# Sentinel feature value for a node whose subtree is trained separately.
SUBTREE_ROOT = -2
# Leaf probabilities are rounded to multiples of this, so sums are exact regardless of order.
_PROBABILITY_RESOLUTION = 2.0**-36
# Number of levels to descend before filtering out finished traversals.
_STRIDE = 4


class SplitRules(NamedTuple):
    """Node splitting hyperparameters, with one entry per rule in each array."""

    n_features: int
    n_candidates: np.ndarray
    min_leaf: np.ndarray
    max_depth: np.ndarray


class SubforestSpec(NamedTuple):
    """The first ``n_trees`` trees of a forest, truncated at ``depth``."""

    n_trees: int
    depth: float


class Nodes(NamedTuple):
    """Tree nodes. ``key`` hashes the seed, tree and path; ``counts`` has a column per tier, ``rules`` a flag per rule."""

    tree_no: np.ndarray
    depth: np.ndarray
    key: np.ndarray
    counts: np.ndarray
    rules: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Nodes":
        """Return the selected nodes."""
        return Nodes(*select_rows(self, indexer))

    def children(self, left_counts: np.ndarray) -> "Nodes":
        """Return both children of each node, given the left child's per-tier counts."""
        counts = np.hstack([left_counts, self.counts - left_counts]).reshape(
            -1, len(TIERS)
        )
        keys = hash_keys(self.key, np.array([[-2], [-3]])).T.ravel()
        return Nodes(
            self.tree_no.repeat(2),
            self.depth.repeat(2) + 1,
            keys,
            counts,
            self.rules.repeat(2, axis=0),
        )

    def feature_orders(self, n_features: int) -> np.ndarray:
        """Return the order in which each node evaluates the features."""
        features = np.arange(n_features, dtype=np.uint64)
        index_mask = np.uint64((1 << n_features.bit_length()) - 1)
        # Sorting hashes with the feature index in their low bits is much faster than argsort.
        hashes = hash_keys(self.key[:, None], features)
        hashes &= ~index_mask
        hashes |= features
        hashes.sort()
        hashes &= index_mask
        return hashes.view(np.int64)


class TrainingRows(Protocol):
    """Training rows in the current level's nodes, either local to one task or distributed across the cluster."""

    def can_split(self, nodes: Nodes) -> np.ndarray | bool: ...

    def best_splits(self, node_mask: np.ndarray, request: Request) -> Splits: ...

    def descend(self, splits: DistinctSplits) -> None: ...


class TreeLevel(NamedTuple):
    """The nodes of one level, with each rule's split ``feature`` and ``threshold``."""

    nodes: Nodes
    feature: np.ndarray
    threshold: np.ndarray

    @property
    def is_tip(self) -> np.ndarray:
        """Boolean mask of the nodes that are subtree roots for at least one rule."""
        return (self.feature == SUBTREE_ROOT).any(axis=1)

    def forks(self) -> tuple[DistinctSplits, np.ndarray, np.ndarray]:
        """Return the deduplicated splits, each one's first flat index in ``feature``, and a mask of rules using it."""
        codes = self.feature.astype(np.int32) << 8 | self.threshold
        is_first = self.feature >= 0
        codes_by_rule = np.ascontiguousarray(codes.T)
        for rule in range(1, len(codes_by_rule)):
            is_first[:, rule] &= (codes_by_rule[:rule] != codes_by_rule[rule]).all(
                axis=0
            )
        split_indices = np.flatnonzero(is_first)
        node = split_indices // len(codes_by_rule)
        offsets = np.append(0, np.bincount(node, minlength=len(codes)).cumsum())
        splits = DistinctSplits(
            offsets,
            self.feature.take(split_indices),
            self.threshold.take(split_indices),
        )
        return (
            splits,
            split_indices,
            codes.take(node, axis=0) == codes.take(split_indices)[:, None],
        )


class Trees(NamedTuple):
    """Each root's tree number and depth, plus all nodes in level order: the roots, then two children per split."""

    tree_no: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    counts: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the trees for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "Trees":
        """Deserialize the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(serialized)))

    def walk(
        self,
        node: np.ndarray,
        row: np.ndarray,
        bins: np.ndarray,
        max_steps: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the node each row reaches from ``node``, stopping at a leaf, a subtree root or after ``max_steps``."""
        is_split = self.feature >= 0
        # Leaves and subtree roots are their own left child and route every row left, so traversals stay in place.
        left_child = np.where(
            is_split,
            len(self.depth) - 2 + 2 * is_split.cumsum(),
            np.arange(len(is_split)),
        )
        feature = (self.feature * is_split).astype(np.intp)
        threshold = self.threshold | ~is_split * np.uint8(255)
        node, max_steps = node.astype(np.intp), np.broadcast_to(
            np.inf if max_steps is None else max_steps, len(node)
        )
        active = np.flatnonzero(is_split.take(node) & (max_steps > 0))
        n_steps = 0
        current = node.take(active)
        row_offsets = row.take(active) * np.intp(bins.shape[1])
        max_steps = max_steps[active]
        while len(active):
            for _ in range(int(min(_STRIDE, max_steps.min() - n_steps))):
                flat_indices = feature.take(current)
                flat_indices += row_offsets
                goes_right = bins.take(flat_indices) > threshold.take(current)
                current = left_child.take(current)
                n_steps = n_steps + 1
                current += goes_right
            node[active] = current
            (remaining,) = (is_split.take(current) & (max_steps > n_steps)).nonzero()
            active = active.take(remaining)
            current = current.take(remaining)
            row_offsets = row_offsets.take(remaining)
            max_steps = max_steps.take(remaining)
        return node

    def vote(
        self,
        root: np.ndarray,
        row: np.ndarray,
        bins: np.ndarray,
        subforests: Sequence[SubforestSpec],
        votes: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's summed leaf probabilities by subforest and tier, and the final node of each traversal.

        Traversals start at ``root``. If ``votes`` is provided, the probabilities are added to it in place.
        """
        node = root
        depth = self.depth.take(root)
        tree_no = self.tree_no.take(root)
        votes = init_votes(len(bins), subforests) if votes is None else votes
        for max_depth in sorted({spec.depth for spec in subforests}):
            node = self.walk(node, row, bins, max_depth - depth)
            depth = np.maximum(depth, max_depth)
            finished = np.flatnonzero(
                (self.feature.take(node) != SUBTREE_ROOT) & (depth <= max_depth)
            )
            probabilities = leaf_probabilities(
                self.counts.take(node.take(finished), axis=0)
            )
            finished_rows = row.take(finished)
            finished_trees = tree_no.take(finished)
            for spec_index in (
                i for i, spec in enumerate(subforests) if spec.depth == max_depth
            ):
                included = (
                    slice(None)
                    if (
                        in_subforest := finished_trees < subforests[spec_index].n_trees
                    ).all()
                    else np.flatnonzero(in_subforest)
                )
                for column, tier_probabilities in enumerate(
                    probabilities, spec_index * len(TIERS)
                ):
                    np.add.at(
                        votes[:, column],
                        finished_rows[included],
                        tier_probabilities[included],
                    )
        return votes, node

    def owners(self) -> np.ndarray:
        """Return the tree number of each node."""
        is_split = self.feature >= 0
        tree_nos_by_level = [self.tree_no]
        offset = 0
        while len(level := tree_nos_by_level[-1]):
            tree_nos_by_level.append(
                level[is_split[offset : offset + len(level)]].repeat(2)
            )
            offset += len(level)
        return np.concatenate(tree_nos_by_level)

    def gains(self, n_trees: int, n_features: int) -> np.ndarray:
        """Return the row-weighted Gini decrease by tree and feature."""
        is_split = self.feature >= 0
        purity = weighted_gini_purity(self.counts.T.astype(float))
        gains = (
            purity[len(self.depth) :].reshape(-1, 2).sum(axis=1) - purity[is_split]
        ).clip(0)
        flat_indices = self.owners()[is_split] * n_features + self.feature[is_split]
        return np.bincount(flat_indices, gains, n_trees * n_features).reshape(
            n_trees, n_features
        )


def leaf_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return ``probabilities[tier, node]``, given a row of counts per node."""
    counts = counts.T.astype(float, order="C")
    return (
        np.rint(counts / np.maximum(counts.sum(axis=0), 1) / _PROBABILITY_RESOLUTION)
        * _PROBABILITY_RESOLUTION
    )


def init_votes(n_rows: int, subforests: Sequence[SubforestSpec]) -> np.ndarray:
    """Return a zero-filled vote matrix with one column per subforest and tier."""
    return np.zeros((n_rows, len(subforests) * len(TIERS)), order="F")


class Growth(NamedTuple):
    """Tree levels trained jointly for a set of rules."""

    levels: list[TreeLevel]

    def part(self, tree_nos: np.ndarray) -> "Growth":
        """Filter every level to the given trees."""
        level_masks = (
            (level, np.isin(level.nodes.tree_no, tree_nos)) for level in self.levels
        )
        return Growth(
            [
                TreeLevel(
                    level.nodes.take(mask), level.feature[mask], level.threshold[mask]
                )
                for level, mask in level_masks
            ]
        )

    def trees(self, rule_no: int) -> Trees:
        """Extract one rule's trees, identical to the result of training with that rule alone."""
        parts = []
        roots = self.levels[0].nodes.take(self.levels[0].nodes.rules[:, rule_no])
        for nodes, feature, threshold in self.levels:
            node_indices = np.flatnonzero(nodes.rules[:, rule_no])
            parts.append(
                (
                    feature[node_indices, rule_no],
                    threshold[node_indices, rule_no],
                    nodes.counts.take(node_indices, axis=0),
                )
            )
        feature, threshold, counts = map(np.concatenate, zip(*parts))
        counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        return Trees(roots.tree_no, roots.depth, feature, threshold, counts)

    def tips(self) -> Nodes:
        """Return the subtree roots in order, each flagged with the rules that continue training from it."""
        subtree_roots = (
            level.nodes._replace(rules=level.feature == SUBTREE_ROOT).take(level.is_tip)
            for level in self.levels
        )
        return Nodes(*map(np.concatenate, zip(*subtree_roots)))


def grow_trees(roots: Nodes, rules: SplitRules, rows: TrainingRows) -> Growth:
    """Grow trees level by level, marking unfinished nodes that ``rows`` cannot split as subtree roots."""
    nodes, levels = roots, []
    min_candidates = rules.n_candidates.min()
    max_candidates = rules.n_candidates.max()
    # If no candidate gives a valid split, fall back to the remaining features before making the node a leaf.
    n_remaining = np.full_like(rules.n_candidates, rules.n_features - min_candidates)
    attempts = (slice(max_candidates), rules.n_candidates), (
        slice(min_candidates, None),
        n_remaining,
    )
    while len(nodes.key):
        n_rows = sum(nodes.counts.T)
        is_splittable = (n_rows >= 2 * rules.min_leaf[:, None]) & (
            nodes.depth < rules.max_depth[:, None]
        )
        is_splittable &= reduce(np.maximum, nodes.counts.T) < n_rows
        unfinished, pending = (
            mask.T.copy() & nodes.rules
            for mask in (is_splittable, is_splittable & rows.can_split(nodes))
        )
        feature = np.where(
            unfinished & ~pending, np.int16(SUBTREE_ROOT), np.int16(LEAF)
        )
        threshold = np.zeros(feature.shape, np.uint8)
        left_counts = np.empty((len(TIERS), feature.size))
        for candidate_slice, n_candidates in attempts:
            if n_candidates.any() and len(pending_indices := np.flatnonzero(pending)):
                node_mask = reduce(np.logical_or, pending.T, False)
                candidates = (
                    nodes.take(node_mask)
                    .feature_orders(rules.n_features)[:, candidate_slice]
                    .copy()
                )
                request = Request(
                    candidates,
                    *select_rows((n_rows, pending), node_mask),
                    n_candidates,
                    rules.min_leaf,
                )
                splits = rows.best_splits(node_mask, request)
                for target, updates in zip(
                    (feature, threshold, *left_counts),
                    (splits.feature, splits.threshold, *splits.left.T),
                ):
                    target.put(pending_indices, updates)
                pending &= feature == LEAF
        levels.append(TreeLevel(nodes, feature, threshold))
        distinct_splits, split_indices, rule_mask = levels[-1].forks()
        rows.descend(distinct_splits)
        nodes = (
            nodes.take(split_indices // feature.shape[1])
            ._replace(rules=rule_mask)
            .children(left_counts.take(split_indices, axis=1).T)
        )
    return Growth(levels)
