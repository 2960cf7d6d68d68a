"""Histograms of bootstrap samples and histogram-based search for the best Gini split.

A *lane* is a (node, candidate feature) pair, and a *cell* is one bin of a lane. Only non-empty cells are listed.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tiercraft.functions.hashing import hash_keys
from tiercraft.ml.binning import N_BINS
from tiercraft.schema import TIERS

LEAF = -1
MAX_BOOTSTRAP_COUNT = 9
_N_TIERS = len(TIERS)
_POISSON_CDF = np.cumsum(
    [1 / math.e / math.factorial(k) for k in range(MAX_BOOTSTRAP_COUNT)]
)
# Maps 16 random bits to a row's bootstrap count.
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
# A dense histogram is fastest once nodes average at least this many samples.
_DENSE_SAMPLE_THRESHOLD = 30
_TIER_BITS = 63 // _N_TIERS
# Sized so that a batch's rows stay in the CPU cache while all their candidate features are read.
_SAMPLES_PER_BATCH = 4_096
# Non-empty cells are indexed with a lookup table up to this many total cells, and by sorting above it.
_MAX_TABLE_CELLS = 1 << 23


class Request(NamedTuple):
    """A split search request, with a row of ``candidates`` per node and an ``asking[node, rule]`` mask of active rules.

    Each rule evaluates the first ``n_tried`` candidates and needs at least ``min_leaf`` of the ``n_rows`` per child.
    """

    candidates: np.ndarray
    n_rows: np.ndarray
    asking: np.ndarray
    n_tried: np.ndarray
    min_leaf: np.ndarray

    def take(self, nodes: np.ndarray | slice) -> "Request":
        """Return the request restricted to the given nodes."""
        return Request(*select_rows(self[:3], nodes), self.n_tried, self.min_leaf)


class Splits(NamedTuple):
    """Per node and active rule: the feature (or ``LEAF``), the left child's highest bin, and its per-tier counts."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray


class DistinctSplits(NamedTuple):
    """A level's deduplicated splits. Those of node ``n`` start at offset ``firsts[n]``, and each has two children."""

    firsts: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


class Draws(NamedTuple):
    """Bootstrap samples of a task's rows, each with its current node, row index and weight (bootstrap count)."""

    bins: np.ndarray
    actual: np.ndarray
    node: np.ndarray
    row: np.ndarray
    weight: np.ndarray

    @classmethod
    def at_roots(
        cls,
        bins: np.ndarray,
        labels: np.ndarray,
        row_ids: np.ndarray,
        root_keys: np.ndarray,
    ) -> "Draws":
        """Sample each row a Poisson(1) number of times per tree, independently of all other rows."""
        weights = _BOOTSTRAP_COUNT_LOOKUP.take(
            hash_keys(root_keys[:, None], -1, row_ids).view(np.int64) & 0xFFFF
        )
        sampled_indices = np.flatnonzero(weights > 0)
        sizes = np.diff(
            np.searchsorted(
                sampled_indices, np.arange(len(root_keys) + 1) * len(row_ids)
            )
        )
        node = np.arange(len(root_keys)).repeat(sizes)
        return cls(
            bins,
            labels,
            node,
            sampled_indices - node * len(row_ids),
            weights.take(sampled_indices),
        )

    def within(self, node_mask: np.ndarray) -> "Draws":
        """Filter to the samples in the selected nodes and reindex those nodes from zero."""
        return (
            self
            if node_mask.all()
            else self._moved(np.where(node_mask, node_mask.cumsum() - 1, -1))
        )

    def descend(
        self, splits: DistinctSplits, node_mask: np.ndarray | bool = True
    ) -> "Draws":
        """Route the samples of the nodes in ``node_mask`` to the next level, once per distinct split of their node."""
        offsets = splits.firsts[:-1]
        n_splits = np.diff(splits.firsts) * node_mask
        parts = [self._moved(np.where(n_splits > 0, offsets, -1))]
        next_split = np.arange(splits.firsts[-1] + 1)
        next_split[splits.firsts] = -1
        for _ in range(n_splits.max(initial=1) - 1):
            parts.append(parts[-1]._moved(next_split[1:]))
        split_index, row, weight = (
            map(np.concatenate, zip(*(part[2:] for part in parts)))
            if parts[1:]
            else parts[0][2:]
        )
        flat_indices = splits.feature.astype(np.intp).take(split_index)
        flat_indices += row * self.bins.shape[1]
        goes_right = self.bins.take(flat_indices) > splits.threshold.take(split_index)
        split_index += split_index
        split_index += goes_right
        return Draws(self.bins, self.actual, split_index, row, weight)

    def all_counts(self, candidates: np.ndarray) -> np.ndarray:
        """Return the dense histogram ``counts[tier, node, lane, bin]``, given a row of candidate features per node."""
        counts = np.empty((_N_TIERS, *candidates.shape, N_BINS))
        weight = self.weight.astype(float)
        offsets = (
            self.actual.take(self.row) * np.intp(len(candidates)) + self.node
        ) * N_BINS
        for lane, bins in enumerate(self.lanes(candidates)):
            lane_counts = np.bincount(
                offsets + bins, weight, _N_TIERS * len(candidates) * N_BINS
            )
            counts[:, :, lane] = lane_counts.reshape(_N_TIERS, -1, N_BINS)
        return counts

    def histogram(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted non-empty cells and ``counts[tier, cell]``, given a row of candidate features per node."""
        if (
            len(self.node) >= _DENSE_SAMPLE_THRESHOLD * len(candidates)
            and self.weight.sum() < 1 << _TIER_BITS
        ):
            return self._dense_histogram(candidates)
        n_lanes = candidates.shape[1]
        keys = (
            self.node * np.intp(n_lanes * N_BINS) + np.arange(n_lanes)[:, None] * N_BINS
        )
        for lane_keys, bins in zip(keys, self.lanes(candidates)):
            lane_keys += bins
        cells, inverse = _factorize_keys(keys, candidates.size * N_BINS)
        np.add(inverse, self.actual.take(self.row) * np.intp(len(cells)), out=keys)
        counts = np.bincount(
            keys.ravel(),
            np.tile(self.weight.astype(float), n_lanes),
            _N_TIERS * len(cells),
        )
        return cells, counts.reshape(_N_TIERS, -1)

    def lanes(self, candidates: np.ndarray) -> np.ndarray:
        """Return every sample's bin for each column of ``candidates``."""
        features = np.ascontiguousarray(candidates.T, np.intp)
        bins = np.empty((len(features), len(self.node)), np.uint8)
        for batch in (
            slice(start, start + _SAMPLES_PER_BATCH)
            for start in range(0, len(self.node), _SAMPLES_PER_BATCH)
        ):
            flat_indices = features.take(self.node[batch], axis=1, mode="wrap")
            flat_indices += self.row[batch] * self.bins.shape[1]
            bins[:, batch] = self.bins.take(flat_indices, mode="wrap")
        return bins

    def _dense_histogram(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the histogram in a dense table, bit-packing each cell's per-tier counts into one integer."""
        shifts = _TIER_BITS * np.arange(_N_TIERS)
        packed_counts = np.zeros(candidates.size * N_BINS, np.int64)
        increments = (1 << shifts).take(self.actual.take(self.row)) * self.weight
        offsets = self.node * np.intp(candidates.shape[1] * N_BINS)
        for lane, bins in enumerate(self.lanes(candidates)):
            np.add.at(packed_counts[lane * N_BINS :], offsets + bins, increments)
        (cells,) = (packed_counts > 0).nonzero()
        return cells, packed_counts.take(cells) >> shifts[:, None] & (
            (1 << _TIER_BITS) - 1
        )

    def _moved(self, node_mapping: np.ndarray) -> "Draws":
        """Remap each sample's node, dropping samples whose node maps to a negative value."""
        node = node_mapping.take(self.node)
        if (is_valid := node >= 0).all():
            return Draws(self.bins, self.actual, node, self.row, self.weight)
        (valid_indices,) = is_valid.nonzero()
        return Draws(
            self.bins,
            self.actual,
            node.take(valid_indices),
            self.row.take(valid_indices),
            self.weight.take(valid_indices),
        )


def select_rows(
    arrays: Iterable[np.ndarray], indexer: np.ndarray | slice
) -> list[np.ndarray]:
    """Select the same rows from each array using a slice, boolean mask or index array."""
    if isinstance(indexer, slice):
        return [values[indexer] for values in arrays]
    indices = np.flatnonzero(indexer) if indexer.dtype == bool else indexer
    return [values.take(indices, axis=0) for values in arrays]


def get_nonempty_cells(dense_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert the output of ``Draws.all_counts`` to sorted non-empty cells and ``counts[tier, cell]``."""
    counts = dense_counts.reshape(_N_TIERS, -1)
    (cells,) = (counts.sum(axis=0) > 0).nonzero()
    return cells, counts.take(cells, axis=1)


def _factorize_keys(keys: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    if n_cells > _MAX_TABLE_CELLS:
        return np.unique(keys, return_inverse=True)
    is_used = np.zeros(n_cells, bool)
    index_lookup = np.empty(n_cells, np.int32)
    is_used[keys.ravel()] = True
    (cells,) = is_used.nonzero()
    index_lookup[cells] = np.arange(len(cells), dtype=np.int32)
    return cells, index_lookup.take(keys)


def best_splits(cells: np.ndarray, counts: np.ndarray, request: Request) -> Splits:
    """Find the valid splits with the largest Gini decrease, breaking ties by earliest candidate, then lowest bin.

    Each cell is scored once, regardless of the number of active rules.
    """
    n_nodes, n_lanes = request.candidates.shape
    lane_offsets = np.searchsorted(cells, np.arange(n_nodes * n_lanes + 1) * N_BINS)
    lane_starts = lane_offsets[:-1]
    lane_lengths = lane_offsets[1:] - lane_offsets[:-1]
    running_counts = counts.astype(np.int64)
    totals = np.add.reduceat(running_counts, lane_starts[::n_lanes], axis=1) // n_lanes
    # Each lane sums to its node's total, so subtracting that total resets the cumulative sum at the next lane.
    running_counts[:, lane_starts[1:]] -= totals.repeat(n_lanes, axis=1)[:, :-1]
    left = running_counts.cumsum(axis=1, out=running_counts).astype(float)
    right = totals.astype(float).repeat(np.diff(lane_offsets[::n_lanes]), axis=1)
    right -= left
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    smaller_child_size = np.minimum(n_left, n_right)
    score = _sum_of_squares(left) / n_left
    n_right[lane_offsets[1:] - 1] = 1
    score += _sum_of_squares(right) / n_right

    node, rule = request.asking.nonzero()
    best_indices = np.empty(len(node), np.intp)
    has_split = np.empty(len(node), bool)
    min_leaf_sizes = request.min_leaf[rule]
    # Valid scores are positive, so 0 marks an invalid split.
    for min_leaf in sorted(set(request.min_leaf.tolist())):
        score *= smaller_child_size >= min_leaf
        (matching,) = (min_leaf_sizes == min_leaf).nonzero()
        max_scores = np.maximum.reduceat(score, lane_starts)
        is_candidate = np.arange(n_lanes) < request.n_tried[rule[matching], None]
        lane = node[matching] * n_lanes + (
            max_scores.reshape(n_nodes, -1).take(node[matching], axis=0) * is_candidate
        ).argmax(axis=1)
        (max_indices,) = (score == max_scores.repeat(lane_lengths)).nonzero()
        best_indices[matching], has_split[matching] = (
            max_indices[np.searchsorted(max_indices, lane_starts[lane])],
            max_scores[lane] > 0,
        )
    midpoint = (
        (cells[best_indices] + cells.take(best_indices + 1, mode="clip")) // 2 % N_BINS
    )
    feature = np.where(
        has_split, request.candidates.ravel()[cells[best_indices] // N_BINS], LEAF
    )
    return Splits(feature, midpoint * has_split, left.take(best_indices, axis=1).T)


def weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return each node's row count times (1 - Gini impurity), given ``counts[tier, node]``."""
    return _sum_of_squares(counts) / np.maximum(counts.sum(axis=0), 1)


def _sum_of_squares(counts: np.ndarray) -> np.ndarray:
    return np.einsum("tn,tn->n", counts, counts)
