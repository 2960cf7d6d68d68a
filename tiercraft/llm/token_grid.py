"""Compact layout of a vocabulary in the hierarchical softmax, stored as a few thousand numbers.

Token IDs are assigned by descending count, and tokens are grouped into the cells of a square grid. A frequent token
gets its own cell. In any other cell, the ``m`` tokens are leaves ``m`` to ``2m - 1`` of a binary heap with internal
nodes (forks) 1 to ``m - 1``. Fork ``k`` of the cell starting at token ``s`` has ID ``s + k``. A task can therefore
compute the paths of its own tokens without loading the rest of the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tiercraft.llm.arrays import lengths_to_offsets, run_start_mask

_GRID_CELLS = 4096


@dataclass(frozen=True)
class Trees:
    """Tree paths for a subset of tokens, with the tokens and their forks reindexed from 0.

    A link encodes the parent of a token or fork as ``2 * parent_fork + branch``, or -1 for the root of a cell.
    """

    cells: np.ndarray
    depths: np.ndarray
    token_links: np.ndarray
    fork_links: np.ndarray

    def paths(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(positions, forks, branches)`` per level, bottom-up, for the tokens that have not reached a root.

        Each level's positions are a prefix of the previous level's.
        """
        depths = self.depths.take(tokens)
        positions = np.argsort(-depths, kind="stable")[: np.count_nonzero(depths)]
        links = self.token_links.take(tokens.take(positions))
        while n_active := np.count_nonzero(links >= 0):
            forks = links[:n_active] >> 1
            yield positions[:n_active], forks, links[:n_active] & 1
            links = self.fork_links.take(forks)


@dataclass(frozen=True)
class TokenGrid:
    """Cell ``c`` starts at token ``starts[c]``. ``masses[i]`` is the cumulative count of tokens before ``marks[i]``."""

    starts: np.ndarray
    marks: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, counts: np.ndarray) -> "TokenGrid":
        """Build cells of roughly equal total count, given the size and total count of each token frequency bin."""
        capacity = counts.sum() / _GRID_CELLS if sizes.sum() > _GRID_CELLS else 1.0
        offsets = lengths_to_offsets(sizes)
        for _ in range(20):
            capacity = np.minimum(counts, capacity * sizes).sum() / _GRID_CELLS
        cum_cells = np.append(0, np.minimum(counts / capacity, sizes).cumsum())
        starts = np.ceil(
            np.interp(np.arange(min(cum_cells[-1], _GRID_CELLS)), cum_cells, offsets)
        ).astype(np.int64)
        return cls(
            np.union1d(starts, offsets[-1:]), offsets, np.append(0.0, counts.cumsum())
        )

    @property
    def n_tokens(self) -> int:
        """The size of the vocabulary."""
        return int(self.starts[-1])

    @property
    def cell_counts(self) -> np.ndarray:
        """The total count of the tokens in each cell."""
        return np.diff(np.interp(self.starts, self.marks, self.masses))

    def log_odds(self, forks: np.ndarray) -> np.ndarray:
        """Return each fork's log odds of branch 1 over branch 0. A cell's first ID is not a fork and maps to 0."""
        _, start, size = self._locate(forks)
        nodes = np.maximum(forks - start, 1)
        branch_counts = np.zeros((2, len(forks)))
        # A node's leaves form two contiguous ranges: one on the deepest level and one on the level above.
        for level in (0, 1):
            widths = 2.0 ** (np.frexp(size)[1] - np.frexp(nodes)[1] - level) // 1
            bounds = (
                ((2 * nodes + np.arange(3)[:, None]) * widths).clip(size, 2 * size)
                - size
                + start
            )
            branch_counts += np.diff(np.interp(bounds, self.marks, self.masses), axis=0)
        return np.diff(np.log(np.where(forks > start, branch_counts, 1)), axis=0)[0]

    def trees_of(self, tokens: np.ndarray) -> tuple[Trees, np.ndarray]:
        """Return the tokens' paths and the IDs of all forks on them. Tokens must be distinct and sorted ascending."""
        cells, start, size = self._locate(tokens)
        nodes = leaves = tokens - start + size
        bases, ancestors = start, [np.arange(0)]
        while len(nodes):
            nodes = nodes >> 1
            distinct = np.flatnonzero(run_start_mask(bases + nodes) & (nodes > 0))
            bases, nodes = bases[distinct], nodes[distinct]
            ancestors.append(bases + nodes)
        forks = np.sort(np.concatenate(ancestors))
        forks = forks[run_start_mask(forks)]

        def to_links(base: np.ndarray, node: np.ndarray) -> np.ndarray:
            return np.where(
                node > 1,
                2 * np.searchsorted(forks, base + (node >> 1)) + (node & 1),
                -1,
            ).astype(np.int32)

        depths = (np.frexp(leaves)[1] - 1).astype(np.int8)
        bases = self._locate(forks)[1]
        return (
            Trees(
                cells.astype(np.uint16),
                depths,
                to_links(start, leaves),
                to_links(bases, forks - bases),
            ),
            forks,
        )

    def _locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, first token and size of the cell containing each token or fork."""
        cells = np.searchsorted(self.starts[:-1], ids, "right") - 1
        return cells, self.starts[cells], np.diff(self.starts)[cells]
