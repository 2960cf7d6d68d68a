"""Static binary fuse filter (Graf and Lemire, 2022): about 9 bits per key, 0.4% false positives, no false negatives."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from tiercraft.functions.hashing import GOLDEN_GAMMA, mix64
from tiercraft.llm.arrays import hashes_to_buckets


@dataclass(frozen=True)
class BinaryFuseFilter:
    """An approximate membership filter.

    A key may be present if its three cells, in consecutive segments, XOR to its 8-bit fingerprint.
    """

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "BinaryFuseFilter":
        """Build a filter from 64-bit keys, which may be unsorted and contain duplicates."""
        keys = np.unique(keys)
        # Segment length and space overhead follow the paper's parameters for 3-wise filters.
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 16)
        overhead = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        n_segments = max(math.ceil(size * overhead / segment_length), 3)
        for seed in count():
            candidate = cls(
                seed,
                segment_length,
                np.zeros((n_segments + seed // 4) * segment_length, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return True for keys that may be present and False for keys that are definitely absent."""
        positions, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[positions]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + mix64(np.array([self.seed], np.uint64) + GOLDEN_GAMMA))
        segment = hashes_to_buckets(hashes, len(self.cells) // self.segment_length - 2)
        hash_idx = np.arange(3)[:, None]
        offsets = (mix64(hashes).view(np.int64) >> 16 * hash_idx) & (
            self.segment_length - 1
        )
        return (segment + hash_idx) * self.segment_length + offsets, hashes.astype(
            np.uint8
        )

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign those cells in reverse. Return False on failure."""
        positions, fingerprints = self._locate(keys)
        key_counts = np.bincount(positions.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, positions.ravel(), np.tile(np.arange(len(keys)), 3))
        peel_rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_idx = np.unique(key_index_sums[singletons], return_index=True)
            peel_rounds.append((peeled, singletons[first_idx]))
            affected_cells = positions[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, target_cells in reversed(peel_rounds):
            self.cells[target_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[positions[:, peeled]]
            )
        return True
