"""Shingle sets and their one-permutation MinHash signatures, with optimal densification (Shrivastava, 2017)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tiercraft.functions.hashing import GOLDEN_GAMMA, mix64
from tiercraft.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hashes_to_buckets,
    segment_sums,
)
from tiercraft.llm.words import Words, hash_ngrams

PARITY_WORDS = 16
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for a batch of texts. Hashes for text ``t`` start at ``offsets[t]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingle sets from n-grams of ``width`` words, lowercasing ASCII letters only.

        A text shorter than ``width`` yields one shingle; a text with no words yields none.
        """
        words = Words.split(texts, lower=True)
        # Zero-pad each text so that short texts still produce one full-width shingle.
        padded_offsets = lengths_to_offsets(words.counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = hash_ngrams(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set as two 64-bit columns. Equal sets have equal digests."""
        sums = [
            segment_sums(values, self.offsets, np.uint64)
            for values in (self.hashes, mix64(self.hashes))
        ]
        return np.column_stack(sums)

    def parities(self) -> np.ndarray:
        """Return a 1,024-bit parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        bits = np.zeros(len(self.sizes) * PARITY_WORDS, np.uint64)
        word_idx = np.repeat(
            np.arange(len(self.sizes)) * PARITY_WORDS, self.sizes
        ) + hashes_to_buckets(self.hashes, PARITY_WORDS)
        np.bitwise_xor.at(bits, word_idx, np.uint64(1) << (self.hashes & np.uint64(63)))
        return bits.reshape(-1, PARITY_WORDS)

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return one signature per set: the minimum hash in each of ``n_bins`` equal ranges. Empty sets yield zeros.

        An empty bin probes other bins, in an order that depends only on its index, and copies the first non-empty
        one. Two sets then agree in any bin with probability equal to their Jaccard similarity.
        """
        bin_idx = np.repeat(
            np.arange(len(self.sizes)) * n_bins, self.sizes
        ) + hashes_to_buckets(self.hashes, n_bins)
        is_min = run_start_mask(bin_idx)
        signatures = np.zeros(len(self.sizes) * n_bins, np.uint64)
        filled = np.repeat(self.sizes == 0, n_bins)
        signatures[bin_idx[is_min]], filled[bin_idx[is_min]] = self.hashes[is_min], True

        empty = np.flatnonzero(~filled)
        n_probes = 0
        bin_seeds = mix64(np.arange(n_bins, dtype=np.uint64) + GOLDEN_GAMMA)
        while len(empty):
            attempts = np.arange(
                n_probes,
                n_probes + min(_PROBE_BATCH_SIZE // len(empty) + 1, n_bins),
                dtype=np.uint64,
            )
            bins = empty % n_bins
            probe_idx = (empty - bins)[:, None] + hashes_to_buckets(
                mix64(bin_seeds[:, None] + attempts), n_bins
            )[bins]
            source_idx = probe_idx[
                np.arange(len(empty)), filled[probe_idx].argmax(axis=1)
            ]
            has_source = filled[source_idx]
            signatures[empty[has_source]] = signatures[source_idx[has_source]]
            empty = empty[~has_source]
            n_probes = n_probes + len(attempts)
        return signatures.reshape(-1, n_bins)

    def buckets(self, bands: int, band_bins: int) -> np.ndarray:
        """Return one row of LSH bucket keys per set by hashing each band of its signature."""
        signatures = self.signatures(max(bands * band_bins, 1))
        buckets = np.tile(
            np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(signatures), 1)
        )
        for position in range(band_bins):
            buckets = mix64(buckets + signatures[:, position::band_bins])
        return buckets
