"""Tokenise and hash batches of text directly on the raw bytes, without creating Python strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiercraft.functions.hashing import GOLDEN_GAMMA, mix64
from tiercraft.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a writable copy of the texts' UTF-8 bytes with a space after each text, and the texts' byte offsets."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    return data.copy(), offsets


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the characters ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``lengths[i]`` bytes of ``data`` from ``starts[i]``. Text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split on ASCII whitespace. If ``lower`` is set, lower-case ASCII letters."""
        data, text_offsets = to_space_delimited_bytes(texts)
        if lower:
            data |= in_range(data, "A", "Z").view(np.uint8) * np.uint8(32)
        return cls.where(
            data, text_offsets, (data != ord(" ")) & ~in_range(data, "\t", "\r")
        )

    @classmethod
    def where(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Split the output of ``to_space_delimited_bytes`` into one word per run of true values in ``word_mask``."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        return cls(
            data, starts, edges[1::2] - starts, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        windows = np.ndarray(
            len(self.data),
            "<u8",
            np.concatenate([self.data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra)
        indices = np.repeat(long_words, n_extra)
        chunks = (
            windows[self.starts[indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra)[:-1],
        )
        return mix64(hashes)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        lengths = self.lengths[indices]
        return to_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).view(pa.string())


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of every ``ngram_size`` consecutive word hashes, indexed by the position of the first word."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)
