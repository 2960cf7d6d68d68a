"""Compute exact token counts without tokenizing most of the text.

A tokenizer that drops whitespace encodes each whitespace-delimited pre-token independently, so a text's token count is
the sum of its pre-tokens' encoded lengths. Lengths are looked up map-side in two tiers: a broadcast hash table of
frequent pre-tokens, then a cache in each Python worker. Only pre-tokens missing from both are encoded. The frequent
pre-tokens come from the tokenizer's vocabulary, so the corpus is read once with no shuffle. Pre-tokens are keyed by
64-bit hashes.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiercraft.llm.arrays import (
    HashTable,
    run_start_mask,
    hashes_to_buckets,
    segment_sums,
    slice_by_bytes,
)
from tiercraft.llm.frames import text_or_empty
from tiercraft.llm.words import Words
from tiercraft.session import share

_ENCODE_BATCH_SIZE = 10_000
_WHITESPACE_PROBE = " It's 12 o'clock,\tcafé  au\nlait !\x0b? <a>\x0c\r\n b "


@dataclass
class PretokenLengthCache:
    """Two-tier lookup of pre-token lengths. Once broadcast, it and its cache persist for the worker's lifetime."""

    definition: str
    frequent: HashTable
    cache_slots: int
    _tokenizer: Tokenizer | None = None
    _cache: tuple[np.ndarray, np.ndarray] | None = None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = Words.split(texts)
        hashes = words.hashes()
        lengths = self.frequent.get(hashes)
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = self._through_cache(
            words, miss_indices, hashes[miss_indices]
        )
        return segment_sums(lengths, words.offsets)

    def _through_cache(
        self, words: Words, positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        if self._cache is None:
            self._tokenizer = _load_tokenizer(self.definition)
            self._cache = np.zeros(self.cache_slots, np.uint64), np.full(
                self.cache_slots, -1, np.int32
            )
        cached_hashes, cached_lengths = self._cache
        slots = hashes_to_buckets(hashes, self.cache_slots)
        lengths = cached_lengths[slots]
        miss_indices = np.flatnonzero((cached_hashes[slots] != hashes) | (lengths < 0))
        new_hashes, first_indices, inverse = np.unique(
            hashes[miss_indices], return_index=True, return_inverse=True
        )
        new_lengths = _encoded_lengths(
            self._tokenizer, words.strings(positions[miss_indices[first_indices]])
        )
        lengths[miss_indices] = new_lengths[inverse]
        # The cache is direct-mapped: each slot holds one pre-token, which is evicted on collision.
        new_slots = hashes_to_buckets(new_hashes, self.cache_slots)
        write_mask = run_start_mask(new_slots)
        cached_hashes[new_slots[write_mask]], cached_lengths[new_slots[write_mask]] = (
            new_hashes[write_mask],
            new_lengths[write_mask],
        )
        return lengths


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_size: int = 1 << 16,
    cache_slots: int = 1 << 22,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizers library without special tokens.

    ``table_size`` limits the broadcast table and ``cache_slots`` limits each worker's cache, at 12 bytes per slot.
    Neither affects the counts. Null and empty texts count as 0, and long texts are never truncated. Duplicate rows and
    rows with a null id are counted normally. Raises ``ValueError`` if the tokenizer encodes whitespace.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    tokenizer = _load_tokenizer(tokenizer_json)
    _validate_whitespace_handling(tokenizer)
    texts = docs.select("doc_id", text_or_empty())
    length_table = _build_length_table(tokenizer, table_size)
    broadcast_cache = share(
        docs.sparkSession,
        PretokenLengthCache(tokenizer_json, length_table, cache_slots),
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_cache.value.count(batch[chunk])
                    for chunk in slice_by_bytes(batch)
                ]
            )
        )

    n_bytes = F.octet_length("text").cast("long")
    return texts.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _validate_whitespace_handling(tokenizer: Tokenizer) -> None:
    added_tokens = [
        token["content"] for token in json.loads(tokenizer.to_str())["added_tokens"]
    ]
    for probe in (_WHITESPACE_PROBE, *added_tokens):
        per_word_encoding = tokenizer.encode(
            probe.split(), is_pretokenized=True, add_special_tokens=False
        )
        if (
            tokenizer.encode(probe, add_special_tokens=False).ids
            != per_word_encoding.ids
        ):
            raise ValueError(
                "Counting by pre-tokens needs a tokenizer that splits at white space and drops it"
            )


def _encoded_lengths(tokenizer: Tokenizer, pretokens: pa.Array) -> np.ndarray:
    lengths = np.zeros(len(pretokens), np.int32)
    for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE):
        batch = pretokens[start : start + _ENCODE_BATCH_SIZE].to_pylist()
        word_ids = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        ).word_ids
        lengths[start : start + len(batch)] = np.bincount(
            np.array(word_ids, np.int64), minlength=len(batch)
        )
    return lengths


def _build_length_table(tokenizer: Tokenizer, size: int) -> HashTable:
    """Build a lookup table of encoded lengths for the first ``size`` vocabulary words, including title-case variants.

    The vocabulary lists the most frequent words first.
    """
    entries = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    words = Words.split(pa.array([f"{entry} {entry.title()}" for entry in entries]))
    hashes = words.hashes()
    first_indices = np.sort(np.unique(hashes, return_index=True)[1])[:size]
    return HashTable.of(
        hashes[first_indices], _encoded_lengths(tokenizer, words.strings(first_indices))
    )
