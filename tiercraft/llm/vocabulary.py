"""Map the words of a sharded corpus to language model tokens without a global dictionary.

Each shard dictionary-encodes its texts, assigning local IDs to its distinct words in 64-bit hash order. Only the
per-shard word lists are shuffled. They are hash-partitioned into buckets, where words are counted and resolved to
tokens for each shard. A shard lists each word once regardless of its frequency, so no word becomes a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.llm.arrays import (
    concat_binary,
    lengths_to_offsets,
    run_start_mask,
    hashes_to_buckets,
    split_batches,
    to_binary,
)
from tiercraft.llm.frames import skew_aware_lookup
from tiercraft.llm.token_grid import TokenGrid
from tiercraft.llm.words import Words
from tiercraft.operators.ordering import with_row_number
from tiercraft.storage import Scratch

_SUFFIX_BYTES = 3
_WORDS_PER_CLASS = 64
_MIN_CLASSES = 1024
# Bins per doubling in the log-scale histogram of token counts used to build the grid (under 4,100 bins in total).
_STEPS_PER_DOUBLING = 64
_VOCAB_ENTRY_DTYPE = np.dtype(
    [("word", np.uint64), ("n", np.int32), ("ending", np.int32)]
)


def assign_word_ids(sharded_docs: DataFrame, n_buckets: int) -> DataFrame:
    """Dictionary-encode texts, given one partition per ``shard``. Emit a row per ``doc_id`` and a row per ``bucket``.

    In document rows, ``words`` holds shard-local word IDs. In bucket rows, it holds the shard's vocabulary entries for
    that bucket: each word's hash, count and suffix.
    """

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in split_batches(batches):
            words, shard = (
                Words.split(batch["text"], lower=True),
                batch["shard"][0].as_py(),
            )
            parts.append(
                (
                    batch["doc_id"].to_numpy().copy(),
                    words.counts,
                    words.hashes(),
                    _extract_suffixes(words),
                )
            )
        if not parts:
            return
        doc_ids, lengths, hashes, suffixes = map(np.concatenate, zip(*parts))
        del parts
        encoded = pa.array(hashes).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        order = np.argsort(distinct)
        vocab = np.empty(len(distinct), _VOCAB_ENTRY_DTYPE)
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        word_ids = ranks.take(encoded.indices.to_numpy())
        vocab["word"], vocab["n"], vocab["ending"][word_ids] = (
            distinct[order],
            np.bincount(word_ids),
            suffixes,
        )
        buckets = hashes_to_buckets(vocab["word"], n_buckets)
        starts = np.flatnonzero(run_start_mask(buckets))
        texts = to_binary(word_ids, lengths_to_offsets(lengths))
        lists = to_binary(vocab, np.append(starts, len(vocab)))
        for keys, words in (((doc_ids, None), texts), ((None, buckets[starts]), lists)):
            keys = (
                pa.nulls(len(words), pa.int64()) if key is None else key for key in keys
            )
            rows = pa.record_batch(
                [np.full(len(words), shard), *keys, words],
                ["shard", "doc_id", "bucket", "words"],
            )
            yield from split_batches([rows], column="words")

    return sharded_docs.mapInArrow(
        encode_shard, "shard long, doc_id long, bucket long, words binary"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The token grid, totals over the training shards, and each shard's word-to-token mapping (``answers``).

    ``answers`` has one row per ``shard`` and ``bucket``. Each word has one entry in ``tokens`` and two in ``counts``:
    its own count and its token's add-one smoothed count. Token 0 is the end-of-text token.
    """

    grid: TokenGrid
    answers: DataFrame
    n_documents: int
    n_words: int
    n_distinct: int

    @classmethod
    def gather(
        cls,
        encoded: DataFrame,
        n_train_shards: int,
        min_count: int,
        max_words: int | None,
        scratch: Scratch,
    ) -> "Vocabulary":
        """Count words in the first ``n_train_shards`` shards and assign a token to each that reaches ``min_count``.

        All other words are hashed by suffix into classes, with one token per class. A class's count is the sum of its
        words' add-one smoothed counts, plus one for unseen words.
        """

        def count_words(lists: pa.Table) -> pa.Table:
            entries = _unpack_vocab_entries(lists)
            is_training = lists["shard"].to_numpy() < n_train_shards
            words, first_indices, inverse = np.unique(
                entries["word"], return_index=True, return_inverse=True
            )
            n = np.bincount(
                inverse,
                entries["n"] * is_training.repeat(np.diff(_vocab_entry_offsets(lists))),
            ).astype(np.int64)
            bucket = pa.repeat(lists["bucket"][0], len(words))
            suffixes = entries["ending"][first_indices]
            return pa.table(
                {
                    "bucket": bucket,
                    "word": words.view(np.int64),
                    "n": n,
                    "ending": suffixes,
                }
            )

        lists = (
            encoded.where("bucket IS NOT NULL")
            .select("shard", "bucket", "words")
            .groupBy("bucket")
        )
        counts = scratch.store(
            lists.applyInArrow(
                count_words, "bucket long, word long, n long, ending int"
            )
        )
        n_documents = encoded.where(
            F.isnotnull("doc_id") & (F.col("shard") < n_train_shards)
        ).count()
        is_frequent = F.col("n") >= max(min_count, 1)
        if max_words is not None:
            ranked = with_row_number(
                counts.where(is_frequent), [F.desc("n"), "word"], "rank"
            )
            if cutoff := ranked.where(F.col("rank") == max_words + 1).first():
                is_frequent &= (F.col("n") > cutoff.n) | (
                    (F.col("n") == cutoff.n) & (F.col("word") < cutoff.word)
                )
        sums = (
            F.zeroifnull(F.sum(F.when(condition, F.col("n"))))
            for condition in (F.lit(True), ~is_frequent)
        )
        totals = counts.agg(*sums, F.count_if(F.col("n") > 0), F.count_if(is_frequent))
        n_words, n_rare_occurrences, n_distinct, n_frequent = totals.first()

        # As with words, the average class needs at least min_count occurrences to be learnable.
        n_learnable = min(n_rare_occurrences // max(min_count, 1), _MIN_CLASSES)
        n_classes = max((n_distinct - n_frequent) // _WORDS_PER_CLASS, n_learnable) + 1
        rare = counts.where(~is_frequent).withColumn(
            "class", F.pmod(F.xxhash64("ending"), F.lit(n_classes))
        )
        seen = rare.where("n > 0").selectExpr("class", "n + 1 AS total")
        unseen = encoded.sparkSession.range(n_classes).selectExpr("id", "1L")
        classes = seen.union(unseen).groupBy("class").agg(F.sum("total").alias("total"))
        tokens = (
            counts.where(is_frequent)
            .withColumn("total", F.col("n") + 1)
            .unionByName(classes, True)
        )
        tokens = with_row_number(tokens, [F.desc("total"), "word", "class"], "token")

        class_tokens = scratch.store(
            tokens.where("class IS NOT NULL").select("class", "token", "total")
        )
        columns = ["bucket", "word", "token", "n", "total"]
        lexicon = tokens.where("class IS NULL")[columns].union(
            skew_aware_lookup(rare, class_tokens, "class", "total")[columns]
        )
        mappings = lists.cogroup(lexicon.groupBy("bucket"))
        mappings = scratch.store(
            mappings.applyInArrow(
                _resolve_tokens, "shard long, bucket long, tokens binary, counts binary"
            )
        )
        scratch.release(counts, class_tokens)

        bins = tokens.groupBy(
            F.floor(F.log2("total") * _STEPS_PER_DOUBLING).alias("step")
        )
        bins = sorted(bins.agg(F.count("*"), F.sum("total")).collect(), reverse=True)
        _, bin_sizes, bin_totals = np.array([(0, 1, n_documents + 1), *bins]).T
        return cls(
            TokenGrid.of(bin_sizes, bin_totals),
            mappings,
            n_documents,
            n_words,
            n_distinct,
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including one end-of-text token per document."""
        return self.n_words + self.n_documents

    @property
    def smoothed_total(self) -> int:
        """The sum of the add-one smoothed counts of all words and the end-of-text token, plus one for unseen words."""
        return self.n_tokens + self.n_distinct + (self.n_documents > 0) + 1


def _extract_suffixes(words: Words) -> np.ndarray:
    """Return each word's trailing bytes, a proxy for its language and part of speech."""
    lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
    windows = np.ndarray(
        len(words.data),
        "<i4",
        np.concatenate([words.data, np.zeros(4, np.uint8)]),
        strides=(1,),
    )
    return windows[words.starts + words.lengths - lengths] & (
        (1 << 8 * lengths) - 1
    ).astype(np.int32)


def _unpack_vocab_entries(lists: pa.Table) -> np.ndarray:
    return concat_binary(lists["words"], _VOCAB_ENTRY_DTYPE)


def _vocab_entry_offsets(lists: pa.Table) -> np.ndarray:
    return lengths_to_offsets(
        [
            words.as_buffer().size // _VOCAB_ENTRY_DTYPE.itemsize
            for words in lists["words"]
        ]
    )


def _resolve_tokens(lists: pa.Table, lexicon: pa.Table) -> pa.Table:
    words = lexicon["word"].to_numpy().view(np.uint64)
    offsets = _vocab_entry_offsets(lists)
    order = np.argsort(words)
    indices = order[np.searchsorted(words[order], _unpack_vocab_entries(lists)["word"])]
    counts = np.column_stack(
        [lexicon[name].to_numpy()[indices] for name in ("n", "total")]
    ).ravel()
    tokens = to_binary(lexicon["token"].to_numpy()[indices], offsets)
    counts = to_binary(counts, 2 * offsets)
    return pa.table(
        {
            "shard": lists["shard"],
            "bucket": lists["bucket"],
            "tokens": tokens,
            "counts": counts,
        }
    )
