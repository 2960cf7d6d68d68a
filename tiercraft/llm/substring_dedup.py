"""Deduplicate substrings across a corpus by iteratively doubling repeated word windows, keeping the first occurrence.

A window can only repeat if both of its halves do, so only short windows are extracted from the texts. Repeated windows
are paired within each document into windows of twice the length, until the target length is reached or no candidates
remain. A longer window is identified by the 64-bit fingerprints of its halves, so later levels never read the text.

Windows are shuffled as arrays, one row per bucket, and the number of buckets scales with the corpus size. If a window
occurs several times in a batch, only its earliest occurrence goes to its fingerprint's bucket. The rest are resolved
in a bucket salted by batch, which avoids skew even when a passage appears in every document.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.functions.hashing import GOLDEN_GAMMA, mix64
from tiercraft.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hashes_to_buckets,
    segment_sums,
    split_batches,
    to_lists,
)
from tiercraft.llm.frames import prepare_corpus
from tiercraft.llm.words import Words, hash_ngrams
from tiercraft.storage import Scratch, materialize, prompt_shuffle_cleanup

_BUCKET_BYTES = 6 << 20
_PACKED_SCHEMA = "bucket long, doc_ids array<long>, starts array<int>, names array<long>, halves array<long>"
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class _Windows:
    """Equal-length word windows, keyed by the fingerprints in ``names``.

    When set, ``halves`` holds the fingerprint of each window's second half and extends the key to 128 bits.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    names: np.ndarray
    halves: np.ndarray | None = None

    def __getitem__(self, indexer: np.ndarray) -> "_Windows":
        halves = None if self.halves is None else self.halves[indexer]
        return _Windows(
            self.doc_ids[indexer], self.starts[indexer], self.names[indexer], halves
        )

    @classmethod
    def unpack(cls, table: pa.Table) -> "_Windows":
        doc_ids, starts, fingerprints, halves = (
            pc.list_flatten(column).to_numpy() for column in table.columns[1:]
        )
        return cls(
            doc_ids,
            starts,
            fingerprints.view(np.uint64),
            halves.view(np.uint64) if len(halves) else None,
        )

    def pack(self, indices: np.ndarray, buckets: np.ndarray) -> pa.Table:
        """Pack the selected windows into one row per bucket, preserving order so ids and starts compress well."""
        buckets, indices = np.divmod(np.sort(buckets << 32 | indices), 1 << 32)
        run_starts = np.flatnonzero(run_start_mask(buckets))
        offsets = np.append(run_starts, len(indices))
        null_lists = pa.nulls(len(run_starts), pa.list_(pa.int64()))
        columns = {
            name: null_lists if v is None else to_lists(v, offsets)
            for name, v in vars(self[indices]).items()
        }
        return pa.table({"bucket": buckets[run_starts], **columns})

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of windows repeated in this collection and a mask of each one's earliest occurrence."""
        order = np.argsort(self.names)
        is_run_start = run_start_mask(self.names[order])
        candidate_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
        candidates = self[candidate_indices]
        key_columns = (
            (candidates.names,)
            if candidates.halves is None
            else (candidates.halves, candidates.names)
        )
        order = np.lexsort((candidates.starts, candidates.doc_ids, *key_columns))
        is_run_start = run_start_mask(*(column[order] for column in key_columns))
        is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
        return candidate_indices[order[is_repeated]], is_run_start[is_repeated]

    def by_name(self, n_buckets: int) -> pa.Table:
        repeat_indices, is_earliest = self.occurrences()
        unique_indices = np.delete(
            np.arange(len(self.names)), repeat_indices[~is_earliest]
        )
        salted_hashes = mix64(
            self.names[repeat_indices]
            + mix64(self.doc_ids[:1].view(np.uint64) + GOLDEN_GAMMA)
        )
        buckets = hashes_to_buckets(self.names, n_buckets)
        salted_buckets = hashes_to_buckets(salted_hashes, n_buckets)
        # Don't send the earliest occurrence to the same bucket twice, or it would count as its own duplicate.
        emit_mask = ~is_earliest | (salted_buckets != buckets[repeat_indices])
        return self.pack(
            np.append(unique_indices, repeat_indices[emit_mask]),
            np.append(buckets[unique_indices], salted_buckets[emit_mask]),
        )

    def by_document(self, indices: np.ndarray, n_buckets: int) -> pa.Table:
        return self.pack(
            indices,
            hashes_to_buckets(mix64(self.doc_ids[indices].view(np.uint64)), n_buckets),
        )

    def in_reading_order(self) -> tuple["_Windows", np.ndarray]:
        """Return the windows sorted and deduplicated by document and start, along with their sort keys.

        Within a document, the difference between two keys equals the difference between their starts.
        """
        sort_keys = np.unique(self.doc_ids, return_inverse=True)[1] << 32 | self.starts
        order = np.argsort(sort_keys)
        order = order[run_start_mask(sort_keys[order])]
        return self[order], sort_keys[order]


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    shortest: int = 5,
    bucket_bytes: int = _BUCKET_BYTES,
    scans: int = 2,
) -> DataFrame:
    """Return ``doc_id`` and the word ``spans`` (zero-based, end-exclusive) covered by windows that also occur earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. The initial length is
    ``window``, halved while the result is a whole number of at least ``shortest`` words. Each task holds the windows
    for about ``bucket_bytes`` of text. The first level is split over ``scans`` passes to reduce its peak shuffle size.
    """
    if min(window, shortest, scans) < 1:
        raise ValueError("window, shortest and scans must be at least 1")
    length = window
    while length % 2 == 0 and length // 2 >= shortest:
        length //= 2
    with Scratch() as scratch, prompt_shuffle_cleanup(docs.sparkSession):
        *_, (_, duplicates) = _iter_doubling_levels(
            prepare_corpus(docs), length, window, bucket_bytes, scans, scratch
        )
        return materialize(
            _apply_per_bucket(
                duplicates,
                lambda windows: _windows_to_spans(windows, window),
                _SPANS_SCHEMA,
            )
        )


def remove_repeated_spans(docs: DataFrame, window: int = 20, **options) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` and ``spans``, where ``text`` is the remaining words joined
    by single spaces. Repeats are detected on the input only, so one removal never triggers another. Nothing is removed
    from texts with fewer than ``window`` words, including null and empty ones. Among identical documents, the one with
    the smallest id keeps its words. Duplicate rows count as one document, not as repeats of each other.
    """
    spans = find_repeated_spans(docs, window, **options)
    return (
        prepare_corpus(docs)
        .join(spans.hint("shuffle_hash"), "doc_id", "left")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def find_longest_repeats(
    docs: DataFrame,
    shortest: int = 5,
    bucket_bytes: int = _BUCKET_BYTES,
    scans: int = 2,
) -> DataFrame:
    """Return each ``doc_id`` with its ``longest`` repeated window length, doubling until no candidates remain.

    A document's longest repeated passage has at least ``longest`` words and fewer than twice that, which shows the
    impact of a given ``window``. Texts with no repeat of ``shortest`` words, including null and empty ones, get 0.
    Duplicate rows count as one document, not as repeats of each other.
    """
    if min(shortest, scans) < 1:
        raise ValueError("shortest and scans must be at least 1")
    texts = prepare_corpus(docs)
    with Scratch() as scratch, prompt_shuffle_cleanup(docs.sparkSession):
        length_dfs = [texts.select("doc_id", F.lit(0).alias("longest"))]
        for length, windows in _iter_doubling_levels(
            texts, shortest, math.inf, bucket_bytes, scans, scratch
        ):
            doc_ids = windows.select(
                F.explode(F.array_distinct("doc_ids")).alias("doc_id")
            ).distinct()
            length_dfs.append(
                scratch.store(doc_ids).withColumn("longest", F.lit(length))
            )
        return materialize(
            reduce(DataFrame.union, length_dfs)
            .groupBy("doc_id")
            .agg(F.max("longest").alias("longest"))
        )


def _iter_doubling_levels(
    texts: DataFrame,
    length: int,
    window: float,
    bucket_bytes: int,
    scans: int,
    scratch: Scratch,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its repeated windows, until none remain or the length reaches ``window``.

    At length ``window``, earliest occurrences are excluded. Each level is released once the next is stored.
    """
    n_buckets = math.ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bucket_bytes
    )

    def store_repeats(candidates: DataFrame, is_last_level: bool) -> DataFrame:
        return scratch.store(
            _apply_per_bucket(
                candidates,
                lambda bucket: _find_repeated_windows(bucket, is_last_level, n_buckets),
            )
        )

    level_dfs = [
        store_repeats(
            _build_first_level(texts, length, n_buckets, scan, scans), length == window
        )
        for scan in range(scans)
    ]
    while True:
        yield length, (windows := reduce(DataFrame.union, level_dfs))
        if length >= window or all(df.isEmpty() for df in level_dfs):
            return
        is_last_level = 2 * length == window
        doubled_df = _apply_per_bucket(
            windows, _make_doubling_step(length, is_last_level, n_buckets)
        )
        previous_dfs, level_dfs, length = (
            level_dfs,
            [store_repeats(doubled_df, is_last_level)],
            2 * length,
        )
        scratch.release(*previous_dfs)


def _apply_per_bucket(
    packed_df: DataFrame,
    func: Callable[[_Windows], pa.Table],
    schema: str = _PACKED_SCHEMA,
) -> DataFrame:
    return packed_df.groupBy("bucket").applyInArrow(
        lambda table: func(_Windows.unpack(table)), schema
    )


def _build_first_level(
    texts: DataFrame, length: int, n_buckets: int, scan: int, scans: int
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 << 20):
            words = Words.split(batch["text"])
            fingerprints = hash_ngrams(words.hashes(), length)
            positions = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - length + 1, 0)
            )
            positions = positions[
                fingerprints[positions].astype(np.uint16) % scans == scan
            ]
            doc_indices = words.owners[positions]
            starts = (positions - words.offsets[doc_indices]).astype(np.int32)
            yield from _Windows(
                batch["doc_id"].to_numpy()[doc_indices], starts, fingerprints[positions]
            ).by_name(n_buckets).to_batches()

    # A window's bucket can depend on its batch, so sort to keep batches deterministic across task retries.
    return texts.sortWithinPartitions("doc_id").mapInArrow(
        extract_windows, _PACKED_SCHEMA
    )


def _find_repeated_windows(
    windows: _Windows, exclude_earliest: bool, n_buckets: int
) -> pa.Table:
    repeat_indices, is_earliest = windows.occurrences()
    if exclude_earliest:
        # Fingerprints are unused after the last level, so replace them with zeros, which compress well.
        windows = replace(windows, names=np.zeros_like(windows.names), halves=None)
        repeat_indices = repeat_indices[~is_earliest]
    return windows.by_document(repeat_indices, n_buckets)


def _make_doubling_step(
    length: int, is_last_level: bool, n_buckets: int
) -> Callable[[_Windows], pa.Table]:
    """Return a function that pairs adjacent windows into windows of twice the length.

    Only the last level compares all 128 bits, since a hash collision at an earlier level just adds a candidate.
    """

    def double_windows(windows: _Windows) -> pa.Table:
        windows, sort_keys = windows.in_reading_order()
        next_indices = np.minimum(
            np.searchsorted(sort_keys, sort_keys + length), len(sort_keys) - 1
        )
        has_adjacent = sort_keys[next_indices] == sort_keys + length
        left = windows[has_adjacent]
        right_fingerprints = windows.names[next_indices[has_adjacent]]
        fingerprints = mix64(mix64(left.names + GOLDEN_GAMMA) + right_fingerprints)
        return _Windows(
            left.doc_ids,
            left.starts,
            fingerprints,
            right_fingerprints if is_last_level else None,
        ).by_name(n_buckets)

    return double_windows


def _windows_to_spans(windows: _Windows, length: int) -> pa.Table:
    windows, sort_keys = windows.in_reading_order()
    is_span_start = np.diff(sort_keys, prepend=-length - 1) > length
    first_windows = windows[is_span_start]
    last_windows = windows[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [first_windows.starts, last_windows.starts + length], ["start", "end"]
    )
    run_starts = np.flatnonzero(run_start_mask(first_windows.doc_ids))
    offsets = np.append(run_starts, len(spans)).astype(np.int32)
    return pa.table(
        {
            "doc_id": first_windows.doc_ids[run_starts],
            "spans": pa.ListArray.from_arrays(offsets, spans),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, spans = Words.split(batch["text"]), batch["spans"].fill_null([])
        starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
        doc_offsets = np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[concat_ranges(doc_offsets + starts, ends - starts)] = False
        n_remaining = segment_sums(keep_mask, words.offsets)
        remaining_words = pa.ListArray.from_arrays(
            lengths_to_offsets(n_remaining).astype(np.int32),
            words.strings(np.flatnonzero(keep_mask)),
        )
        columns = [
            batch["doc_id"],
            words.counts,
            words.counts - n_remaining,
            pc.binary_join(remaining_words, " "),
            spans,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "text", "spans"]
        )
