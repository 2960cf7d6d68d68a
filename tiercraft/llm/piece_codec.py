"""SentencePiece encoding and decoding, using a tokenizers backend validated against the sentencepiece library.

If the model never merges pieces across a space, each batch is split into words and each distinct word is encoded once.
Otherwise whole texts are encoded. Every segment the backend encodes is also encoded with the sentencepiece library. On
a mismatch, the library's ids are used and the document is flagged, so the ids are correct either way.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tiercraft.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    segment_sums,
    slice_by_bytes,
    split_batches,
    to_binary,
    to_lists,
)
from tiercraft.llm.frames import text_or_empty
from tiercraft.llm.piece_model import METASPACE, PieceKind, PieceModel
from tiercraft.session import share

_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema(
    {"segment": pa.string(), "ids": _IDS_TYPE, "parity": pa.bool_()}
)
_SEGMENTS_PER_THREAD = 256
_MAX_CACHE_BYTES = 24 << 20
# SentencePiece decodes each invalid UTF-8 byte as one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Encode each row, without BOS/EOS, into ``doc_id``, ``ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    ``parity`` is true if the backend matched the sentencepiece library, and ``round_trip`` is true if the ids decode
    to the original text. Null and empty texts produce no ids, and long texts are never truncated. Duplicate rows and
    rows with a null id are encoded normally. Each Python worker uses ``threads`` threads.
    """
    broadcast_codec = _broadcast_codec(docs, model_file, threads)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 6 << 20):
            ids, parity = broadcast_codec.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "parity": parity,
                    "round_trip": pc.equal(
                        broadcast_codec.value.decode(ids), batch["text"]
                    ),
                }
            )
            # Arrow would otherwise retain freed pages, adding to NumPy's memory usage in the worker's next task.
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        encode,
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null lists, empty lists and control tokens decode to an empty string. Null or out-of-range ids decode as unknown.
    """
    broadcast_codec = _broadcast_codec(encoded_df, model_file, threads=1)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded_df.select("doc_id", decode("ids").alias("text"))


def _broadcast_codec(df: DataFrame, model_file: str, threads: int) -> Broadcast:
    with open(model_file, "rb") as file:
        model_bytes = file.read()
    PieceModel.parse(model_bytes)
    return share(df.sparkSession, PieceCodec(model_bytes, threads))


@dataclass
class PieceCodec:
    """Lazily initialised per-worker encoder and decoder that caches the first 24 MB of encoded segments."""

    serialised: bytes
    threads: int = 2

    def __post_init__(self) -> None:
        self._memo: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether the backend matched the sentencepiece library on all of them."""
        segments, offsets = self._segments(texts)
        segments = segments.dictionary_encode()
        encoded = self._recall(pc.utf8_slice_codeunits(segments.dictionary, 1))
        ids = encoded["ids"].combine_chunks().take(segments.indices)
        is_mismatch = ~encoded["parity"].to_numpy()[segments.indices.to_numpy()]
        return (
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values),
            segment_sums(is_mismatch, offsets) == 0,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        kinds = self._kinds
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy().copy()
        ids[(ids < 0) | (ids >= len(kinds))] = np.argmax(kinds == PieceKind.UNKNOWN)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts := starts[(has_tokens := starts < ends)]):
            is_control = kinds[ids[starts]] == PieceKind.CONTROL
            ids[starts] += len(kinds)
            starts = starts[is_control] + 1
            ends = ends[has_tokens][is_control]
        data, piece_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        texts = to_binary(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    raw.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                    for raw in texts.to_pylist()
                ]
            )

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self.serialised)

    @cached_property
    def _backend(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return self._model.tokenizer()

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def _by_words(self) -> bool:
        return self._model.encodes_words_apart()

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array([piece.kind for piece in self._model.pieces], np.int8)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes of all pieces, followed by their start-of-text variants."""
        return pa.array(
            [
                self._model.surface(piece, is_first)
                for is_first in (False, True)
                for piece in self._model.pieces
            ]
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the segments to encode, each prefixed with a space, and the offset of each text's first segment.

        Texts are split at the start of each run of spaces, unless that space is the last character or may be preceded
        by a metaspace.
        """
        data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = (
                is_space[1:] & ~is_space[:-1] & (data[:-1] != METASPACE.encode()[-1])
            )
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        return to_binary(data, starts).view(pa.string()), np.searchsorted(
            starts, text_offsets
        )

    def _recall(self, segments: pa.Array) -> pa.Table:
        """Look up ids and parity for each segment, encoding any cache misses. Segments must be distinct."""
        cached_segments = pa.Table.from_batches(self._memo, _ENCODED_SCHEMA)["segment"]
        input_indices = pc.index_in(cached_segments, segments).fill_null(-1).to_numpy()
        hit_masks = np.split(
            input_indices >= 0,
            np.cumsum([len(batch) for batch in self._memo], dtype=int),
        )
        hit_batches = [batch.filter(mask) for batch, mask in zip(self._memo, hit_masks)]

        miss_indices = np.delete(
            np.arange(len(segments)), input_indices[input_indices >= 0]
        )
        misses = segments.take(miss_indices)
        new_batches = [
            self._encode_verified(misses[chunk])
            for chunk in slice_by_bytes(misses, 128 << 10)
        ]
        if (
            sum(batch.nbytes for batch in (*self._memo, *new_batches))
            <= _MAX_CACHE_BYTES
        ):
            self._memo += new_batches
        input_order = np.argsort(
            np.append(input_indices[input_indices >= 0], miss_indices)
        )
        return (
            pa.Table.from_batches(hit_batches + new_batches, _ENCODED_SCHEMA)
            .drop_columns("segment")
            .take(input_order)
        )

    def _encode_verified(self, segments: pa.Array) -> pa.RecordBatch:
        texts = segments.to_pylist()
        starts = range(0, len(segments), _SEGMENTS_PER_THREAD)
        chunks = [texts[start : start + _SEGMENTS_PER_THREAD] for start in starts]
        encodings = self._backend.encode_batch(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        segment_indices = np.concatenate(
            [
                np.array(enc.word_ids, np.int64) + start
                for enc, start in zip(encodings, starts)
            ]
        )
        flat_ids = np.concatenate([np.array(enc.ids, np.int32) for enc in encodings])
        ids, parity = to_lists(
            flat_ids,
            lengths_to_offsets(np.bincount(segment_indices, minlength=len(texts))),
        ), np.ones(len(texts), bool)

        expected_ids = self._library.encode(texts, num_threads=1)
        if not ids.equals(pa.array(expected_ids, _IDS_TYPE)):
            ids, parity = expected_ids, [
                actual == expected
                for actual, expected in zip(ids.to_pylist(), expected_ids)
            ]
        return pa.record_batch(
            {"segment": segments, "ids": ids, "parity": parity}, _ENCODED_SCHEMA
        )
