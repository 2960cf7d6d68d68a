"""Incremental exact deduplication of a corpus, with binary fuse filters as a prefilter.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch becomes an immutable snapshot.
Duplicates within a batch are grouped by SHA-256. The distinct digests are then checked against the filters of earlier
snapshots, and only possible matches are joined to those snapshots' buckets and verified byte for byte.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm.arrays import get_bytes_and_offsets, split_batches
from tiercraft.llm.binary_fuse import BinaryFuseFilter
from tiercraft.llm.frames import broadcast_if_small, prepare_corpus, skew_aware_lookup
from tiercraft.storage import Scratch, materialize

KEYS_PER_FILTER = 500_000
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_FILTER_SCHEMA = "shard long, seed long, segment_length long, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """The materialized tables for one batch.

    ``rows`` has each document's length, digest and bytes with whitespace removed. ``buckets`` has one row per digest:
    the group ``size``, the ``best`` row to keep, a representative document (``witness``) and the ``class_id`` shared
    by duplicates across all snapshots. ``filters`` has one filter per shard of the digests first seen in this batch.
    """

    rows: DataFrame
    buckets: DataFrame
    filters: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Snapshot":
        """Load a snapshot written by ``ingest_batch``. Filters are written last, so a partial write fails to load."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("rows", "buckets", "filters")
            )
        )

    def screen(
        self, digests: DataFrame, filter_keys: int = KEYS_PER_FILTER
    ) -> DataFrame:
        """Return rows of a materialized table whose ``digest`` may be in this snapshot. Filters are not broadcast."""
        n_shards = self.filters.agg(F.max("n_shards")).first()[0] or 1
        n_parts = math.ceil(max(digests.count(), 1) / n_shards / filter_keys)
        probes = digests.withColumns(
            {
                "shard": _shard_id(n_shards),
                "part": F.pmod(F.crc32("digest"), F.lit(n_parts)),
            }
        )
        filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1)))
        )

        def probe_filter(probe_rows: pa.Table, filter_rows: pa.Table) -> pa.Table:
            if not probe_rows.num_rows or not filter_rows.num_rows:
                return probe_rows[:0]
            row = filter_rows.to_pylist()[0]
            fuse_filter = BinaryFuseFilter(
                row["seed"],
                row["segment_length"],
                np.frombuffer(row["cells"], np.uint8),
            )
            return probe_rows.filter(
                fuse_filter.may_contain(_digest_prefixes(probe_rows))
            )

        cogrouped = probes.groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(probe_filter, probes.schema).drop("shard", "part")


def ingest_batch(
    batch: DataFrame,
    prior_snapshots: Sequence[Snapshot],
    path: str,
    filter_keys: int = KEYS_PER_FILTER,
) -> Snapshot:
    """Match a batch against all prior snapshots and write it as a new snapshot to ``path``, which must be unused.

    Document IDs must not appear in prior snapshots. Each filter covers up to roughly ``filter_keys`` digests.
    """

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return df.sparkSession.read.parquet(f"{path}/{name}")

    return _build_snapshot(prepare_corpus(batch), prior_snapshots, store, filter_keys)


def get_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every document in the snapshots.

    Each duplicate group keeps the document with the most code points, breaking ties by smallest ID.
    """
    buckets = reduce(
        DataFrame.unionByName, (snapshot.buckets for snapshot in snapshots)
    )
    groups = buckets.groupBy("class_id").agg(
        F.min("best").doc_id.alias("keep_id"), F.sum("size").alias("group_size")
    )

    def assign_groups(snapshot: Snapshot) -> DataFrame:
        group_lookup = snapshot.buckets.join(groups, "class_id").select(
            "digest", "size", "keep_id", "group_size"
        )
        return skew_aware_lookup(
            snapshot.rows.select("doc_id", "digest"), group_lookup, "digest", "size"
        )

    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return reduce(DataFrame.union, map(assign_groups, snapshots)).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, filter_keys: int = KEYS_PER_FILTER
) -> DataFrame:
    """Ingest a whole table as ``batches`` temporary snapshots and return the result of ``get_duplicate_groups``.

    The result does not depend on ``batches``. Null, empty and whitespace-only texts are all duplicates of each other.
    Long texts are compared in full, and repeated rows count as one document.
    """
    texts, snapshots = prepare_corpus(docs), []
    with Scratch() as scratch:
        for batch_id in range(batches):
            batch = texts.where(
                F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id
            )
            snapshots.append(
                _build_snapshot(
                    batch, snapshots, lambda _, df: scratch.store(df), filter_keys
                )
            )
        return materialize(get_duplicate_groups(snapshots))


def _build_snapshot(
    texts: DataFrame,
    prior_snapshots: Sequence[Snapshot],
    store: Callable[[str, DataFrame], DataFrame],
    filter_keys: int,
) -> Snapshot:
    rows = store(
        "rows",
        texts.mapInArrow(
            _digest, "doc_id long, n_chars int, digest binary, content binary"
        ),
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).alias(
        "best"
    )
    groups = rows.groupBy("digest").agg(
        F.count("*").alias("size"), best, F.min("doc_id").alias("witness")
    )
    class_id = F.col("witness")
    with Scratch() as scratch:
        if prior_snapshots:
            groups = scratch.store(groups)
            matches = (
                _match_snapshot_texts(groups, rows, snapshot, scratch, filter_keys)
                for snapshot in prior_snapshots
            )
            groups = groups.join(reduce(DataFrame.union, matches), "witness", "left")
            class_id = F.coalesce("class_id", class_id)
        buckets = store("buckets", groups.withColumn("class_id", class_id))
    n_shards = max(math.ceil(buckets.count() / filter_keys), 8)
    new_digests = _filter_first_seen(buckets).select(
        "digest", _shard_id(n_shards).alias("shard")
    )
    filters = (
        new_digests.groupBy("shard")
        .applyInArrow(_build_filter, _FILTER_SCHEMA)
        .withColumn("n_shards", F.lit(n_shards))
    )
    return Snapshot(rows, buckets, store("filters", filters))


def _match_snapshot_texts(
    groups: DataFrame,
    rows: DataFrame,
    snapshot: Snapshot,
    scratch: Scratch,
    filter_keys: int,
) -> DataFrame:
    """Return the ``witness`` and existing ``class_id`` of each group whose content is already in the snapshot."""
    candidates = snapshot.screen(groups.select("digest", "witness"), filter_keys)
    existing_digests = _filter_first_seen(snapshot.buckets).select("digest", "class_id")
    digest_matches = broadcast_if_small(
        scratch.store(
            candidates.join(existing_digests, "digest").select("witness", "class_id")
        )
    )
    incoming = rows.select(F.col("doc_id").alias("witness"), "content").join(
        digest_matches, "witness"
    )
    existing = snapshot.rows.select(F.col("doc_id").alias("class_id"), "content").join(
        digest_matches, "class_id"
    )
    return incoming.join(
        existing, ["witness", "class_id", "content"], "left_semi"
    ).select("witness", "class_id")


def _filter_first_seen(buckets: DataFrame) -> DataFrame:
    return buckets.where(F.col("class_id") == F.col("witness"))


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        contents = [
            text.translate(None, _WHITE_SPACE)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": pc.utf8_length(batch["text"]).cast(pa.int32()),
                "digest": [hashlib.sha256(content).digest() for content in contents],
                "content": contents,
            }
        )


def _digest_prefixes(rows: pa.Table) -> np.ndarray:
    """Return the first 8 bytes of each 32-byte digest as a little-endian uint64."""
    return get_bytes_and_offsets(rows["digest"].combine_chunks())[0].view("<u8")[::4]


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = BinaryFuseFilter.build(_digest_prefixes(digests))
    serialized = {
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
        "cells": [fuse_filter.cells.tobytes()],
    }
    return pa.table({"shard": digests["shard"][:1], **serialized})
