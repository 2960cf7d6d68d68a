"""DataFrame helpers shared by the corpus operators: deduplication by key, size-aware joins and skew handling."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.llm.arrays import SLICE_BYTES
from tiercraft.storage import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum row count for broadcasting a narrow table (a few short columns).
BROADCAST_ROWS = 500_000
_HOT_KEYS = 2_000
# A salted join sends about this many rows of one key to the same task.
_SALT_ROWS = 10_000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> bool:
    """Limit Arrow batches to 2 MB unless the session already has a limit. Return whether the limit was applied.

    With wide rows, Spark's default batches reach tens of megabytes, and several copies of each are held off-heap.
    """
    if is_unset := spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    return is_unset


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``use_small_arrow_batches`` within a ``with`` block, restoring the configuration on exit."""
    was_unset = use_small_arrow_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``content`` value for each key.

    Checks for duplicate keys first, so full rows are not shuffled when the keys are already unique.
    """
    rows = rows.where(F.col(key).isNotNull())
    if not rows.groupBy(key).count().where("count > 1").count():
        return rows
    packed = rows.select(F.struct("*").alias("row"))
    window_spec = Window.partitionBy(f"row.{key}").orderBy(
        F.desc(f"row.{content}"), F.to_json("row")
    )
    return (
        packed.withColumn("place", F.row_number().over(window_spec))
        .where("place = 1")
        .select("row.*")
    )


def prepare_corpus(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)
    )


def is_small(stored: DataFrame) -> bool:
    """Return whether a narrow, materialized table has few enough rows to broadcast. Triggers a count."""
    return stored.count() <= BROADCAST_ROWS


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, otherwise a sort-merge join."""
    return F.broadcast(stored) if is_small(stored) else stored.hint("merge")


def filter_by_doc_ids(docs: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``stored_ids`` on ``doc_id``. A small ID table is broadcast to avoid shuffling texts."""
    doc_ids = broadcast_if_small(stored_ids.select("doc_id")).alias("wanted")
    return docs.alias("docs").join(
        doc_ids, F.col("docs.doc_id") == F.col("wanted.doc_id"), "left_semi"
    )


def skew_aware_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, weight: str
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with unique keys, whose ``weight`` column is each key's row count.

    If the table is too large to broadcast, its 2,000 hottest keys are still broadcast, so no shuffled key accounts for
    more than 1/2,000 of the rows.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), key)
    hot_keys = F.broadcast(lookup.orderBy(F.desc(weight), key).limit(_HOT_KEYS))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(lookup, key)
    )


def salt(
    rows: DataFrame, lookup: DataFrame, key: str, size: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join, splitting each key into buckets of about ``size`` rows.

    Each lookup row is replicated once per bucket of its key, so only hot keys are copied and unused keys are dropped.
    """
    salt_counts = scratch.store(
        rows.groupBy(key).agg(F.ceil(F.count("*") / size).alias("n_parts"))
    )
    salted = skew_aware_lookup(rows, salt_counts, key, "n_parts").withColumn(
        "salt", F.pmod(F.xxhash64(*rows.columns), "n_parts")
    )
    replicated = lookup.join(broadcast_if_small(salt_counts), key).withColumn(
        "salt", F.expr("explode(sequence(0, n_parts - 1))")
    )
    return salted.drop("n_parts"), replicated.drop("n_parts")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Sort-merge join on a salted key to spread hot keys across tasks. The lookup table may have wide rows."""
    salted, replicated = salt(rows, lookup, key, _SALT_ROWS, scratch)
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt")


def join_skewed(
    rows: DataFrame, stored: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Join skewed rows to a narrow, materialized table: broadcast it if small, otherwise use a salted join."""
    return (
        rows.join(F.broadcast(stored), key)
        if is_small(stored)
        else salted_join(rows, stored, key, scratch)
    )


def bounded_sample(stored: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest seeded hash of a unique key, sorting only about that many rows."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / 2.0**53
    return (
        stored.where(unit_hash < (1.1 * size + 500) / max(stored.count(), 1))
        .orderBy(unit_hash, key)
        .limit(size)
    )


def doc_id_fold(n_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the ``doc_id`` string modulo ``n_folds``, which is reproducible outside Spark."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
