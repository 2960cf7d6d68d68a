"""Helpers to deduplicate streams, run streaming queries and upsert their results."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tiercraft.sources.keyed_table import KeyedTable
from tiercraft.sources.outputs import OutputFolder

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps that state
# off-heap and checkpoints only its changelog. A state store configured on the session takes precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A streaming query copies them when it starts."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, assuming rows with the same key are identical.

    Streaming deduplication has no partial aggregation, so a burst of retries would all go to one task. To limit
    this skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def run_available_now(writer: DataStreamWriter, output: OutputFolder) -> None:
    """Process all input that arrived since the last run with this output directory, then stop."""
    with _default_state_settings(output.spark):
        query = (
            writer.option("checkpointLocation", output.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], output: OutputFolder, table_name: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into ``table_name`` and return that table."""
    table = KeyedTable(output.spark, output.path(table_name), aggregate_df.schema, keys)
    run_available_now(
        aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert), output
    )
    return table.read()
