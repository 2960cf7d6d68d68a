"""Streaming job entry points.

Each job processes the available input files, ``files_per_batch`` at a time, and returns its output table.
Rerunning with the same ``out_dir`` resumes from the checkpoint. No job uses a watermark: results must not
depend on arrival order, and author timestamps are too unreliable to use for dropping late data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercraft.ml.classifier import TierClassifier
from tiercraft.operators.activity import ACCOUNT, WORK_EVENT_KINDS
from tiercraft.operators.evaluation import MODEL, labels
from tiercraft.operators.ordering import first_row_per_key
from tiercraft.plans.neural import predict_export, train_export_classifier
from tiercraft.schema import DEVELOPER_ID, PROFILE_COLUMNS, ROW_ID
from tiercraft.session import run_concurrently
from tiercraft.sources import uploads
from tiercraft.sources.keyed_table import KeyedTable
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_profiles, read_stream
from tiercraft.storage import scratch_scope
from tiercraft.streaming import quality
from tiercraft.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    upsert_aggregate,
)


def stream_activity_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert per-account activity totals into ``totals``, deduplicating redelivered events."""
    events = read_stream(spark, data_dir, "dev_activity", files_per_batch).where(
        F.isnotnull(ACCOUNT)
    )
    totals = (
        deduplicate_stream(
            events.select("event_id", ACCOUNT, "event_kind", "recorded_at"),
            ["event_id"],
        )
        .groupBy(ACCOUNT)
        .agg(
            F.count("*").alias("n_events"),
            *[
                F.count_if(F.col("event_kind") == kind).alias(name)
                for name, kind in WORK_EVENT_KINDS.items()
            ],
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    return upsert_aggregate(
        totals,
        [ACCOUNT],
        OutputFolder.open(spark, out_dir, "stream_activity_totals"),
        "totals",
    )


def stream_monthly_commits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert commit counts per account and month into ``months``. Late commits update the month they occurred in."""
    events = read_stream(spark, data_dir, "dev_activity", files_per_batch).dropna(
        subset=[ACCOUNT, "occurred_at"]
    )
    keys = [ACCOUNT, "month_start"]
    commits = events.where("event_kind = 'commit'").withColumn(
        "month_start", F.trunc("occurred_at", "month")
    )
    commits = deduplicate_stream(commits.select("event_id", *keys), ["event_id"])
    monthly_counts = commits.groupBy(*keys).agg(F.count("*").alias("n_commits"))
    return upsert_aggregate(
        monthly_counts,
        keys,
        OutputFolder.open(spark, out_dir, "stream_monthly_commits"),
        "months",
    )


def stream_model_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each logged model's failed call count, macro F1 and accuracy into ``metrics``.

    The underlying counts are stored in ``tallies``. Each micro-batch reads only the label partitions for its row IDs.
    """
    output = OutputFolder.open(spark, out_dir, "stream_model_quality")
    model_outputs = deduplicate_stream(
        read_stream(spark, data_dir, "model_outputs", files_per_batch), [ROW_ID, MODEL]
    )
    counts_table = KeyedTable(
        spark,
        output.path("tallies"),
        StructType.fromDDL(quality.COUNTS_SCHEMA),
        [MODEL],
    )
    metrics_table = KeyedTable(
        spark,
        output.path("metrics"),
        StructType.fromDDL(quality.QUALITY_SCHEMA),
        [MODEL],
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        try:
            counts_table.upsert(
                quality.update_prediction_counts(
                    counts_table.read(), batch_df.persist(), label_store
                ),
                batch_id,
            )
            metrics_table.upsert(
                quality.build_quality_report(counts_table.read()), batch_id
            )
        finally:
            batch_df.unpersist()

    with scratch_scope(spark) as scratch_dir:
        label_store = quality.LabelStore(
            labels(read_profiles(spark, data_dir)), f"{scratch_dir}/labels"
        )
        run_available_now(
            model_outputs.writeStream.foreachBatch(update_metrics), output
        )
    return metrics_table.read()


def stream_profile_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each developer's latest profile by ``sent_at`` into ``profiles``. Late files never overwrite newer data.

    Unparseable input is written to ``rejected_files`` and ``quarantined_records``, partitioned by micro-batch.
    """
    output = OutputFolder.open(spark, out_dir, "stream_profile_files")
    files = read_stream(spark, data_dir, "profile_files", files_per_batch)
    columns = [*PROFILE_COLUMNS, *uploads.RECORD_KEY, "sent_at"]
    newest_first = [F.desc("sent_at"), F.desc("file_id"), F.asc("record_no")]
    schema = uploads.parse_records(files).select(*columns).schema
    table = KeyedTable(
        spark, output.path("profiles"), schema, [DEVELOPER_ID], newest_first
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = uploads.parse_records(batch_df).persist()
        profiles_with_id = (
            uploads.loaded_profiles(records, "sent_at")
            .where(F.isnotnull(DEVELOPER_ID))
            .select(*columns)
        )
        writes = {
            "files": lambda: output.csv(
                f"rejected_files/batch={batch_id}", uploads.rejected_files(batch_df)
            ),
            "records": lambda: output.csv(
                f"quarantined_records/batch={batch_id}",
                uploads.quarantined_records(records),
            ),
            "profiles": lambda: table.upsert(
                first_row_per_key(profiles_with_id, [DEVELOPER_ID], newest_first),
                batch_id,
            ),
        }
        try:
            run_concurrently(spark, writes)
        finally:
            records.unpersist()

    run_available_now(files.writeStream.foreachBatch(ingest_batch), output)
    return table.read()


def stream_external_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a predicted tier for each incoming export row to ``predictions``, exactly once.

    The classifier is trained and saved on the first run only, so every row is scored by the same model.
    """
    output = OutputFolder.open(spark, out_dir, "stream_external_scoring")
    if not TierClassifier.is_saved(spark, output.path("classifier")):
        train_export_classifier(spark, data_dir, output)
    users = read_stream(spark, data_dir, "external_users", files_per_batch)
    predictions = predict_export(
        users, TierClassifier.load(spark, output.path("classifier"))
    )
    predictions = predictions.select(
        ROW_ID, "login", "predicted_tier_index", "predicted_tier_name"
    )
    run_available_now(
        predictions.writeStream.format("parquet").option(
            "path", output.path("predictions")
        ),
        output,
    )
    return spark.read.schema(predictions.schema).parquet(output.path("predictions"))
