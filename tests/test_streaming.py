"""Streams give the batch answer for any arrival order and batch size, across restarts and crashes."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import get_latest_records, read_upload
from tests.support import assert_same_rows, records, run_sql
from tiercraft.plain_sql import load_plain_sql
from tiercraft.sources import keyed_table
from tiercraft.sources.csv_files import read_csv
from tiercraft.streaming import jobs
from tiercraft.streaming.quality import LabelStore


class Feed:
    """Delivers a table's rows in random order, as four files, into a data folder of its own."""

    def __init__(self, source_dir, table, folder):
        self.rows = pq.read_table(f"{source_dir}/{table}.parquet")
        self.order = random.Random(3).sample(range(len(self.rows)), len(self.rows))
        self.data_dir = str(folder)
        self.out_dir = str(folder / "out")
        self.table_dir = folder / f"{table}.parquet"
        self.table_dir.mkdir()
        shutil.copy(f"{source_dir}/dev_profiles.parquet", folder)

    def run(self, spark, job, *parts):
        for part in parts:
            pq.write_table(
                self.rows.take(self.order[part::4]), self.table_dir / f"{part}.parquet"
            )
        return records(job(spark, self.data_dir, self.out_dir, files_per_batch=1))


@pytest.mark.parametrize(
    "committed", [False, True], ids=["crash_before_commit", "crash_after_commit"]
)
@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_activity_totals, "dev_activity"),
        (jobs.stream_monthly_commits, "dev_activity"),
        (jobs.stream_model_quality, "model_outputs"),
    ],
)
def test_aggregates_survive_a_crash(
    spark, awkward_dir, tmp_path, job, table, committed
):
    feed = Feed(awkward_dir, table, tmp_path)
    write_json = keyed_table.write_json

    def crash(*marker):
        if committed:
            write_json(*marker)
        raise InterruptedError

    feed.run(spark, job, 0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(keyed_table, "write_json", crash)
        feed.run(spark, job, 1, 2)
    assert_same_rows(
        feed.run(spark, job, 3), run_sql(awkward_dir, load_plain_sql(job.__name__))
    )


def test_a_batch_reads_only_the_labels_near_its_rows(spark, tmp_path):
    store = LabelStore(
        spark.range(0, 500_000, 100).selectExpr("id AS row_id", "1 AS actual"),
        f"{tmp_path}/labels",
    )
    found = store.for_rows(spark.range(70_000, 70_250).toDF("row_id"))
    for elsewhere in (
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != "folder=1"
    ):
        elsewhere.write_text("made unreadable for the test")
    assert sorted(row.row_id for row in found.collect()) == [70_000, 70_100, 70_200]


def test_late_uploads_never_undo_newer_ones(spark, medium_dir, tmp_path):
    feed = Feed(medium_dir, "profile_files", tmp_path)
    feed.run(spark, jobs.stream_profile_files, 0, 1)
    assert_same_rows(
        feed.run(spark, jobs.stream_profile_files, 2, 3),
        get_latest_records(feed.rows.to_pylist()),
    )
    missing, _, bad = zip(*map(read_upload, feed.rows.to_pylist()))
    assert read_csv(spark, f"{feed.out_dir}/quarantined_records").count() == sum(
        map(len, bad)
    )
    assert read_csv(spark, f"{feed.out_dir}/rejected_files").count() == sum(
        map(bool, missing)
    )


def test_a_stream_leaves_the_session_settings_alone(spark, small_dir):
    before = spark.conf.getAll
    jobs.stream_monthly_commits(spark, small_dir)
    assert spark.conf.getAll == before
