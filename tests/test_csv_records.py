"""Tests that reading CSV files in many small splits matches a sequential read."""

import csv
import gzip
import io
import random

import pytest

from tests.support import records
from tiercraft.plans.ingest import profile_load_report
from tiercraft.schema import PROFILE_COLUMNS, MissingColumnsError
from tiercraft.sources import csv_records
from tiercraft.sources.csv_files import read_csv, read_numbered_csv, read_typed_csv
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.profile_load import store_profiles
from tiercraft.sources.tables import read_profiles
from tiercraft.storage import Scratch

HEADER = "developer_id,developer_tier,total_commits,language_entropy,has_readme_pct"


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    return session


def collect_numbered_csv(spark, path):
    with Scratch() as scratch:
        df = read_numbered_csv(spark, str(path), {}, "no", scratch)
        return df.columns, sorted(map(tuple, df.collect()))


def is_closed(text):
    return list(csv.reader(io.StringIO(text + "\nend", newline="")))[-1] == ["end"]


def test_random_quotes_and_line_endings_match_sequential_reader(spark, tmp_path):
    rng, expected = random.Random(0), []
    texts = (
        "".join(rng.choices('",\n\rxé', [3, 3, 3, 1, 4, 1], k=rng.randrange(150)))
        for _ in range(60)
    )
    for i, text in enumerate(filter(is_closed, texts)):
        header = (
            rng.choice(["", "﻿", "\n\r\n" * 15])
            + 'a,"b\nc",d'
            + rng.choice(["\n", "\r\n", "\r"])
        )
        (tmp_path / f"{i:02}.csv").write_bytes((header + text).encode())
        expected += [
            (row + [""] * 2)[:3]
            for row in csv.reader(io.StringIO(text, newline=""))
            if row
        ]
    columns, actual = collect_numbered_csv(session_with_split_size(spark, 30), tmp_path)
    assert columns == ["no", "a", "b\nc", "d"] and len(expected) > 200
    assert [
        (record_no, [value or "" for value in row]) for record_no, *row in actual
    ] == list(enumerate(expected, 1))


def test_parallel_read_of_large_multiline_file_matches_single_task_read(
    spark, tmp_path
):
    # The long value looks like CSV records and contains no quotes, so a task can't tell it is inside a quoted field.
    notes = ['"first\nsecond"', '3.5" disk', '"said ""maybe"",\n\ntwice"', "", '""']
    lines = [f"{i},{notes[i % 5]}" for i in range(20_000)]
    lines[7_000] = '7000,"' + "1,not a record\n" * 6_000 + '"'
    path = tmp_path / "notes.csv"
    session = session_with_split_size(spark, 20_000)
    path.write_text("\n".join(["id,note", *lines]))
    assert csv_records._read_lines(session, str(path)).rdd.getNumPartitions() > 15
    parallel_df = read_typed_csv(session, str(path), {"id": "int"})
    single_task_df = read_csv(spark, str(path), parallel_df.schema)
    assert single_task_df.rdd.getNumPartitions() == 1 and records(
        parallel_df, "id"
    ) == records(single_task_df, "id")


def test_handles_irregular_headers_and_compressed_or_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    (tmp_path / "b.csv").write_text("x,,X,no")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b'x,,X,no\n1,"",\n'))
    assert collect_numbered_csv(spark, tmp_path) == (
        ["no", "x", "_c1", "X_c2", "no_c3"],
        [(1, "1", "", None, None)],
    )
    assert collect_numbered_csv(spark, tmp_path / "a.csv") == (["no"], [])
    (tmp_path / "d.csv").write_text("y\n2")
    with pytest.raises(ValueError, match=r"b\.csv and .*d\.csv have different headers"):
        collect_numbered_csv(spark, tmp_path)


def test_export_is_stored_in_record_order_with_load_report(spark, tmp_path):
    lines = [
        f"{HEADER},note.text",
        'b,2,12.0,NaN,0.5,3.5" disk',
        "",
        'b,2,1,1,1,"x\r\ny"',
        ',7,n/a,1,1,""',
        ",0,1,1,1",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    for _ in range(2):
        report_df = profile_load_report(
            spark, "unused", tmp_path / "out", f"{tmp_path}/export.csv"
        )
    assert report_df.collect() == [(4, 31, 4 * 25 + 4, 2, 1, 0, 2, 25, 0, 50)]
    stored_df = spark.read.parquet(f"{tmp_path}/out/profiles")
    assert stored_df.columns == ["record_no", *PROFILE_COLUMNS, "note.text"]
    actual = sorted(
        stored_df.select(
            "record_no", "developer_id", "total_commits", "`note.text`"
        ).collect()
    )
    assert actual == [
        (1, "b", 12, '3.5" disk'),
        (2, "b", 1, "x\r\ny"),
        (3, None, None, None),
        (4, None, 1, None),
    ]
    assert (
        dict(read_csv(spark, f"{tmp_path}/out/null_counts").collect())[
            "language_entropy"
        ]
        == 1
    )


def test_missing_columns_error_names_offending_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\na,0,1,1,1")
    (tmp_path / "b.csv").write_text("developer_id,total_commits,has_readme_pct\na,1,1")
    with pytest.raises(
        MissingColumnsError,
        match=r"b\.csv lacks required columns: language_entropy, developer_tier",
    ):
        profile_load_report(spark, "unused", profile_csv=str(tmp_path))


def test_load_report_does_not_rescan_source(spark, small_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    profiles_df = read_profiles(spark, small_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result = store_profiles(
        profiles_df.mapInArrow(count_rows, profiles_df.schema),
        OutputFolder(spark, str(tmp_path)),
    )
    assert (
        result.report.first().n_rows
        == result.profiles.count()
        == profiles_df.count()
        == rows_read.value
    )
