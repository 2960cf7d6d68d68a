import datetime as dt
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import parse_csv_line, read_upload, parse_value
from tests.support import assert_same_rows, make_profile_rows, records, write_tables
from tiercraft.functions.parsing import is_well_formed, parse_as, split_fields
from tiercraft.plans import ingest
from tiercraft.schema import PROFILE_COLUMNS
from tiercraft.session import create_local_dataframe
from tiercraft.sources.csv_files import read_csv

HEADER = "developer_id,total_commits,language_entropy,has_readme_pct,developer_tier"
# Synthetic CSV uploads, most of them deliberately malformed.
TEXTS = [
    None,
    "",
    "\n\r\n",
    HEADER,
    HEADER.upper() + "\na,1,1,1,1",
    "developer_id, total_commits\na,1",
    f"\N{BOM}\r\n\n{HEADER}\r\n\r\na,12.0,n/a,1e-1,2\r\n\r\nb\r\n",
    f'{HEADER}\n"x,""y""",1,1,1,0\n"open,1\n"shut"x,1\na,1,1,1,1,extra\n"",,,,\n,\n \nsay "hi",1.5,inf,NaN,3e0\r',
    '"developer_tier",other,has_readme_pct,language_entropy,total_commits,developer_id,developer_id\n1,z,.5,2.,+7,a,b',
    f'{HEADER}\n"{"long, " * 30_000}{chr(34) * 20_000}",1,1,1,1\n{HEADER}',
]
UPLOADS = [
    {
        "file_id": file_id,
        "file_name": f"upload_{file_id}.csv",
        "sent_at": dt.datetime(2025, 1, 1),
        "csv_text": text,
    }
    for file_id, text in enumerate(TEXTS)
]


def expected_report(upload):
    missing_columns, valid_records, invalid_records = read_upload(upload)
    tiers = [record["developer_tier"] for record in valid_records]
    counts = {
        "n_rows": len(valid_records),
        "n_quarantined": len(invalid_records),
        "null_cells": sum(
            record[name] is None for record in valid_records for name in PROFILE_COLUMNS
        ),
        "repeated_ids": len(valid_records)
        - len({record["developer_id"] for record in valid_records}),
        "n_beginner": tiers.count(0),
        "n_intermediate": tiers.count(1),
        "n_expert": tiers.count(2),
    }
    status = {
        "file_id": upload["file_id"],
        "accepted": not missing_columns,
        "missing_columns": ",".join(missing_columns),
    }
    return status | (dict.fromkeys(counts) if missing_columns else counts)


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_csv_parsing_matches_reference_on_random_lines(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a,,"" \r', k=rng.randint(1, 9))) for _ in range(4000)]
    df = create_local_dataframe(spark, zip(texts), "s string")
    for line, well_formed, fields in df.select(
        "s", is_well_formed(df.s), split_fields(df.s)
    ).collect():
        assert (fields if well_formed else None) == parse_csv_line(line), line


@pytest.mark.parametrize("kind", ["int", "bigint", "double"])
def test_numeric_parsing_is_strict(spark, kind):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("0019..e+- ", k=rng.randint(1, 6))) for _ in range(4000)
    ]
    texts += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807.0",
        "9223372036854775808",
        "1e400",
    ]
    texts += [
        "9007199254740993",
        "1e-400",
        "0e999",
        "1." + "0" * 60,
        "1." + "0" * 60 + "1",
        "1" + "0" * 50 + "e-50",
    ]
    texts += ["0" * 50 + "7", "0." + "0" * 50 + "1e51"]
    texts += ["1f", "1d", "0x10", "1_0", "NaN", "Infinity", "\t1", "1\n", "１２"]
    parsed_df = create_local_dataframe(
        spark, [(text,) for text in texts], "s string"
    ).select("s", parse_as(F.col("s"), kind))
    assert dict(parsed_df.collect()) == {
        text: parse_value(text, kind) for text in texts
    }


def test_upload_validation_matches_reference(spark, medium_dir):
    expected = [
        expected_report(upload)
        for upload in read_parquet_rows(medium_dir, "profile_files")
    ]
    assert_same_rows(
        records(ingest.validate_profile_files(spark, medium_dir)), expected
    )


def test_load_overwrites_previous_output_and_quarantines_invalid_input(
    spark, small_dir, medium_dir, tmp_path
):
    ingest.load_profile_files(spark, small_dir, tmp_path)
    loaded_df = ingest.load_profile_files(spark, medium_dir, tmp_path)
    missing_columns, valid_records, invalid_records = zip(
        *map(read_upload, read_parquet_rows(medium_dir, "profile_files"))
    )
    assert_same_rows(records(loaded_df), sum(valid_records, []))
    assert_same_rows(
        records(read_csv(spark, f"{tmp_path}/quarantined_records")),
        sum(invalid_records, []),
    )
    assert read_csv(spark, f"{tmp_path}/rejected_files").count() == sum(
        map(bool, missing_columns)
    )


def test_merge_keeps_first_row_per_developer(spark, medium_dir):
    candidates = sorted(
        read_parquet_rows(medium_dir, "dev_profiles"), key=lambda row: row["row_id"]
    )
    for upload in sorted(
        read_parquet_rows(medium_dir, "profile_files"), key=lambda row: row["file_id"]
    ):
        candidates += read_upload(upload)[1]
    first_row_by_id = {
        row["developer_id"]: row
        for row in reversed(candidates)
        if row["developer_id"] is not None
    }
    expected = [
        dict.fromkeys(("row_id", "file_id", "record_no"))
        | {
            name: None if isinstance(v, float) and not math.isfinite(v) else v
            for name, v in row.items()
        }
        for row in first_row_by_id.values()
    ]
    assert_same_rows(records(ingest.merge_profile_files(spark, medium_dir)), expected)


def test_merging_overlapping_batches_matches_single_merge(spark, tmp_path):
    def run_merge(uploads, output_name):
        existing_rows = make_profile_rows({"developer_id": "b"}, {"developer_id": None})
        data_dir = write_tables(
            tmp_path / f"input_{len(uploads)}",
            dev_profiles=existing_rows,
            profile_files=uploads,
        )
        return records(
            ingest.merge_profile_files(spark, data_dir, tmp_path / output_name)
        )

    run_merge(UPLOADS[:8], "stepwise")
    assert_same_rows(run_merge(UPLOADS[7:], "stepwise"), run_merge(UPLOADS, "at_once"))
