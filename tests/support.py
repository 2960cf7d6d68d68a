"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tiercraft.schema import PROFILE_TYPES, TABLE_TYPES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# A synthetic developer profile with typical values.
DEFAULT_PROFILE = dict(
    zip(
        PROFILE_TYPES,
        [
            "dev_1",
            500,
            90,
            50,
            30,
            19,
            12,
            1.585,
            3,
            "a",
            "a,b,c",
            0.8,
            0.5,
            0.2,
            40.0,
            0.25,
            2.0,
            60.0,
        ]
        + [1, 0, 1, 0, 2.0, 0.2, 1100, 3.0, 0.6, 0.5, 1, "standard"],
        strict=True,
    )
)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named input table's schema. Missing fields are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_profile_rows(*overrides):
    """Build one profile per dict of overrides, starting from the defaults with unique row and developer IDs."""
    return [
        {**DEFAULT_PROFILE, "row_id": i, "developer_id": f"dev_{i}", **fields}
        for i, fields in enumerate(overrides, 1)
    ]


def profiles(spark, *overrides):
    return make_dataframe(spark, "dev_profiles", make_profile_rows(*overrides))


def write_tables(data_dir, **tables):
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(df, *sort_cols):
    """Collect a DataFrame as a list of dicts, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match, ignoring row and column order and comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    sort_cols = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], (float, list)) for row in actual)
    ]

    def sort_key(row):
        return [repr(row[name]) for name in sort_cols]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {left}"


def _values_match(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def macro_f1(actual, predicted):
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    return np.mean(
        [
            2
            * np.sum((actual == tier) & (predicted == tier))
            / (np.sum(actual == tier) + np.sum(predicted == tier))
            for tier in np.union1d(actual, predicted)
        ]
    )
