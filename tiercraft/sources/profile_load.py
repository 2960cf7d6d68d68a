"""Load profiles into a typed table and collect load metrics during the write."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiercraft.operators.reshape import nullify_non_finite
from tiercraft.schema import (
    DEVELOPER_ID,
    LABEL,
    PROFILE_COLUMNS,
    PROFILE_TYPES,
    REQUIRED_COLUMNS,
    TIER_NAMES,
    to_ddl,
)
from tiercraft.session import create_local_dataframe
from tiercraft.sources.csv_files import read_numbered_csv
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import add_missing_profile_columns
from tiercraft.storage import Scratch

log = logging.getLogger(__name__)

RECORD_NO = "record_no"
_LOWERCASE_TIER_NAMES = [name.lower() for name in TIER_NAMES]


class LoadResult(NamedTuple):
    """The stored profiles and their single-row load report."""

    profiles: DataFrame
    report: DataFrame


def load_export(path: str, output: OutputFolder) -> LoadResult:
    """Load a profile CSV file or directory of any size and write it with ``store_profiles``.

    Every record gets a ``record_no``, including duplicates. Extra columns follow the profile columns as strings. Empty
    strings and unparseable or infinite numbers become null. Missing required columns raise ``MissingColumnsError``.
    """
    with Scratch() as scratch:
        df = read_numbered_csv(
            output.spark, path, PROFILE_TYPES, RECORD_NO, scratch, REQUIRED_COLUMNS
        )
        df = add_missing_profile_columns(df, path)
        columns = {name: F.col(f"`{name.replace('`', '``')}`") for name in df.columns}
        columns |= {
            name: F.nullif(columns[name], F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        column_order = dict.fromkeys([RECORD_NO, *PROFILE_COLUMNS, *columns])
        return store_profiles(
            df.select(*(columns[name].alias(name) for name in column_order)), output
        )


def store_profiles(profiles: DataFrame, output: OutputFolder) -> LoadResult:
    """Write the key and profile columns to the ``profiles`` table, along with ``load_report`` and ``null_counts``.

    The report counts rows, non-key columns, nulls in the profile columns and duplicate IDs (treating null as one ID),
    and gives each tier's count and percentage of all rows. Metrics are observed during the write, so the source is
    read only once. Counting duplicates requires a shuffle, so it runs against the stored table instead.
    """
    observation = Observation()
    tier_aggs = (
        F.count_if(F.col(LABEL) == tier).alias(name)
        for tier, name in enumerate(_LOWERCASE_TIER_NAMES)
    )
    null_aggs = (F.count_if(F.isnull(name)).alias(name) for name in PROFILE_COLUMNS)
    stored_df = output.table(
        "profiles",
        nullify_non_finite(profiles).observe(
            observation, F.count("*").alias("n_rows"), *tier_aggs, *null_aggs
        ),
    )

    metrics = observation.get
    n_rows = metrics["n_rows"]
    null_counts = {name: metrics[name] for name in PROFILE_COLUMNS}
    counts = {
        "n_rows": n_rows,
        "n_columns": len(stored_df.columns) - 1,
        "null_cells": sum(null_counts.values()),
        "repeated_ids": n_rows - stored_df.select(DEVELOPER_ID).distinct().count(),
        **{f"n_{name}": metrics[name] for name in _LOWERCASE_TIER_NAMES},
    }
    percentages = {
        f"percent_{name}": 100 * metrics[name] / n_rows if n_rows else None
        for name in _LOWERCASE_TIER_NAMES
    }
    log.info("Loaded %s", counts)
    schema = to_ddl(
        dict.fromkeys(counts, "bigint") | dict.fromkeys(percentages, "double")
    )
    output.csv(
        "null_counts",
        create_local_dataframe(
            output.spark, null_counts.items(), "column_name string, n_nulls bigint"
        ),
    )
    return LoadResult(
        stored_df,
        output.csv(
            "load_report",
            create_local_dataframe(
                output.spark, [(counts | percentages).values()], schema
            ),
        ),
    )
