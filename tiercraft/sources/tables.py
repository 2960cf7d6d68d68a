"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` or ``<name>.csv``."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.schema import (
    PROFILE_TYPES,
    REQUIRED_COLUMNS,
    ROW_ID,
    TABLE_TYPES,
    to_ddl,
    require_columns,
)
from tiercraft.sources.csv_files import (
    read_csv_header,
    read_numbered_csv,
    read_typed_csv,
)
from tiercraft.sources.uploads import loaded_profiles, parse_records
from tiercraft.storage import Scratch, exists, compute_fingerprint, materialize

log = logging.getLogger(__name__)

# Tables keyed by row position in load order.
_POSITION_KEYED_TABLES = ("dev_profiles", "external_users")


def _scan(
    spark: SparkSession, data_dir: str, table_name: str, multiline: bool | None = None
) -> DataFrame:
    parquet_path = f"{data_dir}/{table_name}.parquet"
    csv_path = f"{data_dir}/{table_name}.csv"
    if exists(spark, parquet_path) or not exists(spark, csv_path):
        return spark.read.parquet(parquet_path)
    return _scan_csv(spark, csv_path, table_name, multiline)


def _scan_csv(
    spark: SparkSession, path: str, table_name: str, multiline: bool | None = None
) -> DataFrame:
    if table_name in _POSITION_KEYED_TABLES and ROW_ID not in read_csv_header(
        spark, path
    ):
        with Scratch() as scratch:
            return materialize(
                read_numbered_csv(spark, path, TABLE_TYPES[table_name], ROW_ID, scratch)
            )
    return read_typed_csv(spark, path, TABLE_TYPES[table_name], multiline)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, multiline: bool | None = None
) -> DataFrame:
    """Read an input table, raising an error that lists any declared columns it is missing.

    For a CSV table, set ``multiline`` to indicate whether any value spans lines and skip the detection scan.
    """
    df = _scan(spark, data_dir, table_name, multiline)
    require_columns(df.columns, TABLE_TYPES[table_name], table_name)
    return df


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``row_id`` and the profile columns from the profile table.

    A missing required column raises an error; any other missing column is filled with nulls and logged as a warning.
    """
    return _to_profile_schema(_scan(spark, data_dir, "dev_profiles"), "dev_profiles")


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles from a CSV file or directory at any path, with the same schema handling as ``read_profiles``."""
    return _to_profile_schema(_scan_csv(spark, path, "dev_profiles"), path)


def _to_profile_schema(df: DataFrame, source: str) -> DataFrame:
    require_columns(df.columns, (ROW_ID, *REQUIRED_COLUMNS), source)
    return add_missing_profile_columns(df, source).select(ROW_ID, *PROFILE_TYPES)


def add_missing_profile_columns(df: DataFrame, source: str) -> DataFrame:
    """Add any missing profile columns as typed nulls and log a warning that identifies the source."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in PROFILE_TYPES.items()
        if name not in df.columns
    }
    if missing_columns:
        log.warning(
            "%s lacks %s; reading them as null", source, ", ".join(missing_columns)
        )
    return df.withColumns(missing_columns)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable profiles from all uploaded files, keyed by ``file_id`` and ``record_no``."""
    return loaded_profiles(parse_records(read_table(spark, data_dir, "profile_files")))


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> str:
    """Hash the paths, sizes and modification times of the given tables' files without opening them."""
    return compute_fingerprint(
        spark, f"{data_dir}/{{{','.join(table_names)}}}.{{parquet,csv}}"
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet input table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Never skip files because of their age. The braces make the path a glob, which lets it match a single file.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
