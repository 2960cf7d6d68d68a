"""Round-trip-safe CSV I/O that preserves quotes, line breaks, whitespace, and empty strings as distinct from nulls."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from tiercraft.functions.parsing import parse_as
from tiercraft.schema import require_columns
from tiercraft.sources.csv_records import (
    has_quoted_line_breaks,
    parse_record_fields,
    scan_records,
)
from tiercraft.storage import Scratch, materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A null is written as an empty field and an empty string as "". The reader only distinguishes them if nullValue is
# some other string, so use a random sentinel that cannot collide with stored values.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
}


def _nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files with headers. Arrays, maps and structs are stored as JSON."""
    json_columns = {
        field.name: F.to_json(field.name) for field in _nested_fields(df.schema)
    }
    df.withColumns(json_columns).write.options(**_CSV_OPTIONS).mode(mode).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV written by ``write_csv``. Headers must match ``schema``; if it is omitted, types are inferred."""
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    nested = _nested_fields(schema)
    flat_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested else field
            for field in schema
        ]
    )
    df = reader.csv(path, flat_schema, lineSep="\n")
    return df.withColumns(
        {field.name: F.from_json(field.name, field.dataType) for field in nested}
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or folder."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_typed_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV with columns in any order, casting those listed in ``types``.

    Unparseable values become null and other columns remain strings. Large files are always split across tasks, but
    multiline values require the extra steps of ``read_numbered_csv``. If ``multiline`` is not specified, the input is
    scanned to detect them.
    """
    if has_quoted_line_breaks(spark, path) if multiline is None else multiline:
        with Scratch() as scratch:
            return materialize(
                read_numbered_csv(spark, path, types, "_record_no", scratch).drop(
                    "_record_no"
                )
            )
    raw_df = spark.read.options(**{**_READ_OPTIONS, "multiLine": False}).csv(path)
    return raw_df.withColumns(
        {
            name: parse_as(F.col(name), types[name])
            for name in raw_df.columns
            if name in types
        }
    )


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    key: str,
    scratch: Scratch,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV like ``read_typed_csv``, prepending a ``key`` column with the 1-based record number in file order.

    All files must share a header containing the ``required`` columns. Empty or duplicate names are suffixed with their
    index. Short records are padded with nulls and extra fields are ignored. An unclosed quote raises an error.
    """
    records = scan_records(spark, path, scratch).withColumn(
        "fields", parse_record_fields(F.col("text"))
    )
    headers = (
        records.where("is_header").groupBy("fields").agg(F.min("file").alias("file"))
    )
    n_missing = F.size(
        F.array_except(F.lit(list(required)).cast("array<string>"), "fields")
    )
    (header, file), *other_headers = headers.orderBy(n_missing.desc(), "file").take(
        2
    ) or [([], path)]
    require_columns(header, required, file)
    if other_headers:
        raise ValueError(f"{file} and {other_headers[0].file} have different headers")

    columns = {key.lower(): F.col("record_no").alias(key)}
    for index, name in enumerate(header):
        while not name or name.lower() in columns:
            name = f"{name or ''}_c{index}"
        raw_value = F.get("fields", index)
        columns[name.lower()] = (
            parse_as(raw_value, types[name]) if name in types else raw_value
        ).alias(name)
    return records.where("NOT is_header").select(*columns.values())
