"""Jobs that validate, load and merge profile files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercraft.schema import DEVELOPER_ID, ROW_ID
from tiercraft.sources import uploads
from tiercraft.sources.keyed_table import KeyedTable
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.profile_load import load_export, store_profiles
from tiercraft.sources.tables import read_profiles, read_table
from tiercraft.storage import materialize


def profile_load_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile_csv: str | None = None,
) -> DataFrame:
    """Load profiles into a typed table and report its size, nulls, duplicate IDs and tiers in the same pass.

    ``profile_csv`` is a CSV export of any size to load instead of the profiles in ``data_dir``; its values may contain
    line breaks and unescaped quotes. Writes ``profiles`` (Parquet), ``load_report`` and ``null_counts``.
    """
    out = OutputFolder.open(spark, out_dir, "profile_load_report")
    load_result = (
        load_export(profile_csv, out)
        if profile_csv
        else store_profiles(read_profiles(spark, data_dir), out)
    )
    return load_result.report


def validate_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for the required columns and report how much usable data it contains."""
    return uploads.validation_report(read_table(spark, data_dir, "profile_files"))


def load_profile_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploads with any column order into one typed table, isolating bad records and files so the rest still load.

    Writes ``profiles`` (Parquet), ``quarantined_records`` and ``rejected_files``.
    """
    out = OutputFolder.open(spark, out_dir, "load_profile_files")
    files = read_table(spark, data_dir, "profile_files")
    records = materialize(uploads.parse_records(files))
    out.reports(
        {
            "quarantined_records": lambda: uploads.quarantined_records(records),
            "rejected_files": lambda: uploads.rejected_files(files),
        }
    )
    return out.table("profiles", uploads.loaded_profiles(records))


def merge_profile_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an insert-only merge of uploads into the stored profiles; existing developers are never updated.

    Writes a new version of ``merged_profiles``, retaining uploads from previous runs. Readers see the previous version
    until the new one is committed.
    """
    out = OutputFolder.open(spark, out_dir, "merge_profile_files")
    new_uploads = uploads.loaded_profiles(
        uploads.parse_records(read_table(spark, data_dir, "profile_files"))
    )
    table = KeyedTable(
        spark,
        out.path("merged_profiles"),
        StructType.fromDDL(uploads.MERGED_SCHEMA),
        [DEVELOPER_ID],
    )
    previous_uploads = table.read().where(F.isnull(ROW_ID)).drop(ROW_ID)
    table.replace(
        uploads.merge_uploads(
            read_profiles(spark, data_dir), previous_uploads.unionByName(new_uploads)
        )
    )
    return table.read()
