"""Output folder management for jobs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiercraft.session import run_concurrently
from tiercraft.sources.csv_files import read_csv, write_csv
from tiercraft.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under one root path. Writing to an existing name overwrites only that output."""

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> "OutputFolder":
        """Open ``out_dir``, defaulting to a new folder on shared storage named after the job."""
        root = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as CSV and read it back to avoid recomputation downstream."""
        write_csv(df, self.path(name), "overwrite")
        return read_csv(self.spark, self.path(name), df.schema)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write a large table as CSV and return a Parquet copy, which is splittable and supports column pruning."""
        materialized_df = materialize(df)
        write_csv(materialized_df, self.path(name), "overwrite")
        return materialized_df

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def reports(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent CSV reports concurrently."""
        writers = {
            name: lambda name=name: self.csv(name, builders[name]())
            for name in builders
        }
        return run_concurrently(self.spark, writers)
