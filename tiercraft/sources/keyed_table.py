"""Upserts into plain Parquet folders, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercraft.operators.ordering import first_row_per_key
from tiercraft.session import create_local_dataframe
from tiercraft.storage import glob_paths, delete_scratch_dir, write_json

_COMMIT_MARKER = "_COMMITTED"
_VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each write goes to a new versioned folder that is visible only once its commit marker exists, so a failed write
    leaves the table unchanged. An upsert stores only the changed rows; every ``snapshot_every`` writes, the table is
    compacted into a full snapshot to keep reads fast. Rows are deduplicated by key, keeping the first by
    ``precedence`` and breaking ties by latest version.

    A snapshot retains the folders it supersedes for in-flight readers, and deletes older ones written by this
    instance. Expired folders from previous runs are never read again and can be deleted manually.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[Column] = ()
    snapshot_every: int = 20
    _written: dict[int, str] = field(default_factory=dict, init=False)

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        folders = self._live_folders()
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        rows = self._scan(folders)
        return (self._winners(rows) if len(folders) > 1 else rows).drop(_VERSION_COLUMN)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, which must have at most one row per key. Replaying the latest version is idempotent."""
        folders = self._live_folders()
        changes = changes.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint"))
        current_version = _latest_version(folders)
        if version < current_version:
            raise ValueError(
                f"{self.path} is already past version {version}; was its checkpoint lost?"
            )
        if version == current_version:
            # A replayed micro-batch must still be computed, or its streaming state would not be saved.
            changes.write.format("noop").mode("append").save()
        elif len(folders) < self.snapshot_every:
            self._commit(changes, version, "changes")
        else:
            self._commit(
                self._winners(self._scan(folders).unionByName(changes)),
                version,
                "snapshot",
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing ``rows`` as a new snapshot."""
        version = _latest_version(self._live_folders()) + 1
        self._commit(
            rows.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint")),
            version,
            "snapshot",
        )

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.path}/{version:012d}-{kind}"
        min_live_version = _latest_version(self._live_folders()[:1])
        rows.write.mode("overwrite").parquet(folder)
        write_json(self.spark, f"{folder}/{_COMMIT_MARKER}", {"version": version})
        self._written[version] = folder
        if kind == "snapshot":
            for expired_version in [v for v in self._written if v < min_live_version]:
                delete_scratch_dir(self.spark, self._written.pop(expired_version))

    def _live_folders(self) -> list[str]:
        folders = [
            path.rpartition("/")[0]
            for path in glob_paths(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        ]
        snapshot_indices = [
            index
            for index, folder in enumerate(folders)
            if folder.endswith("-snapshot")
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType(list(self.schema)).add(_VERSION_COLUMN, "long")
        ).parquet(*folders)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return first_row_per_key(
            rows, self.keys, [*self.precedence, F.desc(_VERSION_COLUMN)]
        )


def _latest_version(folders: list[str]) -> int:
    return int(folders[-1].rpartition("/")[2].partition("-")[0]) if folders else -1
