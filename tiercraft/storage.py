"""Utilities for small files and scratch storage on the cluster's shared file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "tiercraft.scratch.folder"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _locate(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def compute_fingerprint(spark: SparkSession, *patterns: str) -> str:
    """Hash the paths, sizes and modification times of the files under the given glob patterns without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_text``."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a small document, such as fitted parameters, as a single JSON file."""
    write_text(spark, path, json.dumps(document, ensure_ascii=False))


def read_json(spark: SparkSession, path: str):
    """Read a document written by ``write_json``."""
    return json.loads(read_text(spark, path))


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else a folder in the session's warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        if root.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tiercraft/{purpose}-{uuid.uuid4().hex}"


class Scratch:
    """Manage a job's intermediate Parquet tables under the shared scratch root.

    The tables survive executor loss, allow column pruning in later scans and provide size statistics for join planning.
    They are deleted when the ``with`` block exits, or on application exit at the latest. ``compression`` overrides
    the session's Parquet codec.
    """

    def __init__(self, compression: str | None = None) -> None:
        self._compression = compression
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._tables))

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a scratch table and return a DataFrame that reads from it."""
        path = new_scratch_path(rows.sparkSession, "scratch")
        _delete_on_exit(rows.sparkSession, path)
        table = _write_and_reopen(rows, path, self._compression)
        self._tables.append((table, path))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete scratch tables that are no longer needed. DataFrames not returned by ``store`` are ignored."""
        ids_to_release = {id(table) for table in tables}
        for table, path in self._tables:
            if id(table) in ids_to_release:
                delete_scratch_dir(table.sparkSession, path)
        self._tables = [
            (table, path)
            for table, path in self._tables
            if id(table) not in ids_to_release
        ]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory and, on exit, delete everything materialized in the scope, including by child threads.

    Run a job and write or collect its result within one scope to avoid leaking scratch tables.
    """
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "scratch")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    _delete_on_exit(spark, scope_dir)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield scope_dir
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        delete_scratch_dir(spark, scope_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table kept until the enclosing ``scratch_scope`` (or the application, if none) exits."""
    scope_dir = rows.sparkSession.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return (
        _write_and_reopen(rows, f"{scope_dir}/{uuid.uuid4().hex}")
        if scope_dir
        else Scratch().store(rows)
    )


def delete_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created during this run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _delete_on_exit(spark: SparkSession, unused_path: str) -> None:
    file_system, hadoop_path = _locate(spark, unused_path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def _write_and_reopen(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, mode="append", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
