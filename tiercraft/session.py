"""SparkSession configuration and utilities."""

import pickle
import socket
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods. Wide projections run three times faster when split below this size.
    _METHOD_BYTES_SETTING: "8000",
    # Recording a Python call site for every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix sockets are faster than TCP for short Python tasks. Local only: cluster temp paths can be too long for a socket.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower()
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Large enough for a full batch of feature rows, so the batch sizes of concurrent jobs are unaffected.
_SMALL_BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with an externally created session."""
    builder = SparkSession.builder.appName("tiercraft").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if master.startswith("local") else {}
        )
    spark = builder.getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation for fitted state or report rows. It has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class CachedPickle:
    """Pickles a value once, including its class definitions, and reuses the bytes. Unpickles as the wrapped value."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast objects from this package to workers that may not have it installed."""
    return spark.sparkContext.broadcast(CachedPickle(value))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Large binary values fill Spark's 64 MB batches, and allocating those takes longer than processing them.
    """
    return _temporary_conf_default(spark, _BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily keep generated methods small enough to JIT-compile, unless the session already sets a limit."""
    return _temporary_conf_default(
        spark, _METHOD_BYTES_SETTING, DEFAULT_SETTINGS[_METHOD_BYTES_SETTING]
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int | str
) -> Iterator[None]:
    is_unset = spark.conf.get(setting, None) is None
    if is_unset:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(setting)


def run_concurrently(
    spark: SparkSession, actions: Mapping[object, Callable[[], object]]
) -> dict:
    """Run independent Spark actions concurrently to use idle cores, and return their results under the same keys."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
