"""Order-dependent operations that never shuffle a whole table, or all rows of a hot key, to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.storage import materialize

# ``monotonically_increasing_id`` stores the row counter in this many low bits and the partition ID above them.
_COUNTER_BITS = 33


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys form one group.

    Spark applies the limit on both sides of the shuffle, so a hot key shuffles one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialised with their index within the partition. Only one summary
    row per partition, holding its row count, goes through a global window and a broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_id", _COUNTER_BITS))
    partition_stats = sorted_df.groupBy("_part").agg(
        F.count("*").alias("size"), F.max("_id").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_part")) - F.col("last")
    joined_df = sorted_df.join(
        F.broadcast(partition_stats.select("_part", offset.alias("_shift"))), "_part"
    )
    return joined_df.select(
        (F.col("_id") + F.col("_shift")).alias(output_column), "*"
    ).drop("_part", "_id", "_shift")
