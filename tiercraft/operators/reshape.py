"""DataFrame pre- and post-processing helpers shared by the operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tiercraft.functions.numeric import finite_or_default
from tiercraft.schema import ROW_ID
from tiercraft.session import create_local_dataframe
from tiercraft.storage import get_file_size

# A file below this size is usually one row group, which only one task can read.
_SPLIT_BYTES = 128 * 2**20


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_default(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def numeric_columns(df: DataFrame, without: Iterable[str] = (ROW_ID,)) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``without``."""
    without = set(without)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in any of ``columns``."""
    return nullify_non_finite(df).dropna(subset=list(columns))


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``id_columns``, ``column_name`` and a double ``value`` (null if non-finite).

    In long format, statistics for any number of columns need only one small, code-generated aggregation.
    """
    exploded_df = df.select(
        *id_columns,
        F.posexplode(F.array(*columns).cast("array<double>")).alias(
            "column_no", "value"
        )
    )
    column_name = F.get(F.lit(list(columns)), "column_no").alias("column_name")
    return exploded_df.select(
        *id_columns, column_name, finite_or_default("value").alias("value")
    )


def fill_missing_groups(
    report: DataFrame, groups: Iterable[Sequence], schema: str
) -> DataFrame:
    """Return one report row per listed group, with nulls for groups missing from the data.

    ``report`` has at most one row per listed group, which bounds the broadcast size.
    """
    expected_df = create_local_dataframe(report.sparkSession, groups, schema)
    join_keys = [name for name in expected_df.columns if name in report.columns]
    # With a plain equality, Spark would infer filters and push them down into the join key expressions.
    joined_df = expected_df.join(
        F.broadcast(report),
        [expected_df[key].eqNullSafe(report[key]) for key in join_keys],
        "left",
    )
    return joined_df.drop(*[report[key] for key in join_keys])


def repartition_if_small(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Repartition input read from a few small files, so expensive per-row work does not leave most cores idle."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    has_few_small_files = 0 < len(files) < n_cores / 2 and all(
        get_file_size(spark, file) < _SPLIT_BYTES for file in files
    )
    return df.repartition(n_cores, key) if has_few_small_files else df
