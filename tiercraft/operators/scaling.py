"""Column standardisation using statistics computed in a single scan."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.numeric import round_half_even, z_score
from tiercraft.functions.statistics import mean, population_deviation, sample_deviation
from tiercraft.operators.reshape import nullify_non_finite, melt
from tiercraft.schema import ROW_ID
from tiercraft.storage import read_json, write_json

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scaler:
    """Means and population standard deviations, in feature order. MLlib's scaler divides by n - 1 instead."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler on training data. Constant features get a standard deviation of 1."""
        summary = melt(df, features).groupBy("column_name")
        summary = summary.agg(
            mean("value"), population_deviation("value"), F.count("*")
        )
        means = dict.fromkeys(features, 0.0)
        stddevs = dict.fromkeys(features, 1.0)
        n_rows = 0
        for name, mean_value, stddev, n_rows in summary.collect():
            means[name], stddevs[name] = mean_value or 0.0, stddev or 1.0
            if not math.isfinite(means[name] + stddevs[name]):
                log.warning("The variance of %s overflows; scaling it to 0", name)
                means[name], stddevs[name] = 0.0, math.inf
        return cls(list(features), list(means.values()), list(stddevs.values()), n_rows)

    def columns(self) -> dict[str, Column]:
        """Return an expression for the standardised value of each feature."""
        return {
            name: F.expr(
                f"(`{name}` - double('{mean_value!r}')) / double('{stddev!r}')"
            )
            for name, mean_value, stddev in zip(
                self.features, self.means, self.deviations
            )
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values."""
        return df.withColumns(self.columns())

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the standardised features as the array ``features``, keeping the unscaled columns."""
        return df.withColumn("features", F.array(*self.columns().values()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature order and statistics to a single JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        return cls(**read_json(spark, path))


def z_scores(df: DataFrame, columns: Sequence[str], key: str = ROW_ID) -> DataFrame:
    """Return ``key`` and each z-score as ``z_<column>``, to three decimals, using the sample standard deviation."""
    summary = (
        melt(df, columns)
        .groupBy("column_name")
        .agg(mean("value"), sample_deviation("value"))
    )
    stats_by_column = {name: stats for name, *stats in summary.collect()}
    scores = {
        f"z_{name}": round_half_even(
            z_score(F.col(name), *map(F.lit, stats_by_column.get(name, (None, None)))),
            3,
        )
        for name in columns
    }
    return nullify_non_finite(df).withColumns(scores).select(key, *scores)
