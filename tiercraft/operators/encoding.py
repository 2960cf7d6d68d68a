"""Label encoding for the primary language, fitted once so that new data gets the same codes as the training data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.languages import NULL_LANGUAGE
from tiercraft.operators.ordering import with_row_number
from tiercraft.session import create_local_dataframe

LANGUAGE_CODE = "primary_language_encoded"
# The column is free text, so its vocabulary is only collected and broadcast within these limits.
BROADCAST_LIMIT = 50_000
MAX_BROADCAST_NAME_LENGTH = 200
_N_SALT_BUCKETS = 64
_SCHEMA = "language string, code int"


def _language() -> Column:
    return F.coalesce("primary_language", F.lit(NULL_LANGUAGE))


@dataclass(frozen=True)
class LanguageCodes:
    """Lookup table that maps each of ``size`` languages to its index in code-point order."""

    table: DataFrame
    size: int
    is_small: bool

    @classmethod
    def fit(cls, profiles: DataFrame) -> "LanguageCodes":
        """Index the distinct values of ``primary_language`` from 0, treating null as ``nan``."""
        languages = profiles.select(_language().alias("language")).distinct()
        names = _collect_if_broadcastable(languages)
        if names is not None:
            return cls(
                create_local_dataframe(
                    profiles.sparkSession, zip(names, range(len(names))), _SCHEMA
                ),
                len(names),
                True,
            )
        table = with_row_number(languages, ["language"], "place").selectExpr(
            "language", "int(place - 1) AS code"
        )
        return cls(table, table.count(), False)

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Add the language code column if it is missing. Unseen languages share the code ``size``."""
        if LANGUAGE_CODE in profiles.columns:
            return profiles
        join_keys = {"_language": _language()}
        lookup_df = self.table.toDF("_language", LANGUAGE_CODE)
        if self.is_small:
            lookup_df = F.broadcast(lookup_df)
        else:
            # A few languages account for most rows, so salt the join key to avoid skew.
            join_keys["_salt"] = F.pmod(
                F.hash(*profiles.columns), F.lit(_N_SALT_BUCKETS)
            )
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALT_BUCKETS - 1)))
            )
        encoded_df = (
            profiles.withColumns(join_keys)
            .join(lookup_df, list(join_keys), "left")
            .drop(*join_keys)
        )
        return encoded_df.fillna(self.size, [LANGUAGE_CODE])

    def save(self, folder: str) -> None:
        """Write the lookup table as Parquet to ``language_codes`` under ``folder``."""
        self.table.write.mode("overwrite").parquet(f"{folder}/language_codes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageCodes":
        """Load the lookup table written by ``save``."""
        table = spark.read.schema(_SCHEMA).parquet(f"{folder}/language_codes")
        return cls(table, table.count(), _collect_if_broadcastable(table) is not None)


def _collect_if_broadcastable(languages: DataFrame) -> list[str] | None:
    """Return the sorted language names, or None if they exceed the broadcast limits on count or length."""
    names_df = languages.select(
        F.when(F.length("language") <= MAX_BROADCAST_NAME_LENGTH, F.col("language"))
    )
    names = [name for (name,) in names_df.take(BROADCAST_LIMIT + 1)]
    return (
        sorted(names) if len(names) <= BROADCAST_LIMIT and None not in names else None
    )
