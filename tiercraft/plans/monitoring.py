"""Data drift checks to run before relying on scores for new data."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.tiers import is_labelled
from tiercraft.operators import drift
from tiercraft.operators.cleaning import Cleaning
from tiercraft.operators.encoding import LANGUAGE_CODE
from tiercraft.operators.external import export_matrix
from tiercraft.operators.features import (
    BASE_FEATURES,
    EXTENDED_FEATURES,
    build_base_matrix,
    build_extended_matrix,
)
from tiercraft.plans.activity import DEFAULT_AS_OF, build_account_matrix
from tiercraft.session import run_concurrently
from tiercraft.sources.tables import read_profiles, read_table, read_uploads
from tiercraft.storage import materialize


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure per-feature drift from the training data for uploads, exported users and raw accounts.

    Each source is compared with the labelled rows its model is trained on. The language code is excluded because it
    is a nominal feature.
    """
    profiles = read_profiles(spark, data_dir)
    cleaning = Cleaning.of(profiles)
    codes = cleaning.codes
    users = read_table(spark, data_dir, "external_users")
    extended = materialize(build_extended_matrix(profiles, codes, keys=()))
    sources = {
        "uploads": (
            extended,
            build_extended_matrix(read_uploads(spark, data_dir), codes, keys=()),
            EXTENDED_FEATURES,
        ),
        "external": (
            build_base_matrix(cleaning.rows()),
            export_matrix(users, codes),
            BASE_FEATURES,
        ),
        "accounts": (
            extended,
            build_account_matrix(spark, data_dir, codes, as_of),
            EXTENDED_FEATURES,
        ),
    }

    def build_report(source: str) -> DataFrame:
        train_df, current_df, features = sources[source]
        numeric_features = [name for name in features if name != LANGUAGE_CODE]
        drift_df = drift.feature_drift(
            train_df.where(is_labelled()), current_df, numeric_features
        )
        return drift_df.select(F.lit(source).alias("source_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, {name: partial(build_report, name) for name in sources}
        ).values(),
    )
