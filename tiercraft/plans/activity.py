"""Profiles built from raw accounts, repositories and events."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.ml.classifier import TierClassifier
from tiercraft.ml.dataset import Dataset
from tiercraft.ml.forest import RandomForest
from tiercraft.operators import activity, evaluation, scoring
from tiercraft.operators.activity import ACCOUNT, AS_OF_DATE
from tiercraft.operators.encoding import LanguageCodes
from tiercraft.operators.features import build_extended_matrix
from tiercraft.operators.sampling import SPLIT_80_20
from tiercraft.plans.classifiers import fit_profile_classifier, load_or_train_classifier
from tiercraft.schema import LABEL, PROBABILITIES, ROW_ID
from tiercraft.session import run_concurrently
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_table
from tiercraft.storage import materialize

# Exclusive cutoff date for computing signals; override it per job with ``as_of``.
DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_FIRST_DATE = dt.date(2025, 2, 1)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("dev_accounts", *names)]


def _build_profiles(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return activity.profiles_from_activity(
        *_tables(spark, data_dir, "dev_repos", "dev_activity"), as_of
    )


def activity_rollup(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate events into activity totals per developer, deduplicating redelivered events."""
    return activity.activity_rollup(*_tables(spark, data_dir, "dev_activity"), as_of)


def repo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repositories into stars, coding practices, fork ratio and frameworks per developer."""
    return activity.repo_rollup(*_tables(spark, data_dir, "dev_repos"))


def language_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each developer's language breadth, entropy and primary language from their repositories."""
    return activity.language_rollup(*_tables(spark, data_dir, "dev_repos"))


def trend_slope(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a linear trend to each developer's last twelve monthly commit counts; inactive months count as 0."""
    trend = activity.commit_trend(*_tables(spark, data_dir, "dev_activity"), as_of)
    return trend.select("account_id", "monthly_commits", "commit_trend_slope")


def decay_lambda(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each developer's monthly decay rate from two six-month windows; a negative rate means growth."""
    trend = activity.commit_trend(*_tables(spark, data_dir, "dev_activity"), as_of)
    return trend.select(
        "account_id", "old_commits", "recent_commits", "activity_decay_lambda"
    )


def commit_consistency(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Score the consistency of each developer's weekly commit counts from 0 to 1."""
    return activity.commit_consistency(*_tables(spark, data_dir, "dev_activity"), as_of)


def profiles_from_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build an unlabelled profile per account, ready for the feature and scoring operators.

    Writes ``profiles/as_of=<date>``; a rerun overwrites only that partition.
    """
    out = OutputFolder.open(spark, out_dir, "profiles_from_activity")
    return out.table(
        f"profiles/as_of={as_of.isoformat()}", _build_profiles(spark, data_dir, as_of)
    )


def activity_tier_summary(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute developer count, mean score and mean execution quality per rule tier from raw activity."""
    return scoring.rule_tier_summary(
        scoring.rule_scores(_build_profiles(spark, data_dir, as_of), ["account_id"])
    )


def score_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: dt.date = DEFAULT_FIRST_DATE,
    last_date: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each account's rule score and tier as of every month start between two dates.

    Profiles are point-in-time snapshots of the activity before each date, so later events never change them. Writes
    ``history/as_of_date=<date>``; a rerun overwrites only the partitions in its date range.
    """
    dates = activity.month_starts(first_date, last_date)
    if not dates:
        raise ValueError(f"No month begins between {first_date} and {last_date}")
    out = OutputFolder.open(spark, out_dir, "score_history")
    profiles = activity.profile_history(
        *_tables(spark, data_dir, "dev_repos", "dev_activity"), dates
    )
    scores = scoring.rule_scores(profiles, [ACCOUNT, AS_OF_DATE], unrounded=True).drop(
        "tier_name"
    )
    history = materialize(
        scoring.with_score_changes(scores, ACCOUNT, AS_OF_DATE).sortWithinPartitions(
            AS_OF_DATE
        )
    )

    def write_partition(date: dt.date) -> None:
        out.table(
            f"history/{AS_OF_DATE}={date}",
            history.where(F.col(AS_OF_DATE) == date).drop(AS_OF_DATE),
        )

    run_concurrently(spark, {date: partial(write_partition, date) for date in dates})
    return history


def build_account_matrix(
    spark: SparkSession, data_dir: str, codes: LanguageCodes, as_of: dt.date
) -> DataFrame:
    """Build the 33 extended features for every account, using the account id as ``row_id``."""
    consistency = commit_consistency(spark, data_dir, as_of).select(
        ACCOUNT, "consistency_score"
    )
    profiles = _build_profiles(spark, data_dir, as_of).join(consistency, ACCOUNT)
    return build_extended_matrix(profiles.withColumnRenamed(ACCOUNT, ROW_ID), codes)


def score_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each account's tier, confidence and blended score (0-100) from its raw activity.

    ``model_dir`` points to a classifier trained on the extended features, e.g. by ``train_and_score``. If omitted,
    the logistic baseline is first trained on the labelled profiles and saved as ``classifier``. Writes ``scores``.

    Features built from activity may differ in scale from the labelled profiles; ``consistency_score`` is much
    lower. ``feature_drift`` measures this training-serving skew, and ``retrain_on_accounts`` retrains to remove it.
    """
    out = OutputFolder.open(spark, out_dir, "score_accounts")
    classifier = load_or_train_classifier(spark, data_dir, out, model_dir)
    batch = materialize(
        classifier.predict(
            build_account_matrix(spark, data_dir, classifier.codes, as_of)
        )
    )
    return out.export(
        "scores", scoring.blended_scores(batch).withColumnRenamed(ROW_ID, ACCOUNT)
    )


def retrain_on_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Retrain on raw activity and ``account_labels``, and predict every account with the new and baseline models.

    Both are random forests; the baseline is trained on the labelled profiles. They are compared on a 20% holdout of
    the labelled accounts. Writes ``predictions``, ``metrics``, ``confusion_matrices``, and the new model as
    ``classifier``, which ``score_accounts`` can load.
    """
    out = OutputFolder.open(spark, out_dir, "retrain_on_accounts")
    labels = read_table(spark, data_dir, "account_labels").select(
        F.col(ACCOUNT).alias(ROW_ID), LABEL
    )
    baseline = fit_profile_classifier(spark, data_dir, RandomForest())
    matrix = materialize(
        build_account_matrix(spark, data_dir, baseline.codes, as_of).join(
            labels, ROW_ID, "left"
        )
    )
    data = Dataset.prepare(matrix, SPLIT_80_20)
    retrained = TierClassifier(
        RandomForest().fit(data.split("train")), data.scaler, baseline.codes
    )
    retrained.save(spark, out.path("classifier"))

    scored = retrained.predict(
        baseline.predict(matrix).withColumnRenamed("predicted", "predicted_before")
    )
    scored = scored.join(
        data.rows.select(ROW_ID, "actual", "split_name"), ROW_ID, "left"
    )
    columns = [
        F.col(ROW_ID).alias(ACCOUNT),
        "actual",
        "split_name",
        *PROBABILITIES,
        "predicted",
        "predicted_before",
    ]
    predictions = out.export("predictions", scored.select(*columns))
    test = predictions.where("split_name = 'test'").withColumnRenamed(ACCOUNT, ROW_ID)
    test_predictions = {
        "retrained": test,
        "before": test.withColumn("predicted", F.col("predicted_before")),
    }
    test_predictions = evaluation.union_predictions(test_predictions)
    out.reports(
        {
            "metrics": lambda: evaluation.macro_metrics(test_predictions),
            "confusion_matrices": lambda: evaluation.confusion_matrix(test_predictions),
        }
    )
    return predictions
