"""Classifier evaluation on a predictions table: ``row_id``, ``model_name``, ``actual`` and ``predicted``.

Each report first reduces a model's predictions to a 3x3 confusion matrix with a partial aggregation. Window
functions run over these per-model aggregates, never over individual predictions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.functions import metrics
from tiercraft.functions.numeric import round_half_even
from tiercraft.functions.tiers import (
    has_probabilities,
    is_labelled,
    argmax_tier,
    tier_name,
)
from tiercraft.operators.sampling import tier_counts
from tiercraft.schema import COHORT, LABEL, ROW_ID, TIERS

MODEL = "model_name"
MACRO_METRICS = ("f1_macro", "precision_macro", "recall_macro", "accuracy")
_TIER_METRICS = ("precision_value", "recall_value", "f1_value")


def logged_predictions(outputs: DataFrame) -> DataFrame:
    """Return the predicted tier of each successful call in a log of probabilities, keeping duplicates."""
    return outputs.where(has_probabilities()).select(
        ROW_ID, MODEL, argmax_tier().alias("predicted")
    )


def labels(profiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``row_id``, the ``actual`` tier and ``extra_columns`` from the labelled profiles."""
    return profiles.where(is_labelled()).select(
        ROW_ID, F.col(LABEL).alias("actual"), *extra_columns
    )


def labelled_predictions(
    outputs: DataFrame, profiles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join logged predictions to their labels. Retries are deduplicated first so they cannot skew the join."""
    return (
        logged_predictions(outputs)
        .distinct()
        .join(labels(profiles, *extra_columns), ROW_ID)
    )


def union_predictions(predictions_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the scored rows of several named models into one predictions table."""
    dfs = [
        df.select(ROW_ID, F.lit(name).alias(MODEL), "actual", "predicted")
        for name, df in predictions_by_model.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def attach_predictions(
    df: DataFrame, predictions: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Add ``tier_<model>`` for each model, null where it has no prediction. The join preserves the row count."""
    pivoted_df = (
        predictions.where(F.col(MODEL).isin(*models))
        .groupBy(ROW_ID)
        .agg(
            *[
                F.max(F.when(F.col(MODEL) == name, F.col("predicted"))).alias(
                    f"tier_{name}"
                )
                for name in models
            ]
        )
    )
    return df.join(pivoted_df, ROW_ID, "left")


def _tier_scores(predicted: str = "predicted") -> Column:
    return metrics.tier_scores(metrics.confusion_counts("actual", predicted))


def macro_metrics(
    predictions: DataFrame, group_by: Sequence[str] = (MODEL,), places: int | None = 4
) -> DataFrame:
    """Compute ``n_rows`` and ``MACRO_METRICS`` per group. F1 is an unweighted mean; MLlib weights it by support."""
    scores = F.col("scores")
    metric_exprs = {
        "f1_macro": metrics.macro_mean(scores, "f1_value"),
        "precision_macro": metrics.macro_mean(scores, "precision_value"),
        "recall_macro": metrics.macro_mean(scores, "recall_value"),
        "accuracy": metrics.accuracy(scores),
    }
    if places is not None:
        metric_exprs = {
            name: round_half_even(value, places) for name, value in metric_exprs.items()
        }
    scores_df = predictions.groupBy(*group_by).agg(_tier_scores().alias("scores"))
    return scores_df.withColumns(
        {"n_rows": metrics.row_count(scores), **metric_exprs}
    ).drop("scores")


def rank_models(results: DataFrame) -> DataFrame:
    """Add ``model_rank``, ordered by descending macro F1 and then by name."""
    return results.withColumn(
        "model_rank", F.row_number().over(Window.orderBy(F.desc("f1_macro"), MODEL))
    )


def with_f1_lift(results: DataFrame, baseline: str) -> DataFrame:
    """Add ``f1_lift``, each model's macro F1 minus the baseline's, or null if the baseline model is missing."""
    baseline_f1 = F.max(F.when(F.col(MODEL) == baseline, F.col("f1_macro"))).over(
        Window.partitionBy()
    )
    return results.withColumn("f1_lift", F.col("f1_macro") - baseline_f1)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and tier, with macro, weighted and accuracy rows."""
    scores = F.col("scores")

    def build_report_row(
        name: Column, values: Sequence[Column], support: Column
    ) -> Column:
        metric_fields = [
            value.alias(metric) for value, metric in zip(values, _TIER_METRICS)
        ]
        return F.struct(
            name.alias("row_name"), *metric_fields, support.alias("n_support")
        )

    tier_rows = F.transform(
        metrics.observed_tier_scores(scores),
        lambda score: build_report_row(
            tier_name(score["tier"]),
            [score[m] for m in _TIER_METRICS],
            score["n_support"],
        ),
    )
    n_rows = metrics.row_count(scores)
    summary_rows = F.array(
        build_report_row(
            F.lit("macro"),
            [metrics.macro_mean(scores, m) for m in _TIER_METRICS],
            n_rows,
        ),
        build_report_row(
            F.lit("weighted"),
            [metrics.support_weighted_mean(scores, m) for m in _TIER_METRICS],
            n_rows,
        ),
        build_report_row(
            F.lit("accuracy"), [metrics.accuracy(scores)] * len(_TIER_METRICS), n_rows
        ),
    )
    return (
        predictions.groupBy(MODEL)
        .agg(_tier_scores().alias("scores"))
        .select(MODEL, F.inline(F.concat(tier_rows, summary_rows)))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return nine cells per model, with each cell's share of its actual tier and that tier's error count."""
    row = F.col("row")
    return (
        predictions.groupBy(MODEL)
        .agg(metrics.confusion_counts().alias("matrix"))
        .select(MODEL, F.posexplode("matrix").alias("actual", "row"))
        .select("*", F.posexplode(row).alias("predicted", "n_rows"))
        .withColumns(
            {
                "row_share": F.try_divide("n_rows", metrics.sum_counts(row)),
                "tier_errors": metrics.sum_counts(row) - F.get(row, "actual"),
            }
        )
        .drop("row")
    )


def error_breakdown(predictions: DataFrame) -> DataFrame:
    """Count each model's errors by actual and predicted tier, with its error rate and most misclassified tier."""
    model_window = Window.partitionBy(MODEL)
    errors = F.when(F.col("actual") != F.col("predicted"), F.col("n_rows")).otherwise(0)
    total_errors = F.sum(errors).over(model_window)
    return (
        confusion_matrix(predictions)
        .select(
            MODEL,
            "actual",
            "predicted",
            errors.alias("n_errors"),
            F.try_divide(errors * 100.0, total_errors).alias("percent_of_errors"),
            (total_errors * 100.0 / F.sum("n_rows").over(model_window)).alias(
                "model_error_percent"
            ),
            F.first("actual")
            .over(model_window.orderBy(F.desc("tier_errors"), "actual"))
            .alias("most_confused_tier"),
        )
        .where("n_errors > 0")
    )


def per_class_comparison(predictions: DataFrame, baseline: str) -> DataFrame:
    """Compute F1 and recall per model and tier, and their change from the baseline, on the rows both scored."""
    is_baseline = F.col(MODEL) == baseline
    baseline_df = predictions.where(is_baseline).select(
        ROW_ID, F.col("predicted").alias("rival")
    )
    return (
        predictions.where(~is_baseline)
        .join(baseline_df, ROW_ID)
        .groupBy(MODEL)
        .agg(_tier_scores().alias("own"), _tier_scores("rival").alias("base"))
        .select(MODEL, F.inline(F.arrays_zip("own", "base")))
        .selectExpr(
            MODEL,
            "own.tier",
            "own.n_support",
            "own.f1_value",
            "own.recall_value",
            "own.f1_value - base.f1_value AS f1_change",
            "own.recall_value - base.recall_value AS recall_change",
        )
    )


def majority_tier(train_df: DataFrame, label: str = LABEL) -> int:
    """Return the most frequent tier, choosing the lowest on ties or empty input."""
    counts = tier_counts(train_df, label)
    return max(TIERS, key=lambda tier: counts.get(tier, 0))


def majority_baseline(predictions: DataFrame, tier: int) -> DataFrame:
    """Compare each model's macro F1 with a baseline that always predicts ``tier`` on the same rows."""
    return (
        predictions.withColumn("majority_tier", F.lit(tier))
        .groupBy(MODEL, "majority_tier")
        .agg(
            round_half_even(metrics.macro_mean(_tier_scores(), "f1_value"), 4).alias(
                "model_f1"
            ),
            round_half_even(
                metrics.macro_mean(_tier_scores("majority_tier"), "f1_value"), 4
            ).alias("baseline_f1"),
        )
        .withColumn("f1_lift", F.col("model_f1") - F.col("baseline_f1"))
    )


def cohort_error_rates(predictions: DataFrame) -> DataFrame:
    """Compute under- and over-prediction counts and the error rate per model and ``profile_type``."""
    n_under = F.expr("count_if(predicted < actual)")
    n_over = F.expr("count_if(predicted > actual)")
    return predictions.groupBy(MODEL, COHORT).agg(
        F.count("*").alias("n_rows"),
        n_under.alias("n_under"),
        n_over.alias("n_over"),
        ((n_under + n_over) / F.count("*")).alias("error_rate"),
    )
