"""Classification metrics as expressions over a confusion matrix.

A single aggregation reduces the predictions to nine counts, in both batch and streaming queries. Every metric
is then computed from that row. 0/0 is treated as 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercraft.functions.numeric import sum_counts
from tiercraft.schema import TIERS


def confusion_counts(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Aggregate rows into ``matrix[actual][predicted]``, ignoring rows where either tier is null or invalid."""
    return F.array(
        *[
            F.array(
                *[
                    F.expr(f"count_if({actual} = {a} AND {predicted} = {p})")
                    for p in TIERS
                ]
            )
            for a in TIERS
        ]
    )


def tier_scores(matrix: Column) -> Column:
    """Compute true positives, support, predicted count, precision, recall and F1 for each tier."""

    def score_tier(row: Column, tier: Column) -> Column:
        true_positives = row[tier]
        support = sum_counts(row)
        n_predicted = sum_counts(
            F.transform(matrix, lambda matrix_row: matrix_row[tier])
        )
        return F.struct(
            tier.alias("tier"),
            true_positives.alias("n_right"),
            support.alias("n_support"),
            n_predicted.alias("n_predicted"),
            F.zeroifnull(F.try_divide(true_positives, n_predicted)).alias(
                "precision_value"
            ),
            F.zeroifnull(F.try_divide(true_positives, support)).alias("recall_value"),
            F.zeroifnull(F.try_divide(true_positives * 2, support + n_predicted)).alias(
                "f1_value"
            ),
        )

    return F.transform(matrix, score_tier)


def observed_tier_scores(scores: Column) -> Column:
    """Filter the scores to tiers that appear in the actual or predicted labels."""
    return F.filter(scores, lambda score: score["n_support"] + score["n_predicted"] > 0)


def macro_mean(scores: Column, metric: str) -> Column:
    """Return the macro average of a metric over the observed tiers, or null if there are no rows."""
    metric_sum = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score[metric])
    return F.try_divide(metric_sum, F.size(observed_tier_scores(scores)))


def support_weighted_mean(scores: Column, metric: str) -> Column:
    """Return the support-weighted average of a metric, or null if there are no rows."""
    weighted_sum = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + score[metric] * score["n_support"]
    )
    return F.try_divide(weighted_sum, row_count(scores))


def row_count(scores: Column) -> Column:
    """Return the number of predictions the scores were computed from."""
    return sum_counts(scores["n_support"])


def accuracy(scores: Column) -> Column:
    """Return the fraction of correct predictions, or null if there are no rows."""
    return F.try_divide(sum_counts(scores["n_right"]), row_count(scores))
