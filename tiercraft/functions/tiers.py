"""Expressions that map probabilities and scores to tiers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercraft.functions.numeric import is_finite, total
from tiercraft.schema import LABEL, PROBABILITIES, TIER_NAMES, TIERS

# Minimum rule scores for the Intermediate and Expert tiers.
TIER_THRESHOLDS = (0.33, 0.6)
# Name of the group containing all rows in reports grouped by tier.
ALL_TIERS = "All"


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether the label is one of the three tiers."""
    return F.col(label_col).isin(*TIERS)


def tier_name(tier: Column | str) -> Column:
    """Map a tier to Beginner, Intermediate or Expert, or to null if it is invalid."""
    return F.get(F.lit(list(TIER_NAMES)), tier)


def tier_groups(tier: Column | str) -> Column:
    """Return a row's report groups: ``All``, plus its tier if it has one."""
    return F.array_compact(F.array(F.lit(ALL_TIERS), tier_name(tier)))


def tier_from_score(
    score: Column, thresholds: tuple[float, float] = TIER_THRESHOLDS
) -> Column:
    """Bucket a score into a tier. A score equal to a threshold is assigned to the higher tier."""
    return (
        F.when(score < thresholds[0], 0)
        .when(score < thresholds[1], 1)
        .when(score.isNotNull(), 2)
    )


def has_probabilities() -> Column:
    """Check whether all three probabilities are finite. The result is never null."""
    first, second, third = map(is_finite, PROBABILITIES)
    return F.coalesce(first & second & third, F.lit(False))


def argmax_tier(scores: Sequence[Column | str] = PROBABILITIES) -> Column:
    """Return the index of the highest score, breaking ties by lowest index."""
    return (F.array_position(F.array(*scores), F.greatest(*scores)) - 1).cast("int")


def weighted_mean(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """Compute the weighted mean, summing in the order given."""
    return total(
        value * weight for value, weight in zip(values, weights, strict=True)
    ) / sum(weights)
