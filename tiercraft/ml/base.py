"""Shared interface and helpers for classifiers."""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.functions.numeric import round_half_even, total
from tiercraft.functions.tiers import argmax_tier
from tiercraft.operators.partials import from_matrix, to_matrix
from tiercraft.schema import PROBABILITIES, TIERS

# Round probabilities so that floating-point summation order cannot affect tie-breaking.
_DECIMAL_PLACES = 10


class Model(Protocol):
    """A fitted model whose ``transform`` adds ``predicted`` to a DataFrame with a ``features`` column."""

    def transform(self, df: DataFrame) -> DataFrame: ...


def feature_count(examples: DataFrame) -> int:
    """Return the length of the ``features`` array."""
    first_row = examples.select(F.size("features")).first()
    if first_row is None:
        raise ValueError("Cannot train without examples")
    return first_row[0]


def with_probabilities(df: DataFrame, weights: Column) -> DataFrame:
    """Add ``p0``, ``p1``, ``p2`` and ``predicted`` from an array of one non-negative weight per tier."""
    tier_weights = [F.expr(f"_weights[{tier}]") for tier in TIERS]
    probs = [
        F.coalesce(F.try_divide(weight, total(tier_weights)), F.lit(1 / len(TIERS)))
        for weight in tier_weights
    ]
    return (
        df.withColumn("_weights", weights)
        .withColumns(
            {
                name: round_half_even(prob, _DECIMAL_PLACES)
                for name, prob in zip(PROBABILITIES, probs)
            }
        )
        .withColumn("predicted", argmax_tier())
        .drop("_weights")
    )


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute log probabilities from a matrix with one row of scores per example."""
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def map_features(func: Callable[..., np.ndarray], *extra_cols: str) -> Column:
    """Build an array column by applying ``func`` to each Arrow batch's feature matrix and ``extra_cols`` vectors."""

    @F.arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        features, *vectors = batch.flatten()
        return from_matrix(
            func(to_matrix(features), *[vector.to_numpy() for vector in vectors])
        )

    return apply(F.struct("features", *extra_cols))
