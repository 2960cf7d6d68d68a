"""Audit how filter order affects the attribution of removed rows and their losses to each filter.

Every filter is evaluated once per document, and the failures are encoded as a bitmask. Spark aggregates by ``part`` and
mask, so with k filters at most 2^k rows per group reach Python, regardless of group size. Python then computes the
min-plus product of the mask matrix (0 for a failure, otherwise k) and the matrix of inverse permutations (each filter's
step in each order). This gives the step at which each order removes each mask. All counts are computed by
scatter-adding the weights by that step.
"""

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.llm.frames import WORD_PATTERN, skew_aware_lookup, text_or_empty
from tiercraft.schema import to_ddl
from tiercraft.storage import materialize

# Each group produces k * k! output rows, all built in a single task.
MAX_FILTERS = 8
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def compute_quality_signals(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute common quality signals over each row's full text, keeping ``doc_id`` and ``extra_cols``.

    Adds ``n_words``, ``n_distinct_words``, ``n_code_points``, ``n_capitals`` (A-Z), ``has_symbols`` (any of
    ``#$%&*|``) and ``is_copy`` (whether a smaller ``doc_id`` has the same text, by SHA-256). Null text is treated as
    empty. Every input row is returned. Repeated rows are not flagged as copies of each other, and rows with a null ID
    are ignored by duplicate detection.
    """
    texts = docs.select("doc_id", *extra_cols, text_or_empty())
    signals = texts.withColumn(
        "_words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        *extra_cols,
        F.size("_words").cast("long").alias("n_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.length("text").cast("long").alias("n_code_points"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbols"),
        F.unhex(F.sha2("text", 256)).alias("_digest"),
    )
    signals = materialize(signals)
    digest_stats = signals.groupBy("_digest").agg(
        F.min("doc_id").alias("_first"), F.count("*").alias("_n_rows")
    )
    joined = skew_aware_lookup(signals, materialize(digest_stats), "_digest", "_n_rows")
    return joined.withColumn("is_copy", F.expr("(doc_id > _first) IS TRUE")).drop(
        "_digest", "_first", "_n_rows"
    )


def audit_filters(
    rows: DataFrame,
    failures: Mapping[str, Column],
    group_col: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` for every permutation of the failure conditions.

    ``part`` is the value of ``group_col``. ``filter_order`` concatenates the filter names, separated by commas unless
    all are single characters, and ``filter`` is the filter applied at that step. The row counts are ``kept`` (remaining
    after the step), ``removed`` (dropped by the step), ``redundant`` (failing this filter but already removed) and
    ``unique_fails`` (failing only this filter). ``shapley`` is the filter's total removals across all orders, or k!
    times its Shapley value. Each entry in ``losses``, a boolean or an integer such as a token count, adds a column
    with its sum over the removed rows.

    A null condition counts as a pass, a null loss as 0 and a null group as the empty string. Rows are not
    deduplicated. Only non-empty groups are reported, so empty input gives an empty result.
    """
    names, losses = list(failures), dict(losses or {})
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")
    count_cols = [*_COUNT_COLUMNS, *losses, "shapley"]
    if (
        len({*count_cols, "part", "filter_order", "step", "filter"})
        < len(count_cols) + 4
    ):
        raise ValueError("A loss cannot be named like one of the audit's own columns")
    separator = "" if all(len(name) == 1 for name in names) else ","

    def audit_group(mask_totals: pa.Table) -> pa.Table:
        orders = np.array(list(permutations(range(len(names)))), np.int8)
        failure_matrix = (
            mask_totals["mask"].to_numpy()[:, None] >> np.arange(len(names)) & 1
        ).astype(bool)
        counts = _count_interactions(
            failure_matrix,
            np.array([weights.to_numpy() for weights in mask_totals.columns[2:]]),
            orders,
        )
        filters = np.array(names)[orders]
        return pa.table(
            {
                "part": pa.repeat(mask_totals["part"][0], orders.size),
                "filter_order": np.repeat(
                    [separator.join(order) for order in filters], len(names)
                ),
                "step": np.tile(
                    np.arange(1, len(names) + 1, dtype=np.int32), len(orders)
                ),
                **{
                    name: values.ravel()
                    for name, values in zip(count_cols, counts, strict=True)
                },
                "filter": filters.ravel(),
            }
        )

    mask = sum(
        F.when(failure, 1 << bit).otherwise(0)
        for bit, failure in enumerate(failures.values())
    )
    weights = {
        f"weight_{i}": F.zeroifnull(loss.cast("long"))
        for i, loss in enumerate([F.lit(1), *losses.values()])
    }
    evaluated = rows.select(
        F.coalesce(group_col.cast("string"), F.lit("")), mask, *weights.values()
    )
    mask_totals = (
        evaluated.toDF("part", "mask", *weights).groupBy("part", "mask").sum(*weights)
    )
    types = {
        "part": "string",
        "filter_order": "string",
        "step": "int",
        **dict.fromkeys(count_cols, "long"),
    }
    return mask_totals.groupBy("part").applyInArrow(
        audit_group, to_ddl(types | {"filter": "string"})
    )


def removal_steps(failure_matrix: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Return ``steps[mask, order]``: the zero-based step that removes the mask, or k if it passes all k filters."""
    n_filters = orders.shape[1]
    penalties = np.where(failure_matrix, 0, n_filters).astype(np.int8)
    positions = orders.argsort(axis=1).astype(np.int8)
    return (penalties[:, None, :] + positions[None, :, :]).min(axis=2)


def _count_interactions(
    failure_matrix: np.ndarray, weights: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Compute each audit count by order and step.

    Inputs are indexed as ``failure_matrix[mask, filter]`` and ``weights[metric, mask]``. Metric 0 is the row count.
    """
    (n_orders, n_filters), n_rows = orders.shape, weights[0]
    step_totals = np.zeros((len(weights), n_orders, n_filters + 1), np.int64)
    redundant = np.zeros(orders.shape, np.int64)
    shapley = np.zeros(n_filters, np.int64)
    for failed, weight, steps in zip(
        failure_matrix, weights.T, removal_steps(failure_matrix, orders)
    ):
        step_totals[:, np.arange(n_orders), steps] += weight[:, None]
        redundant += weight[0] * (
            failed[orders] & (steps[:, None] < np.arange(n_filters))
        )
    removed, *losses = step_totals[:, :, :-1]
    np.add.at(shapley, orders, removed)
    unique_fails = (n_rows * (failure_matrix.sum(axis=1) == 1)) @ failure_matrix
    return [
        n_rows.sum() - removed.cumsum(axis=1),
        removed,
        redundant,
        unique_fails[orders],
        *losses,
        shapley[orders],
    ]
