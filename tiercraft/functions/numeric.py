"""Rounding, clamping, summation and deterministic pseudorandom values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercraft.schema import ROW_ID, SEED

# Added to a standard deviation or probability to avoid division by zero and log(0).
EPSILON = 1e-9


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy. ``round`` and ``bround`` differ on ties."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimals so that values differing only by floating-point error compare equal.

    Very large values are left unchanged, as they lack that precision and scaling them could overflow.
    """
    return F.when(F.abs(value) < 1e15, round_half_even(value, 9)).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_default(col_name: str, default: float | None = None) -> Column:
    """Cast the column to double, replacing null, NaN and infinite values with ``default``."""
    cast_sql = f"double(`{col_name.replace('`', '``')}`)"
    return F.expr(
        f"if(abs({cast_sql}) < double('inf'), {cast_sql}, {'NULL' if default is None else default})"
    )


def total(terms: Iterable[Column]) -> Column:
    """Sum from left to right, so that floating-point results never depend on the query plan."""
    return reduce(operator.add, terms)


def sum_counts(counts: Column) -> Column:
    """Sum an array of counts."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Standardize a value using the mean and standard deviation. A constant column yields 0."""
    return (value - mean) / (stddev + EPSILON)


def uniform(salt: str, seed: int = SEED, key: str = ROW_ID) -> Column:
    """Hash the row's key to a uniform value in [0, 1).

    The result is deterministic across partitionings and task retries. Different salts give independent values.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 11) / float(
        2**53
    )


def double_to_sql(value: float) -> str:
    """Format a double as SQL that round-trips in every engine; a bare literal could be parsed as a decimal."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles, sent to the JVM as one string rather than element by element."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
