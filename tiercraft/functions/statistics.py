"""Aggregates and distributions that Spark lacks or defines differently.

Merging partial moments introduces floating-point error, so constant columns are detected by comparing min and max.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST_P_VALUE = 1e-300


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values; null if it has no values."""
    return F.min(value) < F.max(value)


def mean(value: Column | str) -> Column:
    """Compute the group mean. The result is exact for a constant column."""
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))


def sample_deviation(value: Column | str) -> Column:
    """Compute a group's sample standard deviation (divisor n - 1); null for fewer than two values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def population_deviation(value: Column | str) -> Column:
    """Compute a group's population standard deviation (divisor n); null if it has no values."""
    return F.when(has_multiple_values(value), F.stddev_pop(value)).when(
        F.count(value) > 0, 0.0
    )


def sample_skewness(value: Column | str) -> Column:
    """Compute a group's bias-corrected skewness; null for fewer than three values, 0 for a constant column."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n >= 3, F.when(has_multiple_values(value), corrected).otherwise(0.0))


def sample_kurtosis(value: Column | str) -> Column:
    """Compute a group's bias-corrected excess kurtosis; null for fewer than four values, 0 for a constant column."""
    n = F.count(value).cast("double")
    corrected = ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n >= 4, F.when(has_multiple_values(value), corrected).otherwise(0.0))


def normal_density(value: Column, mu: Column, sigma: Column) -> Column:
    """Evaluate the normal probability density function; null if the standard deviation is 0."""
    z = F.try_divide(value - mu, sigma)
    return F.try_divide(F.exp(-0.5 * z * z), sigma * math.sqrt(2 * math.pi))


def student_t_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of a Student's t statistic, or 0 if it is below ``SMALLEST_P_VALUE``."""
    if t * t == 0:
        return 1.0
    a, b = dof / 2, 0.5
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    # For large samples, use a series expansion to avoid catastrophic cancellation between the log-gamma terms.
    log_ratio = (
        math.lgamma(a + b) - math.lgamma(a)
        if a < 1e4
        else math.log(a) / 2 - 1 / (8 * a)
    )
    log_beta = math.lgamma(b) - log_ratio
    prefactor = math.exp(
        b * math.log(one_minus_x) - a * math.log1p(t * t / dof) - log_beta
    )
    if x < (a + 1) / (a + b + 2):
        p_value = prefactor / (a * _beta_continued_fraction(a, b, x))
    else:
        p_value = 1 - prefactor / (b * _beta_continued_fraction(b, a, one_minus_x))
    return p_value if p_value >= SMALLEST_P_VALUE else 0.0


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 2000) -> float:
    """Evaluate the incomplete beta function's continued fraction (DLMF 8.17.22) by backward recurrence."""
    value = 1.0
    for m in range(depth, -1, -1):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        value = 1 + odd / (1 + even / value)
    return value
