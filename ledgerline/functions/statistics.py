"""Statistical expressions that Spark lacks, or whose built-in versions fail on constant input."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantiles are solved exactly up to this many degrees of freedom; above it the asymptotic series is accurate to about ten digits.
MAX_EXACT_DEGREES = 200


def has_multiple_values(value: Column) -> Column:
    """Aggregate function: check whether a column has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation),
    )


def t_critical(degrees_of_freedom: Column, confidence: float = 0.95) -> Column:
    """Return the two-sided Student's t critical value: the confidence interval's half-width in standard errors."""
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    exact_values = F.expr(
        "array("
        + ",".join(f"{value!r}D" for value in _solve_critical_values(confidence))
        + ")"
    )
    # Cornish-Fisher expansion around the normal quantile (Abramowitz and Stegun, 26.7.5).
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    series = sum(
        term * F.pow(degrees_of_freedom, -power) for power, term in enumerate(terms)
    )
    return F.when(degrees_of_freedom > MAX_EXACT_DEGREES, series).otherwise(
        F.get(exact_values, (degrees_of_freedom - 1).cast("int"))
    )


@cache
def _solve_critical_values(confidence: float) -> tuple[float, ...]:
    values = []
    for degrees_of_freedom in range(1, MAX_EXACT_DEGREES + 1):
        low, high = 0.0, math.pi / 2
        for _ in range(55):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if _central_probability(mid, degrees_of_freedom) < confidence
                else (low, mid)
            )
        values.append(math.sqrt(degrees_of_freedom) * math.tan(low))
    return tuple(values)


def _central_probability(angle: float, degrees_of_freedom: int) -> float:
    """Return the probability that ``|t| < sqrt(degrees_of_freedom) * tan(angle)`` (Abramowitz and Stegun, 26.7.3 and 26.7.4)."""
    cosine = math.cos(angle)
    parity = degrees_of_freedom % 2
    term, total = cosine**parity, 0.0
    for power in range(parity, degrees_of_freedom - 1, 2):
        total += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    total *= math.sin(angle)
    return 2 / math.pi * (angle + total) if parity else total
