"""Closed-form statistics over counts. Undefined results are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval, without continuity correction."""
    rate = successes / trials
    center = rate + z * z / (2.0 * trials)
    half_width = z * F.sqrt(
        rate * (1 - rate) / trials + z * z / (4.0 * trials * trials)
    )
    return (center - half_width) / (1 + z * z / trials)


def departure(observed: Column, trials: Column, expected: Column) -> Column:
    """Compute the z-score of a proportion observed in ``trials`` rows against the expected one."""
    return F.try_divide(observed - expected, F.sqrt(expected * (1 - expected) / trials))


def chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute Pearson's chi-square statistic for the contingency table ``[[a, b], [c, d]]``."""
    a, b, c, d = (cell.cast("double") for cell in (a, b, c, d))
    marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
    return F.try_divide((a + b + c + d) * F.pow(a * d - b * c, 2), marginal_product)


def odds_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the odds ratio of ``[[a, b], [c, d]]``, adding 0.5 per cell (Haldane correction)."""
    return (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))
