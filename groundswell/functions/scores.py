"""Trend scores that measure the increase in a count between consecutive windows."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, when


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the percent change. The denominator is at least 1, so the rate is finite for an empty previous window."""
    return 100 * (current - previous).cast("double") / greatest(previous, lit(1))


def confidence_score(current: Column, previous: Column) -> Column:
    """Return a confidence score in [0, 1] that the underlying rate increased, or 0 if the count did not increase.

    Two Poisson counts with the same rate differ by z = (c - p) / sqrt(c + p) standard deviations, and
    Cantelli's inequality bounds the probability of that by 1 / (1 + z²). The score is the complement, so
    0.8 means z = 2. Words cluster within posts, so the score is useful for ranking but is not a calibrated
    probability.
    """
    delta = (current - previous).cast("double")
    return when(
        delta > 0, delta * delta / (delta * delta + current + previous)
    ).otherwise(0.0)
