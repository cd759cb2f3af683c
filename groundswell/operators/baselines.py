"""Score keywords using seasonal baselines and exponential decay instead of the previous window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt

from groundswell.functions.times import (
    micros,
    micros_between,
    time_bucket_index,
    utc_hour_of_day,
)
from groundswell.operators.counts import KEYWORD, hourly_counts
from groundswell.operators.terms import explode_terms
from groundswell.settings import DAY, HOUR


def detect_seasonal_spikes(
    posts: DataFrame,
    observed_from: datetime,
    baseline_days: int = 3,
    min_frequency: int = 5,
    min_score: float = 4.0,
) -> DataFrame:
    """Find hours in which a keyword far exceeds its mean for that hour of day over the previous ``baseline_days``.

    The score is the excess in Poisson standard deviations. The first ``baseline_days`` serve only as the baseline.
    """
    same_hour = Window.partitionBy(KEYWORD, utc_hour_of_day("hour_start")).orderBy(
        time_bucket_index("hour_start", DAY)
    )
    baseline_total = F.sum("frequency").over(same_hour.rangeBetween(-baseline_days, -1))
    return (
        hourly_counts(posts)
        .withColumn("baseline", coalesce(baseline_total, lit(0)) / baseline_days)
        .filter(col("hour_start") >= observed_from + baseline_days * DAY)
        .withColumn(
            "score", (col("frequency") - col("baseline")) / sqrt(col("baseline") + 1)
        )
        .filter((col("frequency") >= min_frequency) & (col("score") >= min_score))
    )


def compute_decayed_scores(
    posts: DataFrame,
    as_of: datetime,
    fast_half_life: timedelta = 6 * HOUR,
    slow_half_life: timedelta = 48 * HOUR,
    lookback: timedelta = 7 * DAY,
) -> DataFrame:
    """Return each keyword's exponentially decayed counts at ``as_of``, using a fast and a slow half-life.

    ``momentum`` is the ratio of the fast rate to the slow rate: about 1 for steady usage, higher for rising usage.
    """
    age = micros_between("created_at", lit(as_of))
    weighted = posts.filter(
        col("created_at").between(as_of - lookback, as_of)
    ).withColumns(
        {
            "fast": F.pow(0.5, age / micros(fast_half_life)),
            "slow": F.pow(0.5, age / micros(slow_half_life)),
        }
    )
    return (
        explode_terms(weighted, KEYWORD)
        .groupBy(KEYWORD)
        .agg(
            count("*").alias("occurrences"),
            F.sum("fast").alias("fast_score"),
            F.sum("slow").alias("slow_score"),
        )
        .withColumn(
            "momentum",
            col("fast_score") / col("slow_score") * (slow_half_life / fast_half_life),
        )
    )
