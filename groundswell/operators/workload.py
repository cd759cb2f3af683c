"""Service workload metrics: throughput and processing time distributions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from groundswell.functions.times import floor_time, utc_date
from groundswell.operators.validation import conform_posts, validate_alerts
from groundswell.plans.ordered import with_running_total
from groundswell.settings import HOUR, MINUTE

# Standard latency histogram bucket upper bounds in seconds, formatted as they appear in labels.
HISTOGRAM_BOUNDS = tuple(
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)


def throughput_totals(deliveries: DataFrame, alert_records: DataFrame) -> DataFrame:
    """Count posts processed and trends detected, per minute and cumulatively, including redeliveries and revisions."""
    posts = conform_posts(deliveries, "drop").select(
        lit("posts_processed"), "seq", "ingested_at"
    )
    alerts = validate_alerts(alert_records, "drop").select(
        lit("trends_detected"), "record_id", "emitted_at"
    )
    events = posts.union(alerts).toDF("counter", "event", "at").distinct()
    return running_totals(events, ["counter"], "at", MINUTE).withColumnRenamed(
        "step_start", "minute_start"
    )


def running_totals(
    events: DataFrame, keys: Sequence[str], time_col: str, step: timedelta
) -> DataFrame:
    """Return the event count (``amount``) per key and non-empty ``step``, with its ``running_total``."""
    step_counts = events.groupBy(
        *keys, floor_time(time_col, step).alias("step_start")
    ).agg(count("*").alias("amount"))
    return with_running_total(
        step_counts,
        keys,
        "step_start",
        utc_date("step_start"),
        "amount",
        "running_total",
    )


def duration_histogram(
    observations: DataFrame, bounds: Sequence[str] = HISTOGRAM_BOUNDS
) -> DataFrame:
    """Build a cumulative duration histogram per service instance: one row per upper bound ``le``, with count and sum."""
    duration = col("duration_seconds")
    buckets = [
        struct(
            lit(bound).alias("le"),
            count_if(duration <= float(bound)).alias("bucket_count"),
        )
        for bound in bounds
    ]
    return (
        _filter_finite_durations(observations)
        .groupBy("service", "instance")
        .agg(
            array(*buckets).alias("buckets"),
            count("*").alias("observations"),
            F.sum(duration).alias("sum_seconds"),
        )
        .select("service", "instance", inline("buckets"), "observations", "sum_seconds")
    )


def duration_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute hourly duration percentiles per service, with a relative rank error of about 1/``accuracy`` at most."""
    quantiles = percentile_approx(
        "duration_seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _filter_finite_durations(observations)
        .groupBy("service", floor_time("finished_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("observations"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("duration_seconds").alias("max_seconds"),
        )
    )


def _filter_finite_durations(observations: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so this comparison also filters out NaN.
    return observations.filter(F.abs("duration_seconds") < float("inf")).distinct()
