"""Queries on scraped monitoring samples.

A series is keyed by (metric, job, instance, labels) and has one value per timestamp; duplicate samples
are counted once. NaN is a staleness marker that ends a series. A decrease in a counter is treated as a
reset, with the new value as the increase. Results are not extrapolated.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lag,
    lit,
    max_by,
    min_by,
    regexp_extract,
    try_divide,
    when,
)

from groundswell.functions.times import in_period, floor_time, seconds_between, utc_date
from groundswell.plans.ordered import with_previous
from groundswell.plans.windows import explode_windows
from groundswell.schemas import SERIES_KEY
from groundswell.settings import HOUR, MINUTE, Period, Windows

# Core system jobs and the metrics shown on the overview dashboard.
CORE_JOBS_PATTERN = "kafka|flink.*|redis|minio|feed-producer|trend-processor"
UP_METRIC = "up"
MESSAGES_IN_METRIC = "kafka_server_brokertopicmetrics_messagesinpersec_total"
CACHE_MEMORY_METRIC = "redis_memory_used_bytes"
RUNNING_JOBS_METRIC = "flink_jobmanager_numRunningJobs"

CACHE_LIMIT_BYTES = 512 * 1024 * 1024
STALE_AFTER = 5 * MINUTE

# Columns that identify a series within a single metric.
TARGET_KEY = ("job", "instance", "labels")

_BUCKET_LABEL_PATTERN = r'\Ale="(\+Inf|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"\z'


def job_matches(pattern: str) -> Column:
    return col("job").rlike(rf"\A(?:{pattern})\z")


def filter_numeric_samples(samples: DataFrame, metric: str | None = None) -> DataFrame:
    """Drop NaN samples and optionally filter to one ``metric``. Does not deduplicate."""
    numeric_samples = samples.select(*SERIES_KEY, "ts", "value").filter(~isnan("value"))
    return (
        numeric_samples
        if metric is None
        else numeric_samples.filter(col("metric") == metric)
    )


def compute_counter_deltas(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add ``previous_ts``, ``increase`` and ``is_reset`` (null for a series' first sample)."""
    is_reset = col("value") < col("previous_value")
    increase = when(is_reset, col("value")).otherwise(
        col("value") - col("previous_value")
    )
    return _with_previous_sample(filter_numeric_samples(samples)).withColumns(
        {"increase": increase, "is_reset": is_reset}
    )


def window_rate_aggregates(starts_in_window: Column) -> list[Column]:
    """Build aggregates over counter deltas ending in a window; ``starts_in_window`` flags those also starting in it."""
    increase = F.sum(when(starts_in_window, col("increase")).otherwise(0.0))
    return [
        count("*").alias("samples"),
        count_if(starts_in_window & col("is_reset")).alias("resets"),
        increase.alias("increase"),
        try_divide(increase, seconds_between(F.min("ts"), F.max("ts"))).alias("rate"),
    ]


def counter_rates(
    samples: DataFrame, windows: Windows = Windows(5 * MINUTE, MINUTE)
) -> DataFrame:
    """Compute the increase and per-second rate of every counter over sliding windows, accounting for resets."""
    deltas = compute_counter_deltas(samples.filter(col("metric").endswith("_total")))
    return (
        explode_windows(deltas, "ts", windows)
        .groupBy(*SERIES_KEY, "window_start")
        .agg(*window_rate_aggregates(col("previous_ts") >= col("window_start")))
    )


def service_health(
    samples: DataFrame, as_of: datetime, job_pattern: str = CORE_JOBS_PATTERN
) -> DataFrame:
    """Return the last known state of each instance whose job matches ``job_pattern``, even if it is stale."""
    return (
        _latest(
            filter_numeric_samples(samples, UP_METRIC).filter(job_matches(job_pattern)),
            as_of,
        )
        .withColumn("color", when(col("value") >= 1, "green").otherwise("red"))
        .withColumn("is_stale", col("ts") <= as_of - STALE_AFTER)
        .drop("metric")
    )


def latest_gauges(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the value and age of every gauge at ``as_of``. The value is null if the latest sample is NaN."""
    gauges = samples.filter(
        ~col("metric").endswith("_total") & ~col("metric").endswith("_bucket")
    )
    return _latest(gauges, as_of).withColumns(
        {
            "value": when(~isnan("value"), col("value")),
            "age_seconds": seconds_between("ts", lit(as_of)),
        }
    )


def gauge_series(
    samples: DataFrame,
    metric: str,
    step: timedelta = 5 * MINUTE,
    period: Period | None = None,
) -> DataFrame:
    """Downsample a gauge to its ``last`` and ``peak`` value per non-empty ``step``, optionally within ``period``."""
    return (
        filter_numeric_samples(
            samples if period is None else samples.filter(in_period("ts", period)),
            metric,
        )
        .groupBy(*TARGET_KEY, floor_time("ts", step).alias("step_start"))
        .agg(max_by("value", "ts").alias("last"), F.max("value").alias("peak"))
    )


def cache_memory_history(
    samples: DataFrame, limit_bytes: int = CACHE_LIMIT_BYTES
) -> DataFrame:
    """Return cache memory usage over time, with peak usage as a fraction of ``limit_bytes``."""
    series = gauge_series(samples, CACHE_MEMORY_METRIC).withColumn(
        "limit_share", col("peak") / limit_bytes
    )
    return series.withColumnsRenamed({"last": "last_bytes", "peak": "peak_bytes"})


def service_availability(
    samples: DataFrame, scrape_configs: DataFrame, tolerance: float = 1.5
) -> DataFrame:
    """Compute each instance's daily scrape success rate and scrape gap statistics.

    A scrape is overdue after ``tolerance`` times its job's interval. The overdue count is null for jobs without one.
    """
    gap_seconds = seconds_between("previous_ts", "ts")
    overdue_count = count_if(gap_seconds > tolerance * col("interval_seconds"))
    return (
        _with_previous_sample(filter_numeric_samples(samples, UP_METRIC))
        .join(scrape_configs, "job", "left")
        .groupBy(*TARGET_KEY, utc_date("ts").alias("scrape_date"))
        .agg(
            count("*").alias("scrapes"),
            (count_if(col("value") >= 1) / count("*")).alias("availability"),
            F.max(gap_seconds).alias("longest_wait_seconds"),
            when(count("interval_seconds") > 0, overdue_count).alias("overdue_scrapes"),
        )
    )


def histogram_quantiles(
    samples: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate hourly percentiles per metric and job by interpolating within buckets summed across instances."""
    histogram_key = ["metric", "job", "hour_start"]
    buckets = samples.filter(
        col("metric").endswith("_bucket") & col("labels").rlike(_BUCKET_LABEL_PATTERN)
    )
    bucket_window = Window.partitionBy(*histogram_key).orderBy("bound")
    histogram_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_inf_bucket = col("bound") == float("inf")
    cumulative_counts = (
        compute_counter_deltas(buckets)
        .filter(col("increase").isNotNull())
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy(
            *histogram_key,
            regexp_extract("labels", _BUCKET_LABEL_PATTERN, 1)
            .cast("double")
            .alias("bound"),
        )
        .agg(F.sum("increase").alias("count"))
        # Enforce monotonic counts: a missed scrape can leave a higher bucket with a smaller count than a lower one.
        .withColumn("count", F.max("count").over(bucket_window))
        .withColumns(
            {
                "observations": F.max(when(is_inf_bucket, col("count"))).over(
                    histogram_window
                ),
                "lower_bound": lag("bound").over(bucket_window),
                "lower_count": lag("count", default=0.0).over(bucket_window),
            }
        )
        .filter(col("observations") > 0)
    )

    def estimate_percentile(percentile: int) -> Column:
        target_rank = col("observations") * percentile / 100
        lower = coalesce("lower_bound", lit(0.0))
        fraction = try_divide(
            target_rank - col("lower_count"), col("count") - col("lower_count")
        )
        estimate = when(is_inf_bucket, col("lower_bound")).otherwise(
            lower + (col("bound") - lower) * fraction
        )
        return min_by(estimate, when(col("count") >= target_rank, col("bound"))).alias(
            f"p{percentile}"
        )

    return cumulative_counts.groupBy(*histogram_key, "observations").agg(
        *map(estimate_percentile, percentiles)
    )


def hourly_summaries(samples: DataFrame) -> DataFrame:
    """Return the sample count, min, max, mean, last value and time range per series and hour."""
    return (
        filter_numeric_samples(samples)
        .distinct()
        .groupBy(*SERIES_KEY, floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            max_by("value", "ts").alias("closing_value"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def _with_previous_sample(samples: DataFrame) -> DataFrame:
    return with_previous(
        samples.distinct(), SERIES_KEY, "ts", floor_time("ts", 10 * MINUTE), ["value"]
    )


def _latest(samples: DataFrame, as_of: datetime) -> DataFrame:
    return (
        samples.filter(col("ts") <= as_of)
        .groupBy(*SERIES_KEY)
        .agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))
    )
