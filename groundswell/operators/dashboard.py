"""Queries for the system overview dashboard panels: health, message rate, cache memory and running jobs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    max_by,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from groundswell.functions.times import micros, micros_between, shift
from groundswell.operators import monitoring
from groundswell.operators.monitoring import TARGET_KEY
from groundswell.plans.windows import explode_time_steps
from groundswell.schemas import DOUBLE, STRING, TIMESTAMP, record
from groundswell.settings import HOUR

PANEL_POINT_SCHEMA = record(
    panel=STRING,
    job=STRING,
    instance=STRING,
    labels=STRING,
    eval_at=TIMESTAMP,
    value=DOUBLE,
)


@dataclass(frozen=True)
class DashboardView:
    """Query range for panels: evaluated every ``refresh`` over ``span`` up to ``end``, with a ``lookback`` window."""

    end: datetime
    span: timedelta = HOUR
    refresh: timedelta = timedelta(seconds=30)
    lookback: timedelta = monitoring.STALE_AFTER


def overview_panels(samples: DataFrame, view: DashboardView) -> DataFrame:
    """Return one data point per panel, series and evaluation time at which the series has a value."""
    in_range = samples.filter(
        (col("ts") > view.end - view.span - view.lookback) & (col("ts") <= view.end)
    )
    points = _gauge_panels(in_range, view).unionByName(_rate_panel(in_range, view))
    return points.select(*PANEL_POINT_SCHEMA.names)


def _gauge_panels(samples: DataFrame, view: DashboardView) -> DataFrame:
    metric = col("metric")
    panel = (
        when(
            (metric == monitoring.UP_METRIC)
            & monitoring.job_matches(monitoring.CORE_JOBS_PATTERN),
            "health",
        )
        .when(metric == monitoring.CACHE_MEMORY_METRIC, "cache_memory")
        .when(metric == monitoring.RUNNING_JOBS_METRIC, "running_jobs")
    )
    gauges = samples.filter(
        metric.isin(
            monitoring.UP_METRIC,
            monitoring.CACHE_MEMORY_METRIC,
            monitoring.RUNNING_JOBS_METRIC,
        )
    )
    return (
        _explode_eval_times(
            gauges.withColumn("panel", panel).dropna(subset="panel"), view
        )
        .groupBy("panel", *TARGET_KEY, "eval_at")
        .agg(max_by("value", "ts").alias("value"))
        .filter(~isnan("value"))
    )


def _rate_panel(samples: DataFrame, view: DashboardView) -> DataFrame:
    deltas = monitoring.compute_counter_deltas(
        samples.filter(col("metric") == monitoring.MESSAGES_IN_METRIC)
    )
    return (
        _explode_eval_times(deltas, view)
        .groupBy(*TARGET_KEY, "eval_at")
        .agg(
            *monitoring.window_rate_aggregates(
                col("previous_ts") > shift("eval_at", -view.lookback)
            )
        )
        .filter(col("samples") > 1)
        .select(
            lit("message_rate").alias("panel"),
            *TARGET_KEY,
            "eval_at",
            col("rate").alias("value")
        )
    )


def _explode_eval_times(samples: DataFrame, view: DashboardView) -> DataFrame:
    """Explode each sample into one row per evaluation time ``eval_at`` whose lookback window contains it."""
    micros_to_next_eval = pmod(
        micros_between("ts", lit(view.end)), lit(micros(view.refresh))
    )
    first_eval_at = timestamp_micros(unix_micros("ts") + micros_to_next_eval)
    return (
        explode_time_steps(
            samples,
            "eval_at",
            first_eval_at,
            shift(first_eval_at, view.lookback),
            view.refresh,
        )
        .filter(col("eval_at") < shift("ts", view.lookback))
        .filter(col("eval_at").between(view.end - view.span, view.end))
    )
