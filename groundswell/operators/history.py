"""Queries over stored counts and alerts, whose source posts may no longer be retained."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from groundswell.functions.times import floor_time, micros, shift
from groundswell.operators.counts import KEYWORD
from groundswell.operators.trends import detect_trends_from_counts
from groundswell.plans.ranking import first_per_key
from groundswell.schemas import ALERT_SCHEMA
from groundswell.settings import DAY, HOUR, TrendRules

COUNT_KEY = ("window_start", "window_end", KEYWORD)
ALERT_KEY = ("window_start", "window_end", "keyword")

ROLLUP_GRAINS = {"hour": HOUR, "day": DAY}


def latest_counts(records: DataFrame) -> DataFrame:
    """Deduplicate window counts, keeping the highest ``record_id`` per key."""
    return first_per_key(records, COUNT_KEY, [desc("record_id")])


def get_latest_alerts(records: DataFrame) -> DataFrame:
    """Deduplicate alerts, keeping the highest ``record_id`` per key."""
    return first_per_key(records, ALERT_KEY, [desc("record_id")])


def get_current_trends(
    alerts: DataFrame, as_of: datetime, slide: timedelta
) -> DataFrame:
    """Return the alerts of the latest window closed at ``as_of``, with no fallback to older windows if it has none."""
    return alerts.filter(col("window_end") == floor_time(lit(as_of), slide))


def rescore_counts(counts: DataFrame, rules: TrendRules) -> DataFrame:
    """Recompute ranked trends from window counts. The result has the alert schema without ``sample_posts``."""
    renamed = counts.drop("keyword").withColumnsRenamed(
        {KEYWORD: "keyword", "count": "frequency"}
    )
    return detect_trends_from_counts(renamed, rules).select(
        *(name for name in ALERT_SCHEMA.names if name != "sample_posts")
    )


def roll_up_counts(counts: DataFrame, window_size: timedelta) -> DataFrame:
    """Roll up counts to hourly and daily totals, using only the tumbling windows of length ``window_size``.

    Distinct author counts are not additive, so they are reported as lower and upper bounds.
    """
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("window_start", duration).alias("period_start"),
        )
        for grain, duration in ROLLUP_GRAINS.items()
    ]
    return (
        counts.filter(col("window_start") == floor_time("window_start", window_size))
        .filter(col("window_end") == shift("window_start", window_size))
        .select(inline(array(*periods)), KEYWORD, "count", "unique_authors")
        .groupBy("grain", "period_start", KEYWORD)
        .agg(
            count("*").alias("windows"),
            F.sum("count").alias("occurrences"),
            F.max("count").alias("peak_count"),
            F.max("unique_authors").alias("authors_at_least"),
            F.sum("unique_authors").alias("authors_at_most"),
        )
    )


def build_trend_episodes(alerts: DataFrame) -> DataFrame:
    """Merge each keyword's overlapping or adjacent alerts into chronologically numbered episodes with peak stats.

    Alerts are merged within each hour first, so the per-keyword stage only processes partial episodes.
    """
    intervals = alerts.select(
        "keyword",
        floor_time("window_start", HOUR).alias("hour_start"),
        col("window_start").alias("episode_start"),
        col("window_end").alias("episode_end"),
        lit(1).alias("alerts"),
        col("rank").alias("best_rank"),
        col("frequency").alias("peak_frequency"),
        col("window_start").alias("peak_start"),
    )
    episodes = _merge_intervals(
        _merge_intervals(intervals, ["keyword", "hour_start"]), ["keyword"]
    )
    episode_number = row_number().over(
        Window.partitionBy("keyword").orderBy("episode_start")
    )
    return episodes.withColumn("episode_number", episode_number.cast("long"))


def rank_changes(alerts: DataFrame, slide: timedelta) -> DataFrame:
    """Classify each keyword's rank change from the window one slide earlier as new, dropped, up, down or same."""
    rank = col("rank")
    previous_rank = col("previous_rank")
    shifted_bounds = [
        timestamp_micros(unix_micros(name) + col("slides") * micros(slide)).alias(name)
        for name in ("window_start", "window_end")
    ]
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        alerts.withColumn("slides", explode(lit([0, 1]).cast("array<long>")))
        .groupBy(*shifted_bounds, "keyword")
        .agg(
            F.max(when(col("slides") == 0, rank)).alias("rank"),
            F.max(when(col("slides") == 1, rank)).alias("previous_rank"),
        )
        .withColumn("movement", movement)
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("episode_start", "episode_end")
    previous_max_end = F.max("episode_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", col("episode_start") > previous_max_end)
        .withColumn("chain", count_if("after_gap").over(window_spec))
        .groupBy(*keys, "chain")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("alerts").alias("alerts"),
            F.min("best_rank").alias("best_rank"),
            F.max("peak_frequency").alias("peak_frequency"),
            min_by("peak_start", struct(-col("peak_frequency"), "peak_start")).alias(
                "peak_start"
            ),
        )
        .drop("chain")
    )
