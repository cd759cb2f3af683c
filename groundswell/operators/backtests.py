"""Backtest the trend detector to measure how alternative settings and late posts affect its alerts."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from groundswell.operators.trends import (
    detect_trends,
    is_rising,
    is_warmed_up,
    pane_counts,
    count_panes_by_arrival,
    join_alerts_to_posts,
    compute_provisional_trends,
    rank_trends,
    term_growth,
)
from groundswell.plans.reuse import materialize, union_all
from groundswell.session import run_concurrently
from groundswell.settings import MINUTE, TrendRules, Windows

GRACE_MINUTES = (0, 1, 5, 15, 30)

_SWEEP_PARAMETERS = ["window_minutes", "min_frequency", "min_confidence_percent"]


def sweep_thresholds(
    posts: DataFrame,
    rules: TrendRules,
    window_minutes: Sequence[int] = (10, 30, 60),
    min_frequencies: Sequence[int] = (5, 10, 25),
    confidence_percents: Sequence[int] = (80, 90, 95),
) -> DataFrame:
    """Count the candidates and alerts that each combination of the given settings would have produced.

    Windows slide by half their length; the other thresholds come from ``rules``. Posts are counted once, in panes
    that evenly divide every window length, and scored once per length at the lowest thresholds.
    """
    pane_duration = math.gcd(*window_minutes) * MINUTE / 2
    loosest_rules = replace(
        rules,
        min_frequency=min(min_frequencies),
        min_confidence=min(confidence_percents) / 100,
    )
    panes = materialize(pane_counts(posts, pane_duration))
    rising = materialize(
        union_all(
            _find_rising_candidates(panes, loosest_rules, minutes)
            for minutes in window_minutes
        )
    )

    thresholds = {
        "min_frequency": min_frequencies,
        "min_confidence_percent": confidence_percents,
    }
    candidates = (
        _filter_by_min_authors(rising, posts, pane_duration, rules.min_authors)
        .select("*", _explode_parameter_grid(**thresholds))
        .filter(col("frequency") >= col("min_frequency"))
        .filter(col("confidence_score") >= col("min_confidence_percent") / 100)
    )
    alerts = (
        rank_trends(candidates, rules.top, [*_SWEEP_PARAMETERS, "window_start"])
        .groupBy(*_SWEEP_PARAMETERS)
        .agg(
            count("*").alias("alerts"),
            count_distinct("window_start").alias("windows"),
            count_distinct("keyword").alias("keywords"),
        )
    )
    return (
        posts.sparkSession.range(1)
        .select(_explode_parameter_grid(window_minutes=window_minutes, **thresholds))
        .join(
            candidates.groupBy(*_SWEEP_PARAMETERS).agg(count("*").alias("candidates")),
            _SWEEP_PARAMETERS,
            "left",
        )
        .join(alerts, _SWEEP_PARAMETERS, "left")
        .fillna(0)
    )


def diff_alerts(live: DataFrame, full: DataFrame) -> DataFrame:
    """Return differences between ``live`` alerts and a ``full`` recomputation: 'missed', 'spurious' or 'changed'."""
    join_keys = ["window_start", "keyword"]
    metrics = {"frequency": "frequency", "unique_authors": "authors", "rank": "rank"}
    live_columns, full_columns = (
        [f"{side}_{name}" for name in metrics.values()] for side in ("live", "full")
    )
    difference = (
        when(col("live_rank").isNull(), "missed")
        .when(col("full_rank").isNull(), "spurious")
        .when(array(*live_columns) != array(*full_columns), "changed")
    )
    return (
        live.select(*join_keys, *metrics)
        .toDF(*join_keys, *live_columns)
        .join(
            full.select(*join_keys, *metrics).toDF(*join_keys, *full_columns),
            join_keys,
            "full",
        )
        .select(
            *join_keys, difference.alias("difference"), *live_columns, *full_columns
        )
        .filter(col("difference").isNotNull())
    )


def sweep_grace_periods(
    posts: DataFrame,
    rules: TrendRules,
    arrival_column: str,
    grace_minutes: Sequence[int] = GRACE_MINUTES,
) -> DataFrame:
    """Compare final alerts with provisional alerts raised each of ``grace_minutes`` after the window ends.

    ``posts`` must be the posts used by the live services. Returns one row per grace period, even if it has no alerts,
    counting alerts that are ``confirmed``, ``withdrawn``, ``added`` (final only) and ``reranked`` (confirmed with a
    different rank). ``precision`` and ``recall`` are the confirmed fractions of the provisional and final alerts
    respectively, or null if there are none.
    """
    if not grace_minutes or min(grace_minutes) < 0:
        raise ValueError("there must be a grace to try, and none can be negative")
    grace_periods = sorted(set(grace_minutes))
    join_keys = ["grace_minutes", "window_start", "keyword"]
    panes = count_panes_by_arrival(
        posts, rules, arrival_column, [minutes * MINUTE for minutes in grace_periods]
    )

    def compute_alerts(minutes: int) -> DataFrame:
        alerts = compute_provisional_trends(
            posts, rules, arrival_column, minutes * MINUTE, panes=panes
        )
        alerts = alerts.withColumn("grace_minutes", lit(minutes).cast("long"))
        return alerts.select(*join_keys, col("rank").alias("early"))

    provisional = union_all(
        run_concurrently(
            posts.sparkSession,
            *(partial(compute_alerts, minutes) for minutes in grace_periods),
        )
    )
    final = detect_trends(posts, rules).select(
        _explode_parameter_grid(grace_minutes=grace_periods), *join_keys[1:], "rank"
    )
    grace_grid = posts.sparkSession.range(1).select(
        _explode_parameter_grid(grace_minutes=grace_periods)
    )
    is_provisional = col("early").isNotNull()
    is_final = col("rank").isNotNull()
    confirmed = count_if(is_provisional & is_final)
    return (
        provisional.join(final, join_keys, "full")
        .unionByName(grace_grid, allowMissingColumns=True)
        .groupBy("grace_minutes")
        .agg(
            confirmed.alias("confirmed"),
            count_if(is_provisional & ~is_final).alias("withdrawn"),
            count_if(~is_provisional & is_final).alias("added"),
            count_if(col("early") != col("rank")).alias("reranked"),
            try_divide(confirmed, count("early")).alias("precision"),
            try_divide(confirmed, count("rank")).alias("recall"),
        )
    )


def _find_rising_candidates(
    panes: DataFrame, rules: TrendRules, minutes: int
) -> DataFrame:
    rules = replace(rules, windows=Windows(minutes * MINUTE, minutes * MINUTE / 2))
    growth = term_growth(panes, rules.windows, min_frequency=rules.min_frequency)
    return growth.filter(is_rising(rules) & is_warmed_up(rules)).withColumn(
        "window_minutes", lit(minutes)
    )


def _filter_by_min_authors(
    rising: DataFrame, posts: DataFrame, pane_duration: timedelta, min_authors: int
) -> DataFrame:
    """Keep candidates with at least ``min_authors``, counting exactly only where the lower bound falls short."""
    meets_threshold = col("authors_at_least") >= min_authors
    confirmed = (
        join_alerts_to_posts(rising.filter(~meets_threshold), posts, pane_duration)
        .groupBy(*rising.columns)
        .agg(count_distinct("author_did").alias("unique_authors"))
        .filter(col("unique_authors") >= min_authors)
    )
    return rising.filter(meets_threshold).unionByName(
        materialize(confirmed.select(*rising.columns))
    )


def _explode_parameter_grid(**choices: Sequence[int]) -> Column:
    """Return a generator expression that emits one row per combination in the Cartesian product of ``choices``."""
    rows = [
        struct(
            *(
                lit(value).cast("long").alias(name)
                for name, value in zip(choices, combination, strict=True)
            )
        )
        for combination in itertools.product(*choices.values())
    ]
    return inline(array(*rows))
