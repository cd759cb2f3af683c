"""Segment each hashtag's hourly time series into baseline and burst periods.

This is the two-state model of Kleinberg, "Bursty and Hierarchical Structure in Streams" (KDD 2002).
Spark aggregates the posts into one short list of hourly counts per tag; NumPy then labels the tags
in batches.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    floor,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from groundswell.functions.times import in_period, micros, micros_between
from groundswell.operators.terms import with_tag_terms
from groundswell.plans.reuse import materialize
from groundswell.settings import HOUR, Period

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BURST_SHARE = 0.9999


def detect_bursts(
    posts: DataFrame, period: Period, rate_multiplier: float = 3.0
) -> DataFrame:
    """Find runs of hours in ``period`` where a tag's share of posts best fits ``rate_multiplier`` times its baseline.

    The transition cost of entering a burst is the logarithm of the number of hours. ``strength`` is the run's
    log-likelihood gain over the baseline state.
    """
    num_hours = math.ceil((period.end - period.start) / HOUR)
    entry_cost = math.log(num_hours)
    hour_index = floor(micros_between(lit(period.start), "created_at") / micros(HOUR))
    # Also count every post under a null tag to get the hourly totals in the same pass.
    counts = materialize(
        with_tag_terms(posts.where(in_period("created_at", period)))
        .select(
            hour_index.alias("hour"),
            explode(array_append("terms", lit(None).cast("string"))).alias("hashtag"),
        )
        .groupBy("hashtag", "hour")
        .count()
    )
    totals = np.zeros(num_hours)
    for row in counts.where(col("hashtag").isNull()).collect():
        totals[row["hour"]] = row["count"]

    def detect_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _detect_tag_bursts(tags, totals, rate_multiplier, entry_cost)
            for tags in batches
        )

    start_micros = unix_micros(lit(period.start))
    bounds = {
        name: timestamp_micros(start_micros + col(name) * micros(HOUR))
        for name in ("burst_start", "burst_end")
    }
    return (
        counts.where(col("hashtag").isNotNull())
        .groupBy("hashtag")
        .agg(
            F.sum("count").alias("posts"),
            collect_list(struct("hour", "count")).alias("uses"),
        )
        # Each post adds at most log(rate_multiplier), so prune the many rare tags that cannot exceed the entry cost.
        .where(col("posts") * math.log(rate_multiplier) > entry_cost)
        .where(col("posts") < MAX_BURST_SHARE * totals.sum())
        .select("hashtag", "uses.hour", "uses.count")
        .mapInPandas(
            detect_in_partition,
            "hashtag string, burst_start long, burst_end long, posts long, strength double",
        )
        .withColumns(bounds)
    )


def _detect_tag_bursts(
    tags: pd.DataFrame, totals: np.ndarray, rate_multiplier: float, entry_cost: float
) -> pd.DataFrame:
    tag_counts = np.zeros((len(tags), len(totals)))
    for row, (hours, counts) in enumerate(
        zip(tags["hour"], tags["count"], strict=True)
    ):
        tag_counts[row, hours] = counts
    base_rate = tag_counts.sum(axis=1, keepdims=True) / totals.sum()
    burst_rate = np.minimum(rate_multiplier * base_rate, MAX_BURST_SHARE)
    gains = tag_counts * np.log(burst_rate / base_rate) + (totals - tag_counts) * (
        np.log1p(-burst_rate) - np.log1p(-base_rate)
    )

    transitions = np.diff(
        _viterbi_decode(gains, entry_cost).astype(np.int8), axis=1, prepend=0, append=0
    )
    rows, starts = np.nonzero(transitions == 1)
    _, ends = np.nonzero(transitions == -1)

    def sum_per_burst(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.pad(values.cumsum(axis=1), ((0, 0), (1, 0)))
        return prefix_sums[rows, ends] - prefix_sums[rows, starts]

    return pd.DataFrame(
        {
            "hashtag": tags["hashtag"].to_numpy()[rows],
            "burst_start": starts,
            "burst_end": ends,
            "posts": sum_per_burst(tag_counts).astype(np.int64),
            "strength": sum_per_burst(gains),
        }
    )


def _viterbi_decode(gains: np.ndarray, entry_cost: float) -> np.ndarray:
    """Return the Viterbi path of each row as a mask of burst hours. Ties resolve to the baseline state.

    With two states, it is enough to track the score margin between the best paths ending in burst and in baseline.
    """
    num_tags, num_hours = gains.shape
    margins = np.empty_like(gains)
    margin = np.full(num_tags, -entry_cost)
    for hour in range(num_hours):
        margin = margins[:, hour] = np.clip(margin, -entry_cost, 0) + gains[:, hour]
    labels = np.empty(gains.shape, dtype=bool)
    in_burst = np.zeros(num_tags, dtype=bool)
    for hour in reversed(range(num_hours)):
        in_burst = labels[:, hour] = margins[:, hour] > np.where(
            in_burst, -entry_cost, 0
        )
    return labels
