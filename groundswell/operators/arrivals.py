"""Audit ingestion for missing topic offsets and late-arriving posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    shiftright,
)

from groundswell.functions.times import floor_time, micros, micros_between
from groundswell.plans.ordered import exact_percentiles, with_previous
from groundswell.plans.reuse import materialize
from groundswell.settings import HOUR, MINUTE, Lateness

LATENESS_THRESHOLDS = {
    "over_1_minute": MINUTE,
    "over_10_minutes": 10 * MINUTE,
    "over_60_minutes": HOUR,
}

# Sort offsets in blocks of 2^18, so a large topic partition is spread across many tasks.
_OFFSET_BLOCK_BITS = 18


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return each topic partition's offset range, duplicate and missing offset counts, and payload size in bytes."""
    offsets = messages.groupBy("partition_id", "msg_offset").agg(
        count("*").alias("copies"),
        F.max(coalesce(length("msg_value"), lit(0))).alias("bytes"),
    )
    block = shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    gap_size = coalesce(col("msg_offset") - col("previous_msg_offset") - 1, lit(0))
    return (
        with_previous(offsets, ["partition_id"], "msg_offset", block)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            F.sum(col("copies") - 1).alias("repeats"),
            count_if(gap_size > 0).alias("gaps"),
            F.sum(gap_size).alias("missing"),
            F.max(gap_size).alias("largest_gap"),
            F.sum("bytes").alias("value_bytes"),
        )
    )


def lateness_profile(posts: DataFrame, lateness: Lateness = Lateness()) -> DataFrame:
    """Return late and future-dated post counts and exact delay percentiles (in seconds) per ingestion hour."""
    delay = col("delay")
    delays = materialize(
        posts.select(
            floor_time("ingested_at", HOUR).alias("hour_start"),
            micros_between("created_at", "ingested_at").alias("delay"),
        )
    )
    counts = delays.groupBy("hour_start").agg(
        count("*").alias("posts"),
        *(
            count_if(delay > micros(threshold)).alias(name)
            for name, threshold in LATENESS_THRESHOLDS.items()
        ),
        count_if(delay < -micros(lateness.early)).alias("future_dated"),
    )
    percentiles = exact_percentiles(delays, ["hour_start"], "delay", [50, 99]).select(
        "hour_start",
        (col("p50") / 1e6).alias("median_delay"),
        (col("p99") / 1e6).alias("p99_delay"),
    )
    return counts.join(percentiles, "hour_start")
