"""Hashtag adoption cascades and reach estimation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    unix_date,
    when,
    xxhash64,
)

from groundswell.functions.times import utc_date
from groundswell.operators.terms import explode_hashtags
from groundswell.plans.graphs import resolve_roots
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import materialize
from groundswell.schemas import BINARY, DATE, LONG, STRING, record

DAILY_SKETCH_SCHEMA = record(hashtag=STRING, post_date=DATE, posts=LONG, authors=BINARY)


def trace_hashtag_cascades(posts: DataFrame) -> DataFrame:
    """Return the adoption time, source author, cascade seed and generation for each hashtag and author.

    An author adopts a hashtag from a source author if their first post with it replies to an earlier post
    that also contains it. All other authors are seeds, with generation 0.
    """
    adopter_cols = ["hashtag", "author_did"]
    occurrences = materialize(
        explode_hashtags(posts).select(*adopter_cols, "uri", "created_at", "reply_to")
    )
    adoptions = first_per_key(occurrences, adopter_cols, ["created_at", "uri"])
    parents = occurrences.drop("reply_to").toDF(
        "hashtag", "parent_did", "reply_to", "parent_at"
    )
    # Non-replies join to themselves to avoid null-key skew. The strict timestamp check leaves their source null.
    sources = materialize(
        adoptions.withColumn("reply_to", coalesce("reply_to", "uri"))
        .join(parents, ["hashtag", "reply_to"], "left")
        .select(
            *adopter_cols,
            col("created_at").alias("adopted_at"),
            when(col("parent_at") < col("created_at"), col("parent_did")).alias(
                "source_did"
            ),
        )
    )
    parent_links = sources.select(
        _adopter_key("author_did").alias("node"),
        _adopter_key("source_did").alias("parent"),
    )
    seeds = resolve_roots(parent_links).select(
        "node.*",
        col("root.author_did").alias("seed_did"),
        col("depth").alias("generation"),
    )
    return sources.join(seeds, adopter_cols)


def build_daily_author_sketches(posts: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Return the post count and a HyperLogLog sketch of authors (2^``sketch_bits`` buckets) per hashtag and date."""
    return (
        explode_hashtags(posts)
        .groupBy("hashtag", utc_date("created_at").alias("post_date"))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg(xxhash64("author_did"), sketch_bits).alias("authors"),
        )
    )


def estimate_hashtag_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative distinct authors per hashtag and date."""
    date_window = Window.partitionBy("hashtag").orderBy(unix_date("post_date"))

    def rolling_reach(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("authors").over(date_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        "hashtag",
        "post_date",
        "posts",
        hll_sketch_estimate("authors").alias("reach_1_day"),
        rolling_reach(-2).alias("reach_3_days"),
        rolling_reach(Window.unboundedPreceding).alias("reach_to_date"),
    )


def _adopter_key(did_col: str) -> Column:
    return when(
        col(did_col).isNotNull(), struct("hashtag", col(did_col).alias("author_did"))
    )
