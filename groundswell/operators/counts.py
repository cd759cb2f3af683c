"""Keyword counts, distinct authors and sample posts per time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    flatten,
    nullif,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from groundswell.functions.times import floor_time, shift
from groundswell.operators.terms import explode_terms
from groundswell.plans.ranking import collect_smallest_values, sort_prefix, top_k
from groundswell.plans.reuse import materialize
from groundswell.plans.windows import explode_windows
from groundswell.schemas import COUNT_SCHEMA
from groundswell.settings import HOUR, Windows

KEYWORD = "normalized_keyword"


def keyword_counts(occurrences: DataFrame, windows: Windows) -> DataFrame:
    """Return occurrences, exact distinct authors and a representative spelling per keyword and window.

    Occurrences are shuffled once, by keyword and author, so a hot keyword is spread across all tasks. They are
    pre-aggregated per pane before being exploded into windows, so the exploded rows are never shuffled.
    """
    group_cols = ["_hash", KEYWORD, "window_start"]
    pane_start = floor_time("created_at", windows.slide).alias("pane_start")
    # Most keywords equal their normalized form, so null out the redundant value to reduce shuffle size.
    projected = occurrences.select(
        KEYWORD, nullif("keyword", KEYWORD).alias("keyword"), pane_start, "author_did"
    )
    panes = (
        projected.repartition(KEYWORD, "author_did").groupBy(*projected.columns).count()
    )
    return (
        explode_windows(
            panes.withColumn("keyword", coalesce("keyword", KEYWORD)),
            "pane_start",
            windows,
        )
        .withColumn("_hash", sort_prefix(KEYWORD, "window_start"))
        .groupBy(*group_cols, "author_did")
        .agg(F.sum("count").alias("count"), F.min("keyword").alias("keyword"))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("unique_authors"),
            F.min("keyword").alias("keyword"),
        )
        .withColumn("window_end", shift("window_start", windows.size))
        .select(*COUNT_SCHEMA.names)
    )


def approx_keyword_counts(
    posts: DataFrame, windows: Windows, sketch_bits: int = 12
) -> DataFrame:
    """Return exact occurrence counts and approximate distinct authors per keyword and window.

    Each pane gets a theta sketch of at most 2^``sketch_bits`` author hashes, and the pane sketches are
    merged per window. The estimate is exact below that many authors and is independent of row order.
    """
    approx_authors = theta_sketch_estimate(theta_union_agg("authors", sketch_bits))
    panes = (
        explode_terms(posts, KEYWORD)
        .groupBy(KEYWORD, floor_time("created_at", windows.slide).alias("pane_start"))
        .agg(
            count("*").alias("frequency"),
            theta_sketch_agg(xxhash64("author_did"), sketch_bits).alias("authors"),
        )
    )
    return (
        explode_windows(panes, "pane_start", windows)
        .groupBy(KEYWORD, "window_start")
        .agg(
            F.sum("frequency").alias("frequency"),
            approx_authors.alias("approx_authors"),
        )
        .withColumn("window_end", shift("window_start", windows.size))
        .select("window_start", "window_end", KEYWORD, "frequency", "approx_authors")
    )


def sample_posts(posts: DataFrame, windows: Windows, max_samples: int = 3) -> DataFrame:
    """Return the post count and the ``max_samples`` smallest post URIs per keyword and window.

    Posts are first rebalanced by pane, which splits skewed panes across tasks. Each task then sees many rows
    for few (keyword, pane) groups, so partial aggregation emits only a count and ``max_samples`` URIs per group.
    """
    pane_key = ["_hash", KEYWORD, "pane_start"]
    posts_with_pane = posts.select(
        "uri", "terms", floor_time("created_at", windows.slide).alias("pane_start")
    )
    occurrences = explode_terms(
        posts_with_pane.hint("rebalance", "pane_start"), KEYWORD, once_per_post=True
    )
    occurrences = occurrences.withColumn("_hash", sort_prefix(KEYWORD, "pane_start"))
    counts = occurrences.groupBy(*pane_key).agg(count("uri").alias("posts"))
    panes = counts.join(
        collect_smallest_values(occurrences, pane_key, "uri", max_samples, "uris"),
        pane_key,
    )
    return (
        explode_windows(panes.repartition(KEYWORD), "pane_start", windows)
        .groupBy(sort_prefix(KEYWORD, "window_start"), KEYWORD, "window_start")
        .agg(
            F.sum("posts").alias("posts"),
            F.slice(sort_array(flatten(collect_list("uris"))), 1, max_samples).alias(
                "sample_posts"
            ),
        )
        .select("window_start", KEYWORD, "posts", "sample_posts")
    )


def hourly_top_keywords(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent keywords per hour, trending or not, with their share of the hourly total."""
    counts = materialize(
        explode_terms(posts, KEYWORD)
        .groupBy(floor_time("created_at", HOUR).alias("hour_start"), KEYWORD)
        .agg(
            count("*").alias("frequency"),
            count_distinct("author_did").alias("unique_authors"),
        )
    )
    totals = counts.groupBy("hour_start").agg(F.sum("frequency").alias("total"))
    return (
        top_k(
            counts,
            ["hour_start"],
            [desc("frequency"), desc("unique_authors"), KEYWORD],
            top_n,
        )
        .join(totals, "hour_start")
        .select(
            *counts.columns, (col("frequency") / col("total")).alias("share"), "rank"
        )
    )


def hourly_counts(posts: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each keyword for every hour in which it occurs."""
    return (
        explode_terms(posts, KEYWORD)
        .groupBy(floor_time("created_at", HOUR).alias("hour_start"), KEYWORD)
        .agg(count("*").alias("frequency"))
    )
