"""Posting activity metrics: volumes, peak posting rates and duplicate messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    when,
)

from groundswell.functions.text import Lexicon, tokenize
from groundswell.functions.times import floor_time, shift, utc_date
from groundswell.operators.posts import (
    UNDETERMINED_LANGUAGE,
    with_hashtags,
    with_language,
)
from groundswell.plans.reuse import materialize_and_measure
from groundswell.settings import HOUR, MINUTE


def author_activity(posts: DataFrame) -> DataFrame:
    """Return each author's post count, active days, peak ten-minute post count and share of all posts."""
    authors, totals = materialize_and_measure(
        _compute_posting_rates(posts, 10 * MINUTE), posts=F.sum("posts")
    )
    share = col("posts") / lit(totals["posts"]).cast("double")
    return authors.withColumnRenamed("peak", "peak_10_minutes").withColumn(
        "share", share
    )


def detect_duplicate_text_bursts(
    posts: DataFrame, min_tokens: int = 3, min_posts: int = 2
) -> DataFrame:
    """Find messages posted repeatedly in the same hour, ignoring case, punctuation, links and mentions."""
    message = when(size("tokens") >= min_tokens, array(array_join("tokens", " ")))
    burst_key = ["hour_start", "message"]
    return (
        posts.withColumns(
            {"tokens": tokenize("text"), "hour_start": floor_time("created_at", HOUR)}
        )
        .withColumn("message", explode(message))
        .groupBy(*burst_key, "author_did")
        .agg(
            count("*").alias("posts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .groupBy(*burst_key)
        .agg(
            F.sum("posts").alias("posts"),
            count("*").alias("unique_authors"),
            F.max("posts").alias("most_by_one_author"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter(col("posts") >= min_posts)
    )


def volume_rollup(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts, authors, replies and tagged posts by date and language, with subtotals labelled 'all'."""
    per_author = (
        with_language(with_hashtags(posts), lexicon, UNDETERMINED_LANGUAGE)
        .groupBy(utc_date("created_at").alias("post_date"), "language", "author_did")
        .agg(
            count("*").alias("posts"),
            count("reply_to").alias("replies"),
            count_if(size("hashtags") > 0).alias("tagged_posts"),
        )
    )
    # Spark's cube omits the grand total for empty input, but the report should always include it.
    grand_total = posts.sparkSession.range(1).select(
        lit("all").alias("post_date"), lit("all").alias("language")
    )
    return (
        per_author.cube("post_date", "language")
        .agg(
            F.sum("posts").alias("posts"),
            count_distinct("author_did").alias("unique_authors"),
            F.sum("replies").alias("replies"),
            F.sum("tagged_posts").alias("tagged_posts"),
        )
        .withColumn("post_date", col("post_date").cast("string"))
        .fillna("all", grand_total.columns)
        .join(grand_total, grand_total.columns, "full")
        .fillna(0)
    )


def _compute_posting_rates(posts: DataFrame, window_duration: timedelta) -> DataFrame:
    """Return per-author totals and the ``peak`` post count in any sliding window of ``window_duration``.

    Uses a sweep line: each post emits +1 at creation and -1 ``window_duration`` later, and the peak is the maximum
    running sum. Running sums are computed within each minute first, so no task sorts all of an author's posts.
    """
    is_post = col("expired") == 0
    deltas = (
        posts.select(
            "*",
            posexplode(array("created_at", shift("created_at", window_duration))).alias(
                "expired", "at"
            ),
        )
        .groupBy("author_did", "at")
        .agg(
            F.sum(when(is_post, 1).otherwise(-1)).alias("change"),
            count_if(is_post).alias("posts"),
            count_if(is_post & col("reply_to").isNotNull()).alias("replies"),
        )
    )
    posted_at = when(col("posts") > 0, col("at"))
    per_minute = (
        deltas.withColumn("minute", floor_time("at", MINUTE))
        .withColumn(
            "level",
            F.sum("change").over(
                Window.partitionBy("minute", "author_did").orderBy("at")
            ),
        )
        .groupBy("minute", "author_did")
        .agg(
            *(F.sum(name).alias(name) for name in ("change", "posts", "replies")),
            F.max("level").alias("highest_level"),
            F.min(posted_at).alias("first_at"),
            F.max(posted_at).alias("last_at"),
        )
    )
    count_at_minute_start = F.sum("change").over(
        Window.partitionBy("author_did").orderBy("minute")
    ) - col("change")
    return (
        per_minute.withColumn("peak", count_at_minute_start + col("highest_level"))
        .groupBy("author_did")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("replies").alias("replies"),
            count_distinct(utc_date("first_at")).alias("active_days"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("peak").alias("peak"),
        )
    )
