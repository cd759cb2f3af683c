"""Enrich alerts with author statistics, co-occurring keywords and groupings into stories.

Each operator takes the alerts together with the posts (with ``terms``) that they were detected in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from groundswell.functions.times import floor_time, shift
from groundswell.operators.terms import explode_terms
from groundswell.operators.trends import alert_sequence_number, join_alerts_to_posts
from groundswell.plans.graphs import connected_components, relabel
from groundswell.plans.joins import join_summary
from groundswell.plans.ranking import top_k
from groundswell.plans.reuse import materialize
from groundswell.plans.windows import explode_time_steps, explode_windows
from groundswell.settings import TrendRules, Windows

_ALERT_KEY = ["window_start", "keyword"]


def trend_drivers(alerts: DataFrame, posts: DataFrame, windows: Windows) -> DataFrame:
    """Return each alert's first post, top author and author concentration.

    ``concentration`` is the Herfindahl index (sum of squared author shares): near 0 when usage is spread across
    many authors, near 1 when one author dominates.
    """
    occurrences = size("terms") - size(array_remove("terms", col("keyword")))
    per_author = (
        join_alerts_to_posts(
            alerts.select(*_ALERT_KEY, "window_end"), posts, windows.slide
        )
        .groupBy(*_ALERT_KEY, "author_did")
        .agg(
            F.sum(occurrences).alias("occurrences"),
            count("*").alias("posts"),
            count("reply_to").alias("reply_posts"),
            F.min(struct("created_at", "uri")).alias("first_post"),
        )
    )
    frequency = F.sum("occurrences")
    return per_author.groupBy(*_ALERT_KEY).agg(
        frequency.alias("frequency"),
        F.sum("posts").alias("posts"),
        F.sum("reply_posts").alias("reply_posts"),
        F.min("first_post")["uri"].alias("first_uri"),
        F.min(struct(-col("occurrences"), "author_did"))["author_did"].alias(
            "top_author_did"
        ),
        (F.max("occurrences") / frequency).alias("top_author_share"),
        (F.sum(F.pow("occurrences", 2)) / F.pow(frequency, 2)).alias("concentration"),
    )


def related_keywords(
    alerts: DataFrame,
    posts: DataFrame,
    windows: Windows,
    top: int = 5,
    min_shared: int = 2,
) -> DataFrame:
    """Return each alert's ``top`` most frequently co-occurring keywords, with their ``lift``.

    Keywords are paired only with the few alerts in their window, which avoids an all-pairs self-join.
    """
    alert_posts = join_alerts_to_posts(
        alerts.select(*_ALERT_KEY, "window_end"), posts, windows.slide
    )
    cooccurrences = (
        explode_terms(alert_posts, "related_keyword", once_per_post=True)
        .filter(col("related_keyword") != col("keyword"))
        .groupBy(*_ALERT_KEY, "related_keyword")
        .agg(count("*").alias("shared_posts"))
        .filter(col("shared_posts") >= min_shared)
    )
    keyword_counts = _count_posts_per_window(
        explode_terms(posts, once_per_post=True), windows, "posts", "keyword"
    )
    keyword_counts = materialize(keyword_counts.filter(col("posts") >= min_shared))
    join_keys = ["window_start", "related_keyword"]
    order_by = [desc("shared_posts"), "related_posts", "related_keyword"]
    expected_count = (
        col("related_posts").cast("double") * col("alert_posts") / col("window_posts")
    )
    return (
        top_k(
            cooccurrences.join(
                keyword_counts.toDF(*join_keys, "related_posts"), join_keys
            ),
            _ALERT_KEY,
            order_by,
            top,
            "related_rank",
        )
        .join(keyword_counts.toDF(*_ALERT_KEY, "alert_posts"), _ALERT_KEY)
        .join(_count_posts_per_window(posts, windows, "window_posts"), "window_start")
        .withColumn("lift", col("shared_posts") / expected_count)
        .select(
            *_ALERT_KEY,
            "related_keyword",
            "shared_posts",
            "related_posts",
            "lift",
            "related_rank"
        )
    )


def community_spread(
    alerts: DataFrame, posts: DataFrame, communities: DataFrame, windows: Windows
) -> DataFrame:
    """Summarize how each alert's authors are distributed across ``communities``, a (``did``, ``community``) table.

    A ``top_community_share`` near 1 indicates a trend confined to one community. Authors without a community count
    towards ``unique_authors`` only.
    """
    has_community = col("community").isNotNull()
    top_community = F.min(
        when(has_community, struct(-col("count"), "community", "count"))
    )
    authors = materialize(
        join_alerts_to_posts(
            alerts.select(*_ALERT_KEY, "window_end"), posts, windows.slide
        )
        .select(*_ALERT_KEY, col("author_did").alias("did"))
        .distinct()
    )
    return (
        authors.join(communities.hint("shuffle_hash"), "did", "left")
        .groupBy(*_ALERT_KEY, "community")
        .count()
        .groupBy(*_ALERT_KEY)
        .agg(
            F.sum("count").alias("unique_authors"),
            count("community").alias("communities"),
            top_community["community"].alias("top_community"),
            (coalesce(top_community["count"], lit(0)) / F.sum("count")).alias(
                "top_community_share"
            ),
        )
    )


def trend_stories(
    alerts: DataFrame, posts: DataFrame, rules: TrendRules, min_overlap: float = 0.5
) -> DataFrame:
    """Assign each alert to a story, which is named after the story's first alert.

    Two alerts are linked if they have the same keyword and overlapping or adjacent windows, or the same window and
    share at least ``min_overlap`` of the smaller alert's posts. A story is a connected component of this graph.
    """
    alerts = alerts.select(
        alert_sequence_number(rules).alias("alert"), *_ALERT_KEY, "window_end"
    )
    edges = _build_continuation_edges(alerts, rules.windows).unionByName(
        _build_overlap_edges(alerts, posts, rules.windows, min_overlap)
    )
    members = materialize(
        relabel(
            alerts.withColumn("story", col("alert")),
            "story",
            connected_components(edges),
        )
    )
    stories = members.groupBy("story").agg(
        F.min("window_start").alias("story_start"),
        min_by("keyword", "alert").alias("story_keyword"),
        count("*").alias("story_alerts"),
        count_distinct("keyword").alias("story_keywords"),
    )
    return join_summary(members.select(*_ALERT_KEY, "story"), stories, ["story"]).drop(
        "story"
    )


def _count_posts_per_window(
    df: DataFrame, windows: Windows, output_column: str, *keys: str
) -> DataFrame:
    panes = df.groupBy(
        *keys, floor_time("created_at", windows.slide).alias("pane_start")
    ).count()
    return (
        explode_windows(panes, "pane_start", windows)
        .groupBy("window_start", *keys)
        .agg(F.sum("count").alias(output_column))
    )


def _build_continuation_edges(alerts: DataFrame, windows: Windows) -> DataFrame:
    """Build edges from each alert to later alerts for the same keyword that start at or before its window end."""
    next_start = shift("window_start", windows.slide)
    later_windows = explode_time_steps(
        alerts, "window_start", next_start, col("window_end"), windows.slide
    )
    sources = later_windows.select(*_ALERT_KEY, col("alert").alias("source"))
    return sources.join(
        alerts.select(*_ALERT_KEY, col("alert").alias("target")), _ALERT_KEY
    ).select("source", "target")


def _build_overlap_edges(
    alerts: DataFrame, posts: DataFrame, windows: Windows, min_overlap: float
) -> DataFrame:
    """Build edges between alerts in the same window whose posts have an overlap coefficient of at least ``min_overlap``.

    Posts are pre-aggregated by the set of alerts they match, whose size is bounded by the per-window alert limit.
    """
    pair_counts = materialize(
        join_alerts_to_posts(alerts, posts, windows.slide)
        .groupBy("window_start", "uri")
        .agg(sort_array(collect_list("alert")).alias("alerts"))
        .groupBy("alerts")
        .count()
        .withColumn("source", explode("alerts"))
        .withColumn(
            "target", explode(F.filter("alerts", lambda alert: alert >= col("source")))
        )
        .groupBy("source", "target")
        .agg(F.sum("count").alias("posts"))
    )
    posts_per_alert = pair_counts.filter(col("source") == col("target")).select(
        "source", "posts"
    )
    return (
        pair_counts.filter(col("source") < col("target"))
        .join(posts_per_alert.toDF("source", "source_posts"), "source")
        .join(posts_per_alert.toDF("target", "target_posts"), "target")
        .filter(col("posts") >= min_overlap * least("source_posts", "target_posts"))
        .select("source", "target")
    )
