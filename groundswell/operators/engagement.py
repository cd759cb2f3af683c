"""Engagement metrics for trends: likes, reposts and follower reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
)

from groundswell.operators.trends import join_alerts_to_posts
from groundswell.plans.reuse import materialize, materialize_in_small_tasks
from groundswell.settings import Windows

_ALERT_COLUMNS = ["window_start", "keyword", "rank"]
_SUBJECT_KEY = ["is_account", "subject"]


def trend_engagement(
    alerts: DataFrame, posts: DataFrame, reactions: DataFrame, windows: Windows
) -> DataFrame:
    """Count each alert's posts, likes, reposts, distinct engaged accounts and distinct followers of its authors.

    ``reactions`` has an account ``did``, a ``kind`` ('like', 'repost' or 'follow') and a ``subject`` (a post or
    an account). Duplicates are counted once. Reactions are grouped by account before counting, which avoids
    skew from viral posts and popular authors.
    """
    alert_ids = (
        alerts.select(*_ALERT_COLUMNS)
        .distinct()
        .orderBy(*_ALERT_COLUMNS)
        .withColumn("alert", monotonically_increasing_id())
    )
    alert_ids = materialize(alert_ids)
    alert_windows = materialize(
        alerts.select(*_ALERT_COLUMNS, "window_end").join(alert_ids, _ALERT_COLUMNS)
    )
    subjects = materialize(
        join_alerts_to_posts(alert_windows, posts, windows.slide)
        .select("alert", posexplode(array("uri", "author_did")).alias(*_SUBJECT_KEY))
        .distinct()
    )
    kind = col("kind")
    reactions = materialize(reactions.select("did", "kind", "subject").distinct())
    reactions = reactions.withColumn("is_account", (kind == "follow").cast("int"))
    reaction_counts = reactions.groupBy(*_SUBJECT_KEY).agg(
        *(count_if(kind == name).alias(name) for name in ("like", "repost"))
    )
    totals = (
        subjects.filter(col("is_account") == 0)
        .join(reaction_counts, _SUBJECT_KEY, "left")
        .groupBy("alert")
        .agg(
            count("*").alias("posts"),
            F.sum("like").alias("likes"),
            F.sum("repost").alias("reposts"),
        )
    )
    account_counts = _count_engaged_accounts(
        reactions.filter(kind.isin("like", "repost", "follow")), subjects
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("engaged_accounts"), "rank"
    )
    return (
        alert_ids.join(totals, "alert")
        .join(account_counts, "alert", "left")
        .drop("alert")
        .fillna(0)
        .withColumn("engagement_rank", row_number().over(rank_window).cast("long"))
    )


def _count_engaged_accounts(reactions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count the distinct ``engaged_accounts`` and followers (``audience``) per ``alert``.

    A prolific author appears in most alerts, so alert IDs are packed into 64-bit bitmaps to limit join fan-out.
    """
    alert_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("alert") % 64).cast("int")
    )
    bitmaps = subjects.groupBy(
        *_SUBJECT_KEY, shiftright("alert", 6).alias("block")
    ).agg(bit_or(alert_mask).alias("bits"))
    return materialize_in_small_tasks(
        reactions.join(materialize(bitmaps), _SUBJECT_KEY)
        .repartition("did", "block")
        .groupBy("did", "block", "is_account")
        .agg(bit_or("bits").alias("bits"))
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("bits", "place") == 1)
        .groupBy((col("block") * 64 + col("place")).alias("alert"))
        .agg(
            count_if(col("is_account") == 0).alias("engaged_accounts"),
            count_if(col("is_account") == 1).alias("audience"),
        )
    )
