"""Group the per-keyword alerts of a trending slogan into a single trend."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from groundswell.functions.text import Lexicon
from groundswell.functions.times import floor_time, shift
from groundswell.operators.phrases import MinedPhrases, text_id, with_link_ids
from groundswell.operators.terms import explode_terms
from groundswell.operators.trends import join_alerts_to_posts
from groundswell.plans.joins import join_summary, bloom_prefilter
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import materialize, materialize_in_small_tasks
from groundswell.plans.windows import explode_time_steps

_ALERT_KEY = ["window_start", "keyword"]

_POSTS_PER_SHARD = 20_000
_EPSILON = 1e-6


def find_slogan_links(
    alerts: DataFrame,
    posts: DataFrame,
    lexicon: Lexicon,
    pane_size: timedelta,
    min_share: float = 0.5,
) -> DataFrame:
    """Return every ``link`` that occurs in at least ``min_share`` of some alert's posts, plus a few false positives.

    Passing these to ``mine_phrases`` as ``along`` does not change the result of ``with_slogans`` for the same share:
    every link of a slogan meets that share, as does any link that would show it to be a fragment of a longer phrase.

    Large alerts are counted in shards. A link that meets the share overall must meet it in at least one shard.
    """
    join_keys = ["keyword", "pane_start"]
    shard_keys = [*_ALERT_KEY, "shard"]
    alerts = alerts.select(
        *_ALERT_KEY,
        "window_end",
        ceil(col("frequency") / _POSTS_PER_SHARD).alias("shards"),
    )
    panes = explode_time_steps(
        alerts,
        "pane_start",
        col("window_start"),
        shift("window_end", -pane_size),
        pane_size,
    )
    occurrences = explode_terms(posts, once_per_post=True).withColumn(
        "pane_start", floor_time("created_at", pane_size)
    )
    # When the alerts are too large to broadcast, the Bloom filter avoids shuffling each text once per term.
    occurrences = with_link_ids(
        bloom_prefilter(
            occurrences.select(*join_keys, "uri", "text"), panes, *join_keys
        ),
        lexicon,
    )
    # Append a null link to every post, so that its count is the total number of posts in the shard.
    return materialize_in_small_tasks(
        occurrences.join(panes, join_keys)
        .withColumn("shard", pmod(xxhash64("uri"), "shards"))
        .repartition(*shard_keys)
        .select(
            *shard_keys,
            explode(
                array_append(array_distinct("links"), lit(None).cast("long"))
            ).alias("link"),
        )
        .groupBy(*shard_keys, "link")
        .count()
        .withColumn("total", F.max("count").over(Window.partitionBy(*shard_keys)))
        .filter(
            col("link").isNotNull()
            & (col("count") + _EPSILON >= min_share * col("total"))
        )
        .select("link")
        .distinct()
    )


def with_slogans(
    alerts: DataFrame,
    posts: DataFrame,
    mined: MinedPhrases,
    pane_size: timedelta,
    min_share: float = 0.5,
) -> DataFrame:
    """Add ``slogan``: the longest mined phrase that contains the alert's keyword and occurs in ``min_share`` of its posts.

    Ties are broken by highest post count, then lexicographically. ``slogan`` is null if no phrase qualifies.
    ``posts`` must have ``text`` and ``terms`` columns. Duplicate texts are aggregated before the join to phrases.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    texts = posts.select("created_at", "terms", text_id("text").alias("text_id"))
    alert_posts = join_alerts_to_posts(
        alerts.select(*_ALERT_KEY, "window_end"), texts, pane_size
    )
    text_counts = materialize(alert_posts.groupBy(*_ALERT_KEY, "text_id").count())
    totals = text_counts.groupBy(*_ALERT_KEY).agg(F.sum("count").alias("total"))
    phrase_counts = (
        text_counts.join(mined.uses, "text_id")
        .groupBy(*_ALERT_KEY, "phrase_id")
        .agg(F.sum("count").alias("holders"))
    )
    candidates = (
        join_summary(phrase_counts, totals, _ALERT_KEY)
        .filter(col("holders") >= min_share * col("total"))
        .join(mined.phrases.select("phrase_id", "phrase", "words"), "phrase_id")
        .filter(_pad_with_spaces("phrase").contains(_pad_with_spaces("keyword")))
    )
    best_phrases = first_per_key(
        candidates, _ALERT_KEY, [desc("words"), desc("holders"), "phrase"]
    )
    return alerts.join(
        best_phrases.select(*_ALERT_KEY, col("phrase").alias("slogan")),
        _ALERT_KEY,
        "left",
    )


def group_alerts_by_slogan(alerts: DataFrame) -> DataFrame:
    """Merge the alerts in each window that share a ``slogan`` into one row. Alerts without one keep their own row.

    ``headline`` is the slogan or keyword, and ``keywords`` lists the merged alerts' keywords in rank order. Each row
    takes the scores of its top-ranked alert, which also determines the row's new ``rank`` within the window.
    """
    ranked_alerts = sort_array(
        collect_list(struct("rank", "keyword", "frequency", "confidence_score"))
    )
    top_alert = col("ranked")[0]
    new_rank = row_number().over(
        Window.partitionBy("window_start").orderBy(top_alert["rank"])
    )
    return (
        alerts.groupBy(
            "window_start",
            "window_end",
            coalesce("slogan", "keyword").alias("headline"),
        )
        .agg(ranked_alerts.alias("ranked"))
        .select(
            "window_start",
            "window_end",
            "headline",
            col("ranked.keyword").alias("keywords"),
            *(
                top_alert[name].alias(name)
                for name in ("frequency", "confidence_score")
            ),
            new_rank.cast("long").alias("rank"),
        )
    )


def _pad_with_spaces(col_name: str) -> Column:
    return concat(lit(" "), col_name, lit(" "))
