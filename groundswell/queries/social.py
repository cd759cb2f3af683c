"""Queries on author activity, conversation threads and hashtag propagation."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators import activity, conversations, hashtags
from groundswell.operators.bursts import detect_bursts
from groundswell.queries import sql
from groundswell.queries.common import WEEK, load_stored_lexicon, load_stored_posts
from groundswell.session import new_work_dir
from groundswell.sources.table import Table, partition_by_column


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's post volume and peak posting rate, to identify accounts that flood the feed."""
    return activity.author_activity(load_stored_posts(spark, data_dir))


AUTHOR_ACTIVITY_SQL = f"""
SELECT author_did, count(*) AS posts, count(reply_to) AS replies,
       count(DISTINCT {sql.utc_date("created_at")}) AS active_days, min(created_at) AS first_at,
       max(created_at) AS last_at, max(pace) AS peak_10_minutes, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT *, count(*) OVER (PARTITION BY author_did ORDER BY epoch_us(created_at)
                               RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS pace
      FROM ({sql.DEDUPED_POSTS}))
GROUP BY author_did"""


def copied_text_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate text posted within the same hour, a common form of trend manipulation."""
    return activity.detect_duplicate_text_bursts(load_stored_posts(spark, data_dir))


COPIED_TEXTS_SQL = f"""
WITH messages AS (
    SELECT {sql.floor_to("created_at", 60)} AS hour_start, author_did, created_at,
           array_to_string([{sql.normalize_text("token")} FOR token IN tokens], ' ') AS message
    FROM (SELECT *, {sql.TOKENS} AS tokens FROM ({sql.DEDUPED_POSTS})) WHERE len(tokens) >= 3)
SELECT hour_start, message, count(*) AS posts, count(DISTINCT author_did) AS unique_authors,
       max(by_author) AS most_by_one_author, min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT *, count(*) OVER (PARTITION BY hour_start, message, author_did) AS by_author FROM messages)
GROUP BY hour_start, message HAVING count(*) >= 2"""


def post_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, distinct authors, replies and tagged posts by day and language, with subtotals."""
    return activity.volume_rollup(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )


VOLUME_ROLLUP_SQL = f"""
SELECT coalesce(day::VARCHAR, 'all') AS post_date, coalesce(code, 'all') AS language, count(*) AS posts,
       count(DISTINCT author_did) AS unique_authors, count(reply_to) AS replies,
       count(*) FILTER (len(hashtags) > 0) AS tagged_posts
FROM (SELECT *, {sql.utc_date("created_at")} AS day, language AS code
      FROM ({sql.with_language(sql.with_hashtags(sql.DEDUPED_POSTS), "'und'")}))
GROUP BY CUBE (day, code)"""


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted, directed edge list of replies and mentions between accounts."""
    return conversations.build_interaction_edges(load_stored_posts(spark, data_dir))


INTERACTION_EDGES_SQL = f"""
WITH kept AS ({sql.DEDUPED_POSTS})
SELECT source_did, target_did, count(*) FILTER (is_reply) AS replies, count(*) FILTER (NOT is_reply) AS mentions,
       count(*) AS weight, min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT reply.author_did AS source_did, parent.author_did AS target_did, reply.created_at, true AS is_reply
      FROM kept AS reply JOIN kept AS parent ON reply.reply_to = parent.uri
      UNION ALL SELECT author_did, term, created_at, false FROM ({sql.MENTION_OCCURRENCES}))
WHERE source_did <> target_did GROUP BY ALL"""


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by incoming replies and mentions, weighted by the source account's influence."""
    return conversations.author_influence(interaction_edges(spark, data_dir))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts in the reply and mention graph."""
    return conversations.detect_author_communities(interaction_edges(spark, data_dir))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the thread root and reply depth of each post."""
    return conversations.resolve_thread_roots(load_stored_posts(spark, data_dir))


THREAD_ROOTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT uri, reply_to FROM ({sql.DEDUPED_POSTS})),
walked(uri, status, root_uri, depth) AS (
    SELECT uri, if(reply_to IS NULL, 'complete', 'orphan'), uri, 0::BIGINT
    FROM links WHERE reply_to IS NULL OR reply_to NOT IN (SELECT uri FROM links)
    UNION ALL SELECT links.uri, status, root_uri, depth + 1 FROM walked JOIN links ON links.reply_to = walked.uri)
SELECT uri, coalesce(status, 'cycle') AS status, root_uri, depth FROM links LEFT JOIN walked USING (uri)"""


def thread_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each thread's size, depth, breadth and peak hour, to identify viral threads."""
    return conversations.summarize_threads(load_stored_posts(spark, data_dir))


THREAD_SUMMARIES_SQL = f"""
WITH members AS (
    SELECT *, {sql.floor_to("created_at", 60)} AS hour_start
    FROM ({THREAD_ROOTS_SQL}) JOIN ({sql.DEDUPED_POSTS}) USING (uri) WHERE status <> 'cycle')
SELECT root_uri, max(author_did) FILTER (depth = 0) AS root_author_did, count(*) AS posts,
       count(DISTINCT author_did) AS unique_authors, max(depth) AS max_depth, max(at_depth) AS max_breadth,
       min(created_at) AS first_at, max(created_at) AS last_at,
       first(hour_start ORDER BY in_hour DESC, hour_start) AS peak_hour, max(in_hour) AS peak_posts
FROM (SELECT *, count(*) OVER (PARTITION BY root_uri, depth) AS at_depth,
             count(*) OVER (PARTITION BY root_uri, hour_start) AS in_hour FROM members)
GROUP BY root_uri HAVING count(*) >= 2"""


def hashtag_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each author's adoption of a hashtag through replies back to its seed author."""
    return hashtags.trace_hashtag_cascades(load_stored_posts(spark, data_dir))


HASHTAG_CASCADES_SQL = f"""
WITH RECURSIVE uses AS MATERIALIZED ({sql.hashtag_occurrences()}),
adoptions AS MATERIALIZED (
    SELECT own.term AS hashtag, own.author_did, own.created_at AS adopted_at, parent.author_did AS source_did
    FROM (SELECT * FROM uses
          QUALIFY row_number() OVER (PARTITION BY term, author_did ORDER BY created_at, uri) = 1) AS own
    LEFT JOIN uses AS parent
      ON parent.term = own.term AND parent.uri = own.reply_to AND parent.created_at < own.created_at),
traced AS (
    SELECT *, author_did AS seed_did, 0::BIGINT AS generation FROM adoptions WHERE source_did IS NULL
    UNION ALL
    SELECT adoptions.*, seed_did, generation + 1
    FROM traced JOIN adoptions ON adoptions.hashtag = traced.hashtag AND adoptions.source_did = traced.author_did)
SELECT * FROM traced"""


def hashtag_burst_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect variable-length burst periods for each hashtag during the week."""
    return detect_bursts(load_stored_posts(spark, data_dir), WEEK)


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's daily, three-day and cumulative distinct authors using only stored daily sketches."""
    sketch_table = Table(
        spark,
        new_work_dir(spark, "hashtag-sketches"),
        hashtags.DAILY_SKETCH_SCHEMA,
        partition_by_column("post_date"),
    )
    sketch_table.replace(
        hashtags.build_daily_author_sketches(load_stored_posts(spark, data_dir))
    )
    return hashtags.estimate_hashtag_reach(sketch_table.read())
