"""Queries that load, read and maintain the data lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from groundswell.functions.times import time_bucket_index
from groundswell.jobs import loads
from groundswell.jobs.alerts import backfill_alerts, rebuild_alerts
from groundswell.jobs.archive import Archive
from groundswell.jobs.maintenance import compact_posts
from groundswell.jobs.revisions import IncrementalTrendStore
from groundswell.operators.posts import dedupe_posts, get_live_posts
from groundswell.operators.validation import conform_posts
from groundswell.queries import sql
from groundswell.queries.common import RULES, load_stored_lexicon, load_stored_posts
from groundswell.schemas import (
    ALERT_RECORD_SCHEMA,
    COUNT_RECORD_SCHEMA,
    DELIVERY_SCHEMA,
    LAKE_ALERT_SCHEMA,
    POST_SCHEMA,
    quarantine_schema,
)
from groundswell.session import run_concurrently, new_work_dir
from groundswell.settings import HOUR, Period
from groundswell.sources.inputs import read_input
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import Table

REPLAY_PERIOD = Period(
    datetime(2024, 3, 5, 18, tzinfo=UTC), datetime(2024, 3, 7, 6, tzinfo=UTC)
)
BACKFILL_PERIOD = Period(
    datetime(2024, 3, 5, tzinfo=UTC), datetime(2024, 3, 7, tzinfo=UTC)
)


def lake_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive posts, window counts and alerts by date, and return summary statistics per dataset and date."""
    archive = Archive(spark, new_work_dir(spark, "lake"))
    archive.store(
        posts=read_input(spark, data_dir, "posts"),
        counts=read_input(spark, data_dir, "count_records"),
        alerts=read_input(spark, data_dir, "alert_records"),
    )
    return archive.inventory()


LAKE_INVENTORY_SQL = f"""
SELECT dataset, {sql.utc_date("moment")} AS lake_date, count(*) AS row_count, min(moment) AS first_time,
       max(moment) AS last_time, sum(content)::BIGINT AS content_total
FROM (SELECT 'posts' AS dataset, created_at AS moment, length(text) AS content FROM ({sql.DEDUPED_POSTS})
      UNION ALL SELECT 'counts', window_start, count FROM ({sql.VALID_COUNTS})
      UNION ALL SELECT 'alerts', window_start, frequency FROM ({sql.VALID_ALERTS}))
GROUP BY ALL"""


def lake_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the posts and read back a 36-hour period for reprocessing."""
    post_table = _create_post_table(spark)
    post_table.append(load_stored_posts(spark, data_dir))
    return post_table.read_period(REPLAY_PERIOD).select(*POST_SCHEMA.names, "lake_date")


REPLAYED_POSTS_SQL = f"""
SELECT {sql.POST_FIELDS}, {sql.utc_date("created_at")} AS lake_date FROM ({sql.DEDUPED_POSTS})
WHERE created_at >= {sql.timestamp_literal("2024-03-05 18:00")} AND created_at < {sql.timestamp_literal("2024-03-07 06:00")}"""


def trend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live alerts, then backfill two days of them to include late-arriving posts."""
    deliveries = read_input(spark, data_dir, "posts")
    lexicon = load_stored_lexicon(spark, data_dir)
    post_table = _create_post_table(spark)
    alert_table = LakeTable(
        spark, new_work_dir(spark, "alerts"), LAKE_ALERT_SCHEMA, "window_start"
    )
    run_concurrently(
        spark,
        lambda: post_table.append(dedupe_posts(deliveries)),
        lambda: rebuild_alerts(
            get_live_posts(deliveries), alert_table, lexicon, RULES, origin="live"
        ),
    )
    backfill_alerts(post_table, alert_table, BACKFILL_PERIOD, lexicon, RULES)
    return alert_table.read().drop("lake_date")


_IS_BACKFILLED = (
    f"{sql.utc_date('window_start')} IN (DATE '2024-03-05', DATE '2024-03-06')"
)
BACKFILLED_ALERTS_SQL = f"""
SELECT *, 'live' AS origin FROM ({sql.LIVE_ALERTS}) WHERE NOT {_IS_BACKFILLED}
UNION ALL SELECT *, 'backfill' FROM ({sql.KEYWORD_ALERTS}) WHERE {_IS_BACKFILLED}"""


def posts_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts into the lake incrementally by ingestion date, and return row counts for each load."""
    deliveries = read_input(spark, data_dir, "posts")
    post_table = _create_post_table(spark)
    quarantine = Table(
        spark, new_work_dir(spark, "quarantine"), quarantine_schema(DELIVERY_SCHEMA)
    )
    loads.load_posts(deliveries, post_table, quarantine)
    return loads.build_post_load_report(deliveries, post_table, quarantine)


DAILY_LOADS_SQL = f"""
WITH judged AS (
    SELECT {sql.utc_date("ingested_at")} AS load_date, {sql.utc_date("created_at")} AS lake_date,
           {sql.IS_COMPLETE} AS complete,
           complete AND row_number() OVER (PARTITION BY uri, complete ORDER BY ingested_at, seq) = 1 AS is_first
    FROM posts)
SELECT *, (sum(inserted) OVER (ORDER BY load_date))::BIGINT AS lake_rows
FROM (SELECT load_date, count(*) AS rows_read, count(*) FILTER (NOT complete) AS rejected,
             count(*) FILTER (complete AND NOT is_first) AS duplicates, count(*) FILTER (is_first) AS inserted,
             count(*) FILTER (is_first AND lake_date < load_date) AS inserted_backdated,
             count(DISTINCT lake_date) FILTER (is_first) AS dates_touched
      FROM judged GROUP BY load_date)"""


def feed_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's creates, updates and deletes into the current posts table in daily batches."""
    current_posts_table = loads.CurrentPostsTable(
        spark, new_work_dir(spark, "current-posts")
    )
    current_posts_table.merge(read_input(spark, data_dir, "feed_frames"))
    return current_posts_table.read()


EXISTING_POSTS_SQL = f"""
SELECT {sql.POST_FIELDS}, op, frame_seq FROM ({sql.parsed_frames("'create', 'update', 'delete'")})
WHERE status = 'ok'
QUALIFY frame_seq = max(frame_seq) OVER (PARTITION BY uri) AND op <> 'delete'"""


def trend_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed changes in six-hour batches, and return the changelog of added, revised and retracted alerts."""
    trend_store = IncrementalTrendStore(
        spark,
        new_work_dir(spark, "revised-trends"),
        load_stored_lexicon(spark, data_dir),
        RULES,
    )
    trend_store.merge(read_input(spark, data_dir, "feed_frames"))
    return trend_store.log.read().drop("lake_date")


ALERT_CHANGES_SQL = f"""
WITH loads AS (
    SELECT load_start, lead(load_start) OVER (ORDER BY load_start) AS next_start
    FROM (SELECT DISTINCT {sql.floor_to("relayed_at", 360)} AS load_start FROM feed_frames)),
changes AS MATERIALIZED (SELECT * FROM ({sql.parsed_frames("'create', 'update', 'delete'")}) WHERE status = 'ok'),
existing AS (
    SELECT * FROM changes JOIN loads ON relayed_at < load_start + INTERVAL 6 HOUR
    QUALIFY frame_seq = max(frame_seq) OVER (PARTITION BY load_start, uri) AND op <> 'delete'),
states AS MATERIALIZED ({sql.alerts(sql.occurrences("FROM existing", "load_start"), by="load_start")}),
previous AS (
    SELECT next_start AS load_start, window_start, keyword, [frequency, unique_authors, growth_rate, rank] AS figures
    FROM states JOIN loads USING (load_start) WHERE next_start IS NOT NULL)
SELECT load_start, window_start, keyword,
       CASE WHEN figures IS NULL THEN 'added' WHEN rank IS NULL THEN 'retracted' ELSE 'revised' END AS change,
       frequency, unique_authors, growth_rate, confidence_score, rank
FROM states FULL JOIN previous USING (load_start, window_start, keyword)
WHERE figures IS DISTINCT FROM [frequency, unique_authors, growth_rate, rank]"""


def counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert window counts in daily batches, keeping the latest version of each."""
    count_table = LakeTable(
        spark, new_work_dir(spark, "counts"), COUNT_RECORD_SCHEMA, "window_start"
    )
    quarantine = Table(
        spark, new_work_dir(spark, "quarantine"), quarantine_schema(COUNT_RECORD_SCHEMA)
    )
    loads.upsert_counts(
        read_input(spark, data_dir, "count_records"), count_table, quarantine
    )
    return count_table.read().drop("lake_date")


LATEST_COUNTS_SQL = sql.LATEST_COUNTS


def alerts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert alerts into the history table in daily batches, keeping the latest version of each."""
    history_table = LakeTable(
        spark,
        new_work_dir(spark, "alert-history"),
        loads.ALERT_HISTORY_SCHEMA,
        "window_start",
    )
    quarantine = Table(
        spark, new_work_dir(spark, "quarantine"), quarantine_schema(ALERT_RECORD_SCHEMA)
    )
    loads.upsert_alerts(
        read_input(spark, data_dir, "alert_records"), history_table, quarantine
    )
    return history_table.read().drop("lake_date")


LATEST_ALERTS_SQL = sql.LATEST_ALERTS


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts as small hourly files, compact them, and compare each date partition before and after."""
    post_table = _create_post_table(spark)
    post_table.append(
        conform_posts(read_input(spark, data_dir, "posts"), "drop"),
        split_by=time_bucket_index("ingested_at", HOUR),
    )
    return compact_posts(post_table)


def _create_post_table(spark: SparkSession) -> LakeTable:
    return LakeTable(spark, new_work_dir(spark, "posts"), DELIVERY_SCHEMA, "created_at")
