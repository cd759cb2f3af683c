"""Queries over stored counts and alerts, using the latest valid version of each record."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators import history
from groundswell.operators.validation import validate_alerts, validate_counts
from groundswell.queries import sql
from groundswell.queries.common import RULES
from groundswell.schemas import ALERT_SCHEMA
from groundswell.session import new_work_dir
from groundswell.settings import TrendRules
from groundswell.sources.inputs import read_input
from groundswell.sources.table import Table

SNAPSHOT_AT = datetime(2024, 2, 9, 18, 2, tzinfo=UTC)


def current_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts of the latest closed window as of ``SNAPSHOT_AT`` to a snapshot table and return them."""
    snapshot = Table(spark, new_work_dir(spark, "current-trends"), ALERT_SCHEMA)
    snapshot.replace(
        history.get_current_trends(
            _read_latest_alerts(spark, data_dir), SNAPSHOT_AT, RULES.windows.slide
        )
    )
    return snapshot.read()


CURRENT_TRENDS_SQL = f"""
SELECT {sql.ALERT_FIELDS} FROM ({sql.LATEST_ALERTS}) WHERE window_end = {sql.timestamp_literal("2024-02-09 18:00")}"""


def counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sliding-window counts to hours and days, without double-counting overlapping windows."""
    return history.roll_up_counts(
        _read_latest_counts(spark, data_dir), RULES.windows.size
    )


COUNTS_ROLLUP_SQL = f"""
SELECT grain, time_bucket(to_hours(hours), window_start) AS period_start, normalized_keyword, count(*) AS windows,
       sum(count)::BIGINT AS occurrences, max(count) AS peak_count, max(unique_authors) AS authors_at_least,
       sum(unique_authors)::BIGINT AS authors_at_most
FROM ({sql.LATEST_COUNTS}), (VALUES ('hour', 1), ('day', 24)) AS grains(grain, hours)
WHERE window_end = window_start + INTERVAL 10 MINUTE AND epoch_us(window_start) % 600000000 = 0
GROUP BY ALL"""


def trends_from_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ranked trends from archived window counts, for periods whose posts are no longer retained."""
    return history.rescore_counts(_read_latest_counts(spark, data_dir), TrendRules())


RESCORED_TRENDS_SQL = f"""
WITH counted AS ({sql.LATEST_COUNTS}),
compared AS (
    SELECT later.* EXCLUDE (keyword), later.count AS c, coalesce(earlier.count, 0) AS p
    FROM counted AS later LEFT JOIN counted AS earlier
      ON earlier.normalized_keyword = later.normalized_keyword AND earlier.window_end = later.window_start
     AND epoch_us(earlier.window_start) = 2 * epoch_us(later.window_start) - epoch_us(later.window_end))
SELECT normalized_keyword AS keyword, c AS frequency, growth_rate, confidence_score, window_start, window_end,
       unique_authors, row_number() OVER (PARTITION BY window_start, window_end
                                          ORDER BY confidence_score DESC, c DESC, normalized_keyword) AS rank
FROM (SELECT *, {sql.TREND_SCORE_COLUMNS} FROM compared) WHERE {sql.IS_TREND} QUALIFY rank <= 10"""


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the alert history into episodes: when each keyword started trending, peaked and stopped."""
    return history.build_trend_episodes(_read_latest_alerts(spark, data_dir))


TREND_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, window_start > max(window_end) OVER (PARTITION BY keyword ORDER BY window_start, window_end
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM ({sql.LATEST_ALERTS}))
SELECT keyword, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alerts,
       min(rank) AS best_rank, max(frequency) AS peak_frequency,
       first(window_start ORDER BY frequency DESC, window_start) AS peak_start, episode_number
FROM (SELECT *, 1 + count(*) FILTER (after_gap) OVER (PARTITION BY keyword ORDER BY window_start, window_end)
                AS episode_number FROM marked)
GROUP BY keyword, episode_number"""


def trend_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each keyword's rank change between consecutive windows as new, up, down, same or dropped."""
    return history.rank_changes(
        _read_latest_alerts(spark, data_dir), RULES.windows.slide
    )


RANK_CHANGES_SQL = f"""
WITH chart AS (SELECT window_start, window_end, keyword, rank FROM ({sql.LATEST_ALERTS}))
SELECT *, CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'dropped'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM chart FULL JOIN (
    SELECT window_start + INTERVAL 5 MINUTE AS window_start, window_end + INTERVAL 5 MINUTE AS window_end, keyword,
           rank AS previous_rank FROM chart) USING (window_start, window_end, keyword)"""


def _read_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_counts(
        validate_counts(read_input(spark, data_dir, "count_records"), "drop")
    )


def _read_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_latest_alerts(
        validate_alerts(
            read_input(spark, data_dir, "alert_records"), "drop", keyed=True
        )
    )
