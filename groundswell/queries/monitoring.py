"""System health queries over scraped metric samples and processing times."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.jobs.retention import MetricStore
from groundswell.operators import monitoring, workload
from groundswell.operators.dashboard import (
    PANEL_POINT_SCHEMA,
    DashboardView,
    overview_panels,
)
from groundswell.queries import sql
from groundswell.queries.common import WEEK
from groundswell.session import new_work_dir
from groundswell.settings import HOUR, MINUTE
from groundswell.sources.inputs import read_input
from groundswell.sources.table import Table

GAUGE_EVAL_TIME = WEEK.end - 2 * MINUTE
RETENTION_RUN_OFFSET = 23 * HOUR + 30 * MINUTE

_VALID_SAMPLES = f"SELECT DISTINCT * FROM metric_samples WHERE NOT {sql.IS_NAN}"
_WEEK_END = sql.timestamp_literal("2024-03-11 00:00")


def system_overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four dashboard panels at each refresh in the week's last hour, and write them to one table."""
    dashboard_table = Table(spark, new_work_dir(spark, "dashboard"), PANEL_POINT_SCHEMA)
    dashboard_table.replace(
        overview_panels(_read_samples(spark, data_dir), DashboardView(WEEK.end))
    )
    return dashboard_table.read()


DASHBOARD_PANELS_SQL = sql.dashboard_panels(
    f"SELECT {_WEEK_END} - to_seconds(30 * back) AS eval_at FROM range(121) AS steps(back)"
)


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest health status of each core service instance, including stale instances."""
    return monitoring.service_health(_read_samples(spark, data_dir), WEEK.end)


SERVICE_HEALTH_SQL = f"""
SELECT job, instance, labels, ts, value, if(value >= 1, 'green', 'red') AS color,
       ts <= {_WEEK_END} - INTERVAL 5 MINUTE AS is_stale
FROM ({_VALID_SAMPLES}) WHERE metric = 'up' AND {sql.IS_CORE_JOB} AND ts <= {_WEEK_END}
QUALIFY ts = max(ts) OVER (PARTITION BY {sql.SERIES_KEY})"""


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates of the message, post and trend counters over five-minute windows, handling resets."""
    return monitoring.counter_rates(_read_samples(spark, data_dir))


COUNTER_RATES_SQL = f"""
SELECT {sql.SERIES_KEY}, window_start, count(*) AS samples, count(*) FILTER (value < before) AS resets,
       coalesce(sum({sql.COUNTER_INCREASE}), 0) AS increase, increase / nullif({sql.seconds_between("min(ts)", "max(ts)")}, 0) AS rate
FROM (SELECT *, lag(value) OVER (PARTITION BY {sql.SERIES_KEY}, window_start ORDER BY ts) AS before
      FROM ({sql.explode_windows(_VALID_SAMPLES, 5, 1, "ts")}) WHERE ends_with(metric, '_total'))
GROUP BY {sql.SERIES_KEY}, window_start"""


def gauge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cache memory usage per five-minute step, with the peak as a fraction of the memory limit."""
    return monitoring.cache_memory_history(_read_samples(spark, data_dir))


MEMORY_HISTORY_SQL = f"""
SELECT job, instance, labels, {sql.floor_to("ts", 5)} AS step_start, arg_max(value, ts) AS last_bytes,
       max(value) AS peak_bytes, max(value) / 536870912 AS limit_share
FROM ({_VALID_SAMPLES}) WHERE metric = 'redis_memory_used_bytes' GROUP BY ALL"""


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and age of each gauge, such as running jobs, as of `GAUGE_EVAL_TIME`."""
    return monitoring.latest_gauges(_read_samples(spark, data_dir), GAUGE_EVAL_TIME)


LATEST_GAUGES_SQL = f"""
SELECT DISTINCT {sql.SERIES_KEY}, ts, if({sql.IS_NAN}, NULL, value) AS value,
       {sql.seconds_between("ts", sql.timestamp_literal("2024-03-10 23:58"))} AS age_seconds
FROM metric_samples
WHERE NOT ends_with(metric, '_total') AND NOT ends_with(metric, '_bucket') AND age_seconds >= 0
QUALIFY ts = max(ts) OVER (PARTITION BY {sql.SERIES_KEY})"""


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles per service from histogram buckets, across instances and counter resets."""
    return monitoring.histogram_quantiles(_read_samples(spark, data_dir))


BUCKET_QUANTILES_SQL = f"""
WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY {sql.SERIES_KEY} ORDER BY ts) AS before,
           try_cast(regexp_extract(labels, '^le="(\\+Inf|[-+.0-9eE]+)"$', 1) AS DOUBLE) AS bound
    FROM ({_VALID_SAMPLES}) WHERE ends_with(metric, '_bucket')),
sums AS (
    SELECT metric, job, {sql.floor_to("ts", 60)} AS hour_start, bound, sum({sql.COUNTER_INCREASE}) AS added
    FROM steps WHERE before IS NOT NULL AND bound IS NOT NULL GROUP BY ALL),
raised AS (SELECT *, max(added) OVER (PARTITION BY metric, job, hour_start ORDER BY bound) AS reached FROM sums),
buckets AS (
    SELECT *, lag(bound) OVER rising AS low, lag(reached, 1, 0) OVER rising AS below,
           max(reached) FILTER (isinf(bound)) OVER (PARTITION BY metric, job, hour_start) AS observations
    FROM raised WINDOW rising AS (PARTITION BY metric, job, hour_start ORDER BY bound)),
estimates AS (
    SELECT *, observations * wanted / 100 AS target,
           if(isinf(bound), low, coalesce(low, 0) + (bound - coalesce(low, 0)) * ((target - below) / (reached - below)))
               AS estimate
    FROM buckets, (SELECT unnest([50, 95, 99]) AS wanted) WHERE observations > 0 AND reached >= target)
SELECT metric, job, hour_start, observations, first(estimate ORDER BY bound) FILTER (wanted = 50) AS p50,
       first(estimate ORDER BY bound) FILTER (wanted = 95) AS p95,
       first(estimate ORDER BY bound) FILTER (wanted = 99) AS p99
FROM estimates GROUP BY ALL"""


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability and scrape gaps for each instance."""
    return monitoring.service_availability(
        _read_samples(spark, data_dir), read_input(spark, data_dir, "scrape_configs")
    )


SERVICE_AVAILABILITY_SQL = f"""
SELECT job, instance, labels, {sql.utc_date("ts")} AS scrape_date, count(*) AS scrapes,
       count(*) FILTER (value >= 1) / count(*) AS availability, max(wait) AS longest_wait_seconds,
       if(count(interval_seconds) > 0, count(*) FILTER (wait > 1.5 * interval_seconds), NULL) AS overdue_scrapes
FROM (SELECT *, {sql.seconds_between(f"lag(ts) OVER (PARTITION BY {sql.SERIES_KEY} ORDER BY ts)", "ts")} AS wait
      FROM ({_VALID_SAMPLES}) WHERE metric = 'up')
LEFT JOIN scrape_configs USING (job) GROUP BY ALL"""


def metrics_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample metrics hourly, retain 200 hours of raw samples, and return the summaries with retained sample counts."""
    store = MetricStore(spark, new_work_dir(spark, "metrics"))
    store.add(_read_samples(spark, data_dir), WEEK.end)
    return store.summaries()


HOURLY_SUMMARIES_SQL = f"""
SELECT {sql.SERIES_KEY}, {sql.floor_to("ts", 60)} AS hour_start, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS closing_value,
       count(*) FILTER (ts >= {sql.timestamp_literal("2024-03-02 16:00")}) AS raw_kept
FROM ({_VALID_SAMPLES}) GROUP BY ALL"""


def metrics_retention_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly retention job incrementally on each day's samples, and return statistics for each run."""
    store = MetricStore(spark, new_work_dir(spark, "metrics"))
    store.run_daily(_read_samples(spark, data_dir), RETENTION_RUN_OFFSET)
    return store.runs.read()


RETENTION_RUNS_SQL = f"""
WITH dealt AS (
    SELECT DISTINCT *, {sql.floor_to("ts + INTERVAL 30 MINUTE", 1440)} + INTERVAL 1410 MINUTE AS due
    FROM metric_samples),
hours AS (
    SELECT run_at, count(*) AS samples, count(*) FILTER (due = run_at) AS added,
           count(*) FILTER (ts >= run_at - INTERVAL 200 HOUR) AS kept,
           min(ts) FILTER (ts >= run_at - INTERVAL 200 HOUR) AS oldest
    FROM dealt JOIN (SELECT DISTINCT due AS run_at FROM dealt) ON due <= run_at
    WHERE NOT {sql.IS_NAN} GROUP BY run_at, {sql.SERIES_KEY}, {sql.floor_to("ts", 60)}),
runs AS (
    SELECT run_at, coalesce(sum(added), 0)::BIGINT AS loaded,
           count(*) FILTER (added BETWEEN 1 AND samples - 1) AS summaries_extended,
           coalesce(sum(kept), 0)::BIGINT AS raw_rows, min(oldest) AS oldest_raw, count(samples) AS summary_rows,
           coalesce(sum(samples), 0)::BIGINT AS summarized_samples
    FROM (SELECT DISTINCT due AS run_at FROM dealt) LEFT JOIN hours USING (run_at) GROUP BY run_at)
SELECT run_at, loaded, lag(raw_rows, 1, 0) OVER (ORDER BY run_at) + loaded - raw_rows AS expired,
       * EXCLUDE (run_at, loaded)
FROM runs"""


def throughput_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts processed and trends detected per minute, with running totals."""
    deliveries, alert_records = (
        read_input(spark, data_dir, name) for name in ("posts", "alert_records")
    )
    return workload.throughput_totals(deliveries, alert_records)


THROUGHPUT_TOTALS_SQL = f"""
SELECT *, (sum(amount) OVER (PARTITION BY counter ORDER BY minute_start))::BIGINT AS running_total
FROM (SELECT 'posts_processed' AS counter, {sql.floor_to("ingested_at", 1)} AS minute_start,
             count(DISTINCT seq) AS amount FROM ({sql.COMPLETE_POSTS}) GROUP BY ALL
      UNION ALL
      SELECT 'trends_detected', {sql.floor_to("emitted_at", 1)}, count(*) FROM ({sql.VALID_ALERTS}) GROUP BY ALL)"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of processing time, with count and sum, for each service instance."""
    return workload.duration_histogram(read_input(spark, data_dir, "processing_times"))


DURATION_HISTOGRAM_SQL = """
SELECT service, instance, le, count(*) FILTER (duration_seconds <= le::DOUBLE) AS bucket_count,
       count(*) AS observations, sum(duration_seconds) AS sum_seconds
FROM (SELECT DISTINCT * FROM processing_times WHERE isfinite(duration_seconds)),
     (SELECT unnest(split('0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf', ' ')) AS le)
GROUP BY ALL"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of each service's processing time from the raw observations."""
    return workload.duration_quantiles(read_input(spark, data_dir, "processing_times"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")
