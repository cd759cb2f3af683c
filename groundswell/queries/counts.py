"""Keyword frequency queries: per window, per hour and relative to historical baselines."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators import baselines, counts
from groundswell.operators.counts import KEYWORD
from groundswell.operators.rises import RiseRules, detect_slow_rises
from groundswell.operators.significance import (
    SignificanceRules,
    find_significant_keywords,
)
from groundswell.operators.terms import keyword_occurrences
from groundswell.operators.trends import pane_counts, term_growth
from groundswell.plans.reuse import cached
from groundswell.queries import sql
from groundswell.queries.common import (
    RULES,
    WEEK,
    load_keyword_posts,
    load_stored_lexicon,
    load_stored_posts,
)
from groundswell.settings import DAY, HOUR, Windows


def keyword_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's occurrences and exact distinct authors per sliding window."""
    occurrences = keyword_occurrences(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )
    return counts.keyword_counts(occurrences, RULES.windows)


WINDOW_COUNTS_SQL = sql.window_counts(sql.DEDUPED_POSTS)


def approx_keyword_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords in one-day sliding windows, with distinct authors estimated from sketches."""
    return counts.approx_keyword_counts(
        load_keyword_posts(spark, data_dir), Windows(DAY, 6 * HOUR)
    )


def keyword_sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three sample posts per keyword and window, regardless of how many posts use the keyword."""
    return counts.sample_posts(
        load_keyword_posts(spark, data_dir), RULES.windows, RULES.samples
    )


SAMPLE_POSTS_SQL = f"""
SELECT window_start, term AS normalized_keyword, count(DISTINCT uri) AS posts,
       list_sort(list(DISTINCT uri))[1:3] AS sample_posts
FROM ({sql.explode_windows(sql.OCCURRENCES)}) GROUP BY ALL"""


def keyword_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's growth rate and confidence score per window, without applying thresholds."""
    growth = term_growth(
        pane_counts(load_keyword_posts(spark, data_dir), RULES.windows.slide),
        RULES.windows,
    )
    return growth.withColumnRenamed("keyword", KEYWORD).select(
        "window_start",
        KEYWORD,
        "frequency",
        "previous_frequency",
        "growth_rate",
        "confidence_score",
    )


KEYWORD_GROWTH_SQL = f"""
WITH counted AS (SELECT window_start, term, count(*) AS c FROM ({sql.explode_windows(sql.OCCURRENCES)}) GROUP BY ALL)
SELECT window_start, term AS normalized_keyword, c AS frequency, p AS previous_frequency, {sql.TREND_SCORE_COLUMNS}
FROM (SELECT later.*, coalesce(earlier.c, 0) AS p
      FROM counted AS later LEFT JOIN counted AS earlier
        ON earlier.term = later.term AND earlier.window_start = later.window_start - INTERVAL 10 MINUTE)"""


def top_keywords_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords of each hour, regardless of growth."""
    return counts.hourly_top_keywords(load_keyword_posts(spark, data_dir))


HOURLY_TOP_KEYWORDS_SQL = f"""
SELECT *, frequency / sum(frequency) OVER (PARTITION BY hour_start) AS share,
       row_number() OVER (
           PARTITION BY hour_start ORDER BY frequency DESC, unique_authors DESC, normalized_keyword) AS rank
FROM (SELECT {sql.floor_to("created_at", 60)} AS hour_start, term AS normalized_keyword, count(*) AS frequency,
             count(DISTINCT author_did) AS unique_authors
      FROM ({sql.OCCURRENCES}) GROUP BY ALL)
QUALIFY rank <= 20"""


def keyword_seasonal_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keywords far above their time-of-day baseline, so that daily seasonality is not reported as a trend."""
    return baselines.detect_seasonal_spikes(
        load_keyword_posts(spark, data_dir), WEEK.start
    )


SEASONAL_SPIKES_SQL = f"""
WITH hourly AS (
    SELECT {sql.floor_to("created_at", 60)} AS hour_start, term AS normalized_keyword, count(*) AS frequency
    FROM ({sql.OCCURRENCES}) GROUP BY ALL)
SELECT *, (frequency - baseline) / sqrt(baseline + 1) AS score
FROM (SELECT *, coalesce(sum(frequency) OVER (
          PARTITION BY normalized_keyword, hour(hour_start AT TIME ZONE 'UTC') ORDER BY hour_start
          RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING), 0) / 3 AS baseline
      FROM hourly)
WHERE hour_start >= {sql.timestamp_literal("2024-03-07 00:00")} AND frequency >= 5 AND score >= 4"""


def keyword_decayed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each keyword's popularity at the end of the week, with exponential time decay."""
    return baselines.compute_decayed_scores(
        load_keyword_posts(spark, data_dir), WEEK.end
    )


DECAYED_SCORES_SQL = f"""
SELECT term AS normalized_keyword, count(*) AS occurrences, sum(pow(0.5, hours / 6)) AS fast_score,
       sum(pow(0.5, hours / 48)) AS slow_score, (fast_score / 6) / (slow_score / 48) AS momentum
FROM (SELECT term, {sql.seconds_between("created_at", sql.timestamp_literal("2024-03-11 00:00"))} / 3600 AS hours
      FROM ({sql.OCCURRENCES}))
WHERE hours BETWEEN 0 AND 168 GROUP BY term"""


def keyword_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords with a statistically significant rise over the preceding hour, at a 5% false discovery rate."""
    with cached(
        load_keyword_posts(spark, data_dir).select("created_at", "terms")
    ) as posts:
        return find_significant_keywords(
            posts, SignificanceRules(observed_from=WEEK.start)
        )


_WINDOW_COMPARISON_SQL = f"""
    SELECT {sql.floor_to("created_at", 5)} + to_minutes(5 * ahead) AS window_start, ahead <= 0 AS is_inside, *
    FROM range(-1, 13) AS later(ahead)"""
SIGNIFICANT_KEYWORDS_SQL = f"""
WITH volumes AS (
    SELECT window_start, 100 * (count(*) FILTER (is_inside) + 1) / (count(*) + 2) AS a, 100 - a AS b
    FROM ({_WINDOW_COMPARISON_SQL}, ({sql.DEDUPED_POSTS})) WHERE window_start >= {sql.timestamp_literal("2024-03-04 01:00")} GROUP BY 1),
tests AS MATERIALIZED (
    SELECT window_start, term, a, b, count(DISTINCT uri) FILTER (is_inside) AS c, count(DISTINCT uri) AS n
    FROM ({_WINDOW_COMPARISON_SQL}, ({sql.OCCURRENCES})) JOIN volumes USING (window_start) GROUP BY ALL HAVING n >= 5),
tails AS (
    SELECT a, c, n, greatest(1e-300, sum(exp(
               lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + lgamma(k + a) + lgamma(n - k + b) - lgamma(n + 100)
               + lgamma(100) - lgamma(a) - lgamma(b)))) AS p_value
    FROM (SELECT *, unnest(range(c, n + 1)) AS k FROM (SELECT DISTINCT a, b, c, n FROM tests)) GROUP BY ALL),
scaled AS (
    SELECT *, p_value / cume_dist() OVER (PARTITION BY window_start ORDER BY p_value) AS bound
    FROM tests JOIN tails USING (a, c, n))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, term AS keyword, c AS posts,
       n - c AS baseline_posts, p_value, min(bound) OVER (PARTITION BY window_start ORDER BY p_value DESC) AS q_value,
       1 - q_value AS confidence_score
FROM scaled QUALIFY q_value <= 0.05"""


def keyword_slow_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keywords with a sustained rise above their historical baseline, scored from the second day on."""
    return detect_slow_rises(
        load_keyword_posts(spark, data_dir), RiseRules(scored_from=WEEK.start + DAY)
    )


SLOW_RISES_SQL = f"""
WITH steps AS (
    SELECT *, d / (sum(d) OVER (ORDER BY step) - d + 1) AS pace
    FROM (SELECT {sql.floor_to("created_at", 10)} AS step, count(*) AS d FROM ({sql.DEDUPED_POSTS}) GROUP BY ALL)),
uses AS (
    SELECT term, {sql.floor_to("created_at", 10)} AS step, count(DISTINCT uri) AS n
    FROM ({sql.OCCURRENCES}) GROUP BY ALL),
grid AS (
    SELECT term, step, coalesce(n, 0) AS r, pace * (sum(r) OVER (PARTITION BY term ORDER BY step) - r + 1) AS e
    FROM (FROM steps, (SELECT term FROM uses GROUP BY term HAVING sum(n) * ln(1.5) >= 7))
    LEFT JOIN uses USING (term, step)),
walks AS (
    SELECT *, sum(least(2, r * ln(1.5) - e / 2)) OVER (PARTITION BY term ORDER BY step) AS walk
    FROM grid WHERE step >= {sql.timestamp_literal("2024-03-05 00:00")}),
runs AS (
    SELECT *, step + INTERVAL 10 MINUTE AS step_end,
           count(*) FILTER (score = 0) OVER (PARTITION BY term ORDER BY step) AS run
    FROM (SELECT *, walk - least(0, min(walk) OVER (PARTITION BY term ORDER BY step)) AS score FROM walks)),
climbs AS (
    FROM runs WHERE score > 0
    QUALIFY step <= first_value(step) OVER (PARTITION BY term, run ORDER BY score DESC, step))
SELECT term AS keyword, min(step) AS rise_start, min(step_end) FILTER (score >= 7) AS detected_at,
       max(step_end) AS peak_at, max(score) AS peak_score, sum(r)::BIGINT AS posts, sum(e) AS expected_posts
FROM climbs GROUP BY term, run HAVING peak_score >= 7"""
