"""Approximate queries stay within their error bounds, even when their sketches are at capacity."""

import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from groundswell import Windows
from groundswell.operators.counts import approx_keyword_counts
from groundswell.operators.hashtags import (
    build_daily_author_sketches,
    estimate_hashtag_reach,
)
from groundswell.operators.workload import duration_quantiles
from groundswell.queries import counts, monitoring, social, sql, streams
from groundswell.settings import DAY
from groundswell.sources.table import LoadId
from groundswell.streaming.heavy_keywords import HeavyHitterSummary
from tests.builders import START, make_post, with_terms
from tests.compare import (
    assert_matches_sql,
    collect_dicts,
    query_rows,
    collect_sorted_tuples,
)


def assert_estimates_close(pairs):
    """Assert that at least 95% of (estimate, exact) pairs are within 5% and all are within 20%."""
    assert all(
        abs(estimate - exact) <= max(5, 0.2 * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(1, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def make_high_cardinality_days(spark):
    """Build four days of posts with 40,000 authors per day and a 50% overlap between consecutive days."""
    day = expr("id div 40000")
    return spark.range(160_000).select(
        (col("id") - day * 20_000).cast("string").alias("author_did"),
        timestamp_seconds(int(START.timestamp()) + day * 86_400).alias("created_at"),
        lit("").alias("text"),
        lit(["rain"]).alias("hashtags"),
        lit(["rain"]).alias("terms"),
    )


def test_keyword_author_counts_are_exact_within_sketch_capacity(spark, awkward_dir):
    exact_sql = f"""SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, term AS normalized_keyword,
                       count(*) AS frequency, count(DISTINCT author_did) AS approx_authors
                FROM ({sql.explode_windows(sql.OCCURRENCES, 1440, 360)}) GROUP BY window_start, term"""
    assert_matches_sql(
        counts.approx_keyword_authors(spark, awkward_dir), awkward_dir, exact_sql
    )


def test_high_cardinality_estimates_are_accurate_and_deterministic(spark):
    first, second = (
        collect_sorted_tuples(
            approx_keyword_counts(
                make_high_cardinality_days(spark).repartition(n), Windows(2 * DAY, DAY)
            )
        )
        for n in (1, 7)
    )
    assert first == second
    assert_estimates_close(
        list(
            zip(
                [row[-1] for row in first],
                [40_000, 60_000, 60_000, 60_000, 40_000],
                strict=True,
            )
        )
    )


def test_reach_deduplicates_authors_across_days(spark):
    reach = collect_sorted_tuples(
        estimate_hashtag_reach(
            build_daily_author_sketches(make_high_cardinality_days(spark))
        )
    )
    expected_thousands = [(40, 40, 40), (40, 60, 60), (40, 80, 80), (40, 80, 100)]
    assert_estimates_close(
        [
            (row[3 + n], expected[n] * 1000)
            for row, expected in zip(reach, expected_thousands, strict=True)
            for n in range(3)
        ]
    )


def test_hashtag_reach_is_close_to_exact_counts(spark, awkward_dir):
    exact_sql = f"""WITH uses AS (SELECT term, author_did, {sql.utc_date("created_at")} AS used FROM ({sql.hashtag_occurrences()}))
        SELECT term, day, count(*) FILTER (used = day), count(DISTINCT author_did) FILTER (used = day),
               count(DISTINCT author_did) FILTER (used >= day - 2), count(DISTINCT author_did)
        FROM (SELECT DISTINCT term, used AS day FROM uses) JOIN uses USING (term) WHERE used <= day GROUP BY ALL"""
    expected_rows = sorted(
        tuple(row.values()) for row in query_rows(awkward_dir, exact_sql)
    )
    reach = collect_sorted_tuples(social.approx_hashtag_reach(spark, awkward_dir))
    assert [row[:3] for row in reach] == [row[:3] for row in expected_rows]
    for column in (3, 4, 5):
        assert_estimates_close(
            [
                (row[column], expected[column])
                for row, expected in zip(reach, expected_rows, strict=True)
            ]
        )


def test_streaming_heavy_hitters_are_within_error_bounds(spark, awkward_dir):
    exact_sql = f"""SELECT {sql.utc_date("created_at")} AS day, term, count(*) AS n,
                       (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS total
                FROM ({sql.occurrences(sql.LIVE_POSTS)}) GROUP BY day, term"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            streams.approx_heavy_keywords(spark, awkward_dir)
        )
    }
    assert heavy_hitters
    for row in query_rows(awkward_dir, exact_sql):
        if (row["day"], row["term"]) in heavy_hitters:
            estimate, total = heavy_hitters.pop((row["day"], row["term"]))
            assert (
                total == row["total"]
                and row["n"] * 1000 >= total
                and abs(estimate - row["n"]) * 1000 <= total
            )
        else:
            assert row["n"] * 500 < row["total"]
    assert not heavy_hitters


def test_summary_is_bounded_and_retains_heavy_hitter_that_tops_no_batch(
    spark, tmp_path
):
    summary = HeavyHitterSummary(spark, str(tmp_path), counters=10)
    exact_counts = Counter()
    for batch_id in range(4):
        words = (
            ["steady"] * 12
            + [f"star{batch_id}"] * 20
            + [f"noise{batch_id}x{n}" for n in range(25)]
        )
        exact_counts.update(words)
        for _ in range(2):
            summary.add(
                with_terms(spark, [make_post(" ".join(words))]),
                LoadId("test", batch_id),
            )
        assert summary.table.read().count() <= 10
    ((word, estimate, total),) = [
        row[1:] for row in collect_sorted_tuples(summary.read())
    ]
    assert (word, total) == ("steady", exact_counts.total()) and 0 <= exact_counts[
        word
    ] - estimate <= total / 10


def assert_quantiles(row, durations):
    size = len(durations)
    assert (row["observations"], row["max_seconds"]) == (size, durations[-1])
    for percentile in (50, 95, 99):
        low = math.floor((percentile - 0.5) / 100 * size)
        high = math.ceil((percentile + 0.5) / 100 * size)
        assert row[f"p{percentile}"] in durations[max(low, 1) - 1 : high]


def test_hourly_duration_quantiles_are_within_rank_error(spark, awkward_dir):
    exact_sql = f"""SELECT service, {sql.floor_to("finished_at", 60)} AS hour, list_sort(list(duration_seconds)) AS seen
                FROM (SELECT DISTINCT * FROM processing_times WHERE isfinite(duration_seconds)) GROUP BY ALL"""
    durations_by_group = {
        (row["service"], row["hour"]): row["seen"]
        for row in query_rows(awkward_dir, exact_sql)
    }
    for row in collect_dicts(monitoring.approx_duration_quantiles(spark, awkward_dir)):
        assert_quantiles(
            row, durations_by_group.pop((row["service"], row["hour_start"]))
        )
    assert not durations_by_group


def test_duration_quantiles_for_high_volume_hour(spark):
    observations = spark.range(100_000).withColumns(
        {
            "service": lit("s"),
            "finished_at": lit(START),
            "duration_seconds": F.pow("id", 2),
        }
    )
    (row,) = collect_dicts(duration_quantiles(observations))
    assert_quantiles(row, [float(n * n) for n in range(100_000)])
