from math import nan

import pytest

from groundswell import Period
from groundswell.operators import monitoring
from groundswell.operators.dashboard import DashboardView, overview_panels
from groundswell.schemas import METRIC_SAMPLE_SCHEMA, SCRAPE_CONFIG_SCHEMA
from groundswell.settings import MINUTE
from tests.builders import at, make_dataframe, sample
from tests.compare import collect_sorted_tuples


def make_metric_series(spark, metric, values_by_second):
    rows = [
        sample(float(value), at(seconds=second), metric)
        for second, value in values_by_second.items()
    ]
    return make_dataframe(spark, rows * 2, METRIC_SAMPLE_SCHEMA)


def test_counter_rates_handle_resets(spark):
    rates = monitoring.counter_rates(
        make_metric_series(
            spark, "posts_total", {0: 10, 60: 40, 90: nan, 120: 5, 180: 35, 300: 50}
        )
    )
    by_start = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            rates, "window_start", "samples", "resets", "increase", "rate"
        )
    }
    assert by_start[at(0)] == (4, 1, 30 + 5 + 30, 65 / 180)
    assert by_start[at(5)] == (1, 0, 0, None)


def test_gauge_series_excludes_samples_outside_period(spark):
    samples = make_metric_series(spark, "jobs", {-1: 9, 0: 3, 30: 2, 60: 1, 120: 9})
    series = monitoring.gauge_series(samples, "jobs", MINUTE, Period(at(0), at(2)))
    assert collect_sorted_tuples(series, "step_start", "last", "peak") == [
        (at(0), 2, 3),
        (at(1), 1, 1),
    ]


def test_dashboard_drops_missing_or_stale_series(spark):
    samples = make_metric_series(
        spark, monitoring.CACHE_MEMORY_METRIC, {0: 7, 90: nan, 180: 8}
    )
    points = overview_panels(samples, DashboardView(at(20), refresh=MINUTE))
    assert collect_sorted_tuples(points, "eval_at", "value") == [
        (at(0), 7),
        (at(1), 7),
        *((at(n), 8) for n in range(3, 8)),
    ]


def test_histogram_quantiles_interpolate_within_bucket_and_cap_at_last_finite_bound(
    spark,
):
    bucket_increases = {"1.0": 20.0, "2.0": 80.0, "4.0": 95.0, "+Inf": 100.0}
    rows = [
        sample(5 + n * increase, at(n), "x_bucket", labels=f'le="{le}"')
        for le, increase in bucket_increases.items()
        for n in (0, 1)
    ]
    quantiles = monitoring.histogram_quantiles(
        make_dataframe(spark, rows, METRIC_SAMPLE_SCHEMA)
    )
    assert collect_sorted_tuples(quantiles, "observations", "p50", "p95", "p99") == [
        pytest.approx((100, 1.5, 4, 4))
    ]


def test_scrape_gap_across_midnight_is_attributed_to_later_day(spark):
    samples = make_metric_series(spark, "up", {-46: 1, 0: 0, 45: 1})
    configs = make_dataframe(
        spark, [{"job": "kafka", "interval_seconds": 30}], SCRAPE_CONFIG_SCHEMA
    )
    columns = ("scrapes", "availability", "longest_wait_seconds", "overdue_scrapes")
    assert collect_sorted_tuples(
        monitoring.service_availability(samples, configs), *columns
    ) == [(1, 1, None, 0), (2, 0.5, 46, 1)]
    assert (
        collect_sorted_tuples(
            monitoring.service_availability(samples, configs.limit(0)),
            "overdue_scrapes",
        )
        == [(None,)] * 2
    )
