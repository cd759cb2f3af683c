from datetime import date

import pytest

from groundswell import Period, TrendRules
from groundswell.jobs import loads, maintenance
from groundswell.jobs.alerts import backfill_alerts, rebuild_alerts
from groundswell.jobs.archive import Archive
from groundswell.jobs.retention import MetricStore
from groundswell.jobs.revisions import IncrementalTrendStore
from groundswell.operators.posts import dedupe_posts
from groundswell.queries import lake as lake_queries
from groundswell.queries import sql
from groundswell.schemas import (
    ALERT_RECORD_SCHEMA,
    COUNT_RECORD_SCHEMA,
    DELIVERY_SCHEMA,
    FRAME_SCHEMA,
    LAKE_ALERT_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
    quarantine_schema,
)
from groundswell.settings import HOUR
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import Table
from tests.builders import (
    LEXICON,
    alert_record,
    at,
    make_post_frame,
    count_record,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    sample,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    query_rows,
    collect_sorted_tuples,
)


def test_archive_rerun_appends_only_new_records(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    posts = [make_post("one"), make_post(None)]
    counts = make_dataframe(
        spark, [count_record(), count_record(count=-1)] * 2, COUNT_RECORD_SCHEMA
    )
    archive.store(posts=make_dataframe(spark, posts), counts=counts)
    archive.store(
        posts=make_dataframe(spark, [*posts, make_post("🙂", at(5))]), counts=counts
    )
    assert collect_sorted_tuples(archive.inventory()) == [
        ("counts", date(2024, 3, 4), 1, at(0), at(0), 9),
        ("posts", date(2024, 3, 4), 2, at(0), at(5), 4),
    ]
    assert collect_sorted_tuples(archive.quarantine("posts").read(), "violation") == [
        ("missing_required",)
    ]
    assert collect_sorted_tuples(archive.quarantine("counts").read(), "violation") == [
        ("negative_count",)
    ]


def test_backfill_idempotently_overwrites_range_including_empty_results(
    spark, tmp_path
):
    posts = LakeTable(spark, f"{tmp_path}/posts", DELIVERY_SCHEMA, "created_at")
    alerts = LakeTable(spark, f"{tmp_path}/alerts", LAKE_ALERT_SCHEMA, "window_start")
    live_posts = [
        *make_posts_by_authors("before", at(60)),
        *make_posts_by_authors("steady", at(6, days=1)),
    ]
    late_posts = [
        *make_posts_by_authors("steady", at(-4, days=1)),
        *make_posts_by_authors("missed", at(1, days=3)),
    ]
    rebuild_alerts(
        make_dataframe(spark, live_posts), alerts, LEXICON, TrendRules(), "live"
    )
    posts.append(make_dataframe(spark, live_posts + late_posts))
    for _ in range(2):
        backfill_alerts(
            posts, alerts, Period(at(days=1), at(days=3)), LEXICON, TrendRules()
        )
        assert collect_sorted_tuples(
            alerts.read(), "window_start", "keyword", "origin"
        ) == [
            (at(55), "before", "live"),
            (at(60), "before", "live"),
            (at(-5, days=3), "missed", "backfill"),
        ]


def test_daily_load_resumes_without_rewriting_unchanged_partitions(spark, tmp_path):
    rows = [
        make_post("first", uri="same"),
        make_post(None),
        make_post("again, dated otherwise", at(days=1), uri="same"),
        make_post("backdated", at(days=-9), ingested_at=at(days=1)),
    ]
    deliveries = make_dataframe(spark, rows)
    lake = LakeTable(spark, f"{tmp_path}/posts", DELIVERY_SCHEMA, "created_at")
    quarantine = Table(
        spark, f"{tmp_path}/quarantine", quarantine_schema(DELIVERY_SCHEMA)
    )
    loads.load_posts(deliveries, lake, quarantine, before=date(2024, 3, 5))
    initial_files = lake.read().inputFiles()
    for _ in range(2):
        loads.load_posts(deliveries, lake, quarantine)
    assert lake.read([date(2024, 3, 4)]).inputFiles() == initial_files
    assert_same_rows(lake.read().drop("lake_date"), dedupe_posts(deliveries))
    assert collect_sorted_tuples(
        loads.build_post_load_report(deliveries, lake, quarantine)
    ) == [
        (date(2024, 3, 4), 2, 1, 0, 1, 0, 1, 1),
        (date(2024, 3, 5), 2, 0, 1, 1, 1, 1, 2),
    ]


def test_daily_load_accepts_out_of_order_days(spark, tmp_path):
    lake = LakeTable(spark, f"{tmp_path}/posts", DELIVERY_SCHEMA, "created_at")
    quarantine = Table(
        spark, f"{tmp_path}/quarantine", quarantine_schema(DELIVERY_SCHEMA)
    )
    for day in (2, 1):
        loads.load_posts(
            make_dataframe(
                spark,
                [make_post(str(day), at(days=day)), make_post(None, at(days=day))],
            ),
            lake,
            quarantine,
        )
    assert (
        collect_sorted_tuples(lake.read(), "text") == [("1",), ("2",)]
        and quarantine.read().count() == 2
    )


def test_merge_retry_after_partial_failure_logs_changes_once(
    spark, tmp_path, monkeypatch
):
    create_frames = [
        make_post_frame("rain", at(1), did=f"a{i}", rkey="k") for i in range(5)
    ]
    frames = make_dataframe(
        spark,
        [*create_frames, make_post_frame("moved", at(days=1), "update", "a0", "k")],
        FRAME_SCHEMA,
    )
    trends = IncrementalTrendStore(spark, str(tmp_path), LEXICON)
    trends.merge(frames, until=at(days=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(trends.alerts, "replace_instants", lambda *_: 1 / 0)
        trends.merge(frames)
    for _ in range(2):
        trends.merge(frames)
    change_log = collect_sorted_tuples(trends.log.read(), "load_start", "change")
    assert change_log == [(at(0), "added")] * 2 + [(at(days=1), "retracted")] * 2
    assert (
        collect_sorted_tuples(trends.counts.read(), "keyword", "count")
        == [("moved", 1)] * 2 + [("rain", 4)] * 2
    )
    assert trends.alerts.read().count() == 0


def test_delete_rewrites_counts_only_for_affected_hour(spark, tmp_path):
    create_frames = [
        make_post_frame(word, at(60 * hour + 20), rkey=word)
        for hour, word in enumerate(["rain", "snow", "hail"])
    ]
    frames = make_dataframe(
        spark,
        [*create_frames, make_post_frame(time=at(days=1), op="delete", rkey="snow")],
        FRAME_SCHEMA,
    )
    trends = IncrementalTrendStore(spark, str(tmp_path), LEXICON)
    trends.merge(frames)
    assert (
        collect_sorted_tuples(trends.counts.read(), "keyword")
        == [("hail",)] * 2 + [("rain",)] * 2
    )
    replaced_counts = spark.read.parquet(*trends.counts.unused_folders())
    assert collect_sorted_tuples(replaced_counts, "keyword") == [("snow",)] * 2


def test_upsert_keeps_latest_valid_revision_regardless_of_load_order(spark, tmp_path):
    original = alert_record(frequency=50)
    revision = alert_record(frequency=7, emitted_at=at(days=1))
    rejected = alert_record(frequency=-1, emitted_at=at(days=2))
    history = LakeTable(
        spark, f"{tmp_path}/history", loads.ALERT_HISTORY_SCHEMA, "window_start"
    )
    quarantine = Table(
        spark, f"{tmp_path}/quarantine", quarantine_schema(ALERT_RECORD_SCHEMA)
    )
    for batch in ([revision, rejected], [original, rejected]):
        loads.upsert_alerts(
            make_dataframe(spark, batch, ALERT_RECORD_SCHEMA), history, quarantine
        )
    assert collect_sorted_tuples(history.read(), "frequency", "first_emitted_at") == [
        (7, original["emitted_at"])
    ]
    assert collect_sorted_tuples(quarantine.read(), "record_id") == [
        (rejected["record_id"],)
    ]


def test_replayed_load_does_not_restore_deleted_post(spark, tmp_path):
    first_day = [
        make_post_frame("doomed", rkey="x"),
        make_post_frame("draft", rkey="y"),
    ]
    second_day = [
        make_post_frame(time=at(days=1), op="delete", rkey="x"),
        make_post_frame("final", at(days=1), "update", rkey="y"),
    ]
    current_posts = loads.CurrentPostsTable(spark, str(tmp_path))
    for frames in (first_day, second_day, first_day):
        current_posts.merge(make_dataframe(spark, frames, FRAME_SCHEMA))
    assert collect_sorted_tuples(current_posts.read(), "text", "op") == [
        ("final", "update")
    ]


def test_compaction_deduplicates_and_merges_hourly_files(spark, awkward_dir):
    report = lake_queries.lake_compaction(spark, awkward_dir)
    dated_posts_sql = f"SELECT *, {sql.utc_date('created_at')} AS lake_date FROM ({sql.COMPLETE_POSTS})"
    assert_matches_sql(
        report.drop("files_before", "files_after"),
        awkward_dir,
        f"""SELECT lake_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
                   (sum(length(text)) FILTER (kept))::BIGINT AS text_length
            FROM (SELECT *, row_number() OVER (PARTITION BY lake_date, uri ORDER BY ingested_at, seq) = 1 AS kept
                  FROM ({dated_posts_sql})) GROUP BY lake_date""",
    )
    hours_per_date_sql = f"SELECT lake_date, count(DISTINCT {sql.floor_to('ingested_at', 60)}) AS n FROM ({dated_posts_sql}) GROUP BY ALL"
    expected = sorted(
        (row["lake_date"], row["n"], 1)
        for row in query_rows(awkward_dir, hours_per_date_sql)
    )
    assert (
        collect_sorted_tuples(report, "lake_date", "files_before", "files_after")
        == expected
    )


def test_compaction_is_idempotent(spark, tmp_path):
    lake = LakeTable(spark, str(tmp_path), DELIVERY_SCHEMA, "created_at")
    lake.append(
        make_dataframe(
            spark,
            [
                make_post(uri="same"),
                make_post(uri="same"),
                make_post(uri="same", created_at=at(days=1)),
            ],
        )
    )
    assert collect_sorted_tuples(
        maintenance.compact_posts(lake), "rows_before", "rows_after"
    ) == [(1, 1), (2, 1)]
    assert collect_sorted_tuples(
        maintenance.compact_posts(lake), "rows_before", "rows_after"
    ) == [(1, 1), (1, 1)]


def test_hourly_summaries_are_retained_after_raw_samples_expire(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path), HOUR)
    samples = make_dataframe(
        spark,
        [sample(1.0, at(-50)), sample(2.0, at(10)), sample(4.0, at(30))] * 2,
        METRIC_SAMPLE_SCHEMA,
    )
    store.add(samples, at(90))
    for replayed_samples in (store.raw.read(), samples):
        store.add(replayed_samples, at(90))
    report = store.summaries().select("hour_start", "samples", "mean_value", "raw_kept")
    assert collect_sorted_tuples(report) == [(at(-60), 1, 1, 0), (at(0), 2, 3, 1)]
    assert [row["ts"] for row in collect_dicts(store.raw.read())] == [at(30)]


def test_incremental_retention_runs_match_full_load(spark, tmp_path):
    first_batch = [
        sample(float(minute), at(minute)) for minute in (-3000, -2990, 10, 70, 110)
    ]
    second_batch = [
        sample(float(minute), at(minute)) for minute in (-2980, 50, 70, 90, 130)
    ]
    incremental_store = MetricStore(spark, f"{tmp_path}/split", 2 * HOUR)
    full_store = MetricStore(spark, f"{tmp_path}/whole", 2 * HOUR)
    for rows, now in [
        (first_batch, at(120)),
        (second_batch, at(150)),
        (second_batch, at(150)),
    ]:
        incremental_store.run(make_dataframe(spark, rows, METRIC_SAMPLE_SCHEMA), now)
    full_store.add(
        make_dataframe(spark, first_batch + second_batch, METRIC_SAMPLE_SCHEMA), at(150)
    )
    assert_same_rows(incremental_store.summaries(), full_store.summaries())
    assert_same_rows(incremental_store.raw.read(), full_store.raw.read())
    assert collect_sorted_tuples(incremental_store.runs.read()) == [
        (at(120), 5, 2, 0, 3, at(10), 3, 5),
        (at(150), 4, 2, 3, 5, at(50), 4, 9),
    ]


def test_retry_after_run_log_failure_reports_original_run_stats(
    spark, tmp_path, monkeypatch
):
    store = MetricStore(spark, str(tmp_path), 2 * HOUR)
    samples = make_dataframe(
        spark,
        [sample(float(minute), at(minute)) for minute in (-3000, -2990, 10, 70, 110)],
        METRIC_SAMPLE_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.runs, "append", lambda *_: 1 / 0)
        store.run(samples, at(120))
    store.run(samples, at(120))
    assert collect_sorted_tuples(store.runs.read()) == [
        (at(120), 5, 2, 0, 3, at(10), 3, 5)
    ]
