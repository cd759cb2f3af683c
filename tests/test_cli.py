import json

import pytest

from groundswell.cli import main
from groundswell.schemas import METRIC_SAMPLE_SCHEMA
from groundswell.session import session_settings
from groundswell.sources.table import open_table
from tests.builders import (
    at,
    make_post_frame,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    sample,
)
from tests.compare import collect_sorted_tuples


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Return a CLI runner that expands '@' to the test's temp directory and WORDS to the stop words option."""

    def run_command(command: str) -> None:
        placeholders = {"WORDS": f"--stop-words={sample_dir}/stop_words.parquet"}
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            main(
                [
                    placeholders.get(arg, arg.replace("@", f"{tmp_path}/"))
                    for arg in command.split()
                ]
            )

    return run_command


def test_produce_process_and_archive_end_to_end(spark, tmp_path, run, capsys):
    (tmp_path / "frames").mkdir()
    frames = [
        make_post_frame("Eclipse", at(1), did=f"a{number}") for number in range(5)
    ]
    (tmp_path / "frames/one.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in frames)
    )
    # These synthetic lines are intentionally malformed.
    (tmp_path / "frames/two.json").write_text(
        'not json\n{"frame_seq": "x"}\n{"payload": "{}"}\n'
    )

    run(
        "produce --frames @frames --topic @topic --quarantine @bad --checkpoint @c1 WORDS"
    )
    run(
        "process --topic @topic --alert-topic @alerts --lake @lake --checkpoint @c2 WORDS --drain --slide 10m"
    )
    run(
        "archive --topic @topic --posts @archived --quarantine @unreadable --checkpoint @c3"
    )
    producer_report, processor_report, _ = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert producer_report["counters"] == {"posts_processed": 5, "frames_malformed": 3}
    assert processor_report["counters"] == {"trends_detected": 1}
    quarantined = collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/bad").read(), "payload"
    )
    assert quarantined == [("not json",), ('{"frame_seq": "x"}',), ("{}",)]
    alerts = open_table(spark, f"{tmp_path}/lake/alerts").read()
    assert collect_sorted_tuples(alerts, "window_start", "keyword", "origin") == [
        (at(0), "eclipse", "live")
    ]
    assert open_table(spark, f"{tmp_path}/archived").read().count() == 5

    run(
        "archive --topic @topic --since 9000-01-01 --posts @recent --quarantine @unreadable --checkpoint @c4"
    )
    assert json.loads(capsys.readouterr().out)["batches"] == 0
    run(
        "archive --topic @topic --since 2024-03-04 --posts @recent --quarantine @unreadable --checkpoint @c4"
    )
    assert open_table(spark, f"{tmp_path}/recent").read().count() == 5


def test_full_pipeline_sends_notifications_and_records_metrics(
    spark, tmp_path, run, capsys
):
    (tmp_path / "frames").mkdir()
    frames = [
        make_post_frame("Eclipse", at(1), did=f"a{number}") for number in range(5)
    ]
    (tmp_path / "frames/one.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in frames)
    )
    run(
        "run --frames @frames --root @out WORDS --drain --disorder 5h --batch-bytes 1000"
    )
    services = [
        json.loads(line)["service"] for line in capsys.readouterr().out.splitlines()
    ]
    assert services == ["producer", "processor", "cache", "notifier"]
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/out/lake/notifications").read(), "keyword"
    ) == [("eclipse",)]
    run("rates --metrics @out/metrics --output @rates")
    increases = (
        spark.read.parquet(f"{tmp_path}/rates").groupBy("metric").max("increase")
    )
    assert collect_sorted_tuples(increases) == [
        ("posts_processed_total", 5),
        ("trends_detected_total", 2),
    ]
    run("progress --metrics @out/metrics --output @progress")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/progress"), "period_start", "input_rows"
    ) == [(at(0), 5)]
    run(
        "alert --topic @out/topics/posts --log @log --quarantine @bad --checkpoint @early WORDS --drain --grace 0s"
    )
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/log").read().groupBy("status").count()
    ) == [
        ("confirmed", 2),
        ("provisional", 2),
    ]
    run("revise --frames @frames --root @revised WORDS")
    assert open_table(spark, f"{tmp_path}/revised/alert_changes").read().count() == 2


def test_retain_and_watch_apply_options(spark, tmp_path, run):
    make_dataframe(
        spark, [sample(1.0, at(0)), sample(0.0, at(61))], METRIC_SAMPLE_SCHEMA
    ).write.parquet(f"{tmp_path}/samples")
    run("retain --samples @samples --root @kept --at 2024-03-04T01:30 --retention 1h")
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/kept/runs").read(), "loaded", "expired"
    ) == [(2, 1)]
    run("watch --samples @samples --root @live --refresh 2m --range 10m --drain")
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/live/served").read(), "eval_at", "value"
    ) == [(at(62), 0)]


def test_detect_load_and_backfill_apply_options(spark, tmp_path, run):
    posts = make_dataframe(
        spark,
        make_posts_by_authors("rain", at(0), 4)
        + make_posts_by_authors("snow", at(days=1), 4),
    )
    posts.drop("language").write.parquet(f"{tmp_path}/deliveries")
    run(
        "detect --deliveries @deliveries --alerts @alerts WORDS --window 1h --slide 1h --min-frequency 4"
    )
    run("load --deliveries @deliveries --posts @posts --quarantine @bad")
    run(
        "backfill --posts @posts --alerts @alerts --start 2024-03-05 --end 2024-03-06 WORDS --window 1h --slide 1h"
    )
    run("show @alerts --output @exported")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/exported"), "keyword", "window_end"
    ) == [("rain", at(60))]
    with pytest.raises(FileNotFoundError):
        run(
            "backfill --posts @mistyped --alerts @alerts --start 2024-03-04 --end 2024-03-06 WORDS"
        )


def test_detect_finds_trending_phrases(spark, tmp_path, run):
    make_dataframe(spark, make_posts_by_authors("Solar eclipse", at(0))).write.parquet(
        f"{tmp_path}/deliveries"
    )
    run(
        "detect --deliveries @deliveries --alerts @alerts WORDS --slide 10m --longest-phrase 2"
    )
    alerts = open_table(spark, f"{tmp_path}/alerts").read()
    assert collect_sorted_tuples(alerts, "keyword") == [
        ("eclipse",),
        ("solar",),
        ("solar eclipse",),
    ]


def test_track_processes_input_files(spark, tmp_path, run):
    make_dataframe(spark, [sample(0.0, at(0))], METRIC_SAMPLE_SCHEMA).write.parquet(
        f"{tmp_path}/samples"
    )
    run("track service_outages --input @samples --root @outages")
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/outages/output").read(), "down_from"
    ) == [(at(0),)]


def test_dashboard_respects_end_time(spark, tmp_path, run):
    make_dataframe(spark, [sample(1.0, at(0))], METRIC_SAMPLE_SCHEMA).write.parquet(
        f"{tmp_path}/metrics"
    )
    run("dashboard --metrics @metrics --panels @panels --end 2024-03-04T01:00:40+01:00")
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/panels").read(), "panel", "eval_at"
    ) == [
        ("health", at(seconds=10)),
        ("health", at(seconds=40)),
    ]
    with pytest.raises(ValueError, match="required columns are absent: seq, uri"):
        run("detect --deliveries @metrics --alerts @alerts WORDS")


@pytest.mark.parametrize(
    "wrong", ["--window 7m", "--slide soon", "--min-confidence 80", "--conf nonsense"]
)
def test_invalid_options_exit_with_usage_error(run, wrong):
    with pytest.raises(SystemExit, match="2"):
        run(f"detect --deliveries @deliveries --alerts @alerts WORDS {wrong}")


def test_learned_vocabulary_and_spelling_corrections_with_detect_and_digest(
    spark, tmp_path, run
):
    unspaced_posts = [
        make_post(f"{prefix}ひまわり{suffix}", at(1), prefix)
        for prefix, suffix in zip("あいうえお", "かきくけこ", strict=True)
    ]
    spelling_posts = [
        *make_posts_by_authors("eclipse", at(days=-1), 10),
        *make_posts_by_authors("eclipse", at(1), 4),
        make_post("eclipze", at(1)),
    ]
    make_dataframe(spark, unspaced_posts + spelling_posts).write.parquet(
        f"{tmp_path}/posts"
    )
    common_args = (
        "--deliveries @posts WORDS --slide 10m --observed-from 2024-03-03T12:00"
    )
    run("learn --deliveries @posts --vocabulary @words --corrections @fixes WORDS")
    assert collect_sorted_tuples(open_table(spark, f"{tmp_path}/fixes").read()) == [
        ("eclipze", "eclipse", "eclipse")
    ]
    run(f"detect --alerts @alerts --vocabulary @words --respell {common_args}")
    alerts = open_table(spark, f"{tmp_path}/alerts").read()
    assert collect_sorted_tuples(alerts, "keyword", "frequency") == [
        ("eclipse", 5),
        ("ひまわり", 5),
    ]
    run(f"digest --stories @stories --min-frequency 4 {common_args}")
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/stories").read(), "headline", "posts"
    ) == [("eclipse", 4)]


def test_detect_filters_by_significance_and_backtest_compares_grace_periods(
    spark, tmp_path, run
):
    baseline_posts = [
        row
        for minute in range(0, 60, 5)
        for row in make_posts_by_authors("weather", at(minute), 20)
    ]
    burst_posts = [
        *make_posts_by_authors("weather", at(61), 120),
        *make_posts_by_authors("comet", at(61), 12, ingested_at=at(72)),
    ]
    make_dataframe(spark, baseline_posts + burst_posts).write.parquet(
        f"{tmp_path}/posts"
    )
    common_args = "--deliveries @posts WORDS --slide 10m --observed-from 2024-03-04"
    run(f"detect --alerts @alerts --false-discovery-rate 0.05 {common_args}")
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/alerts").read(), "keyword", "rank"
    ) == [("comet", 1)]
    run(f"backtest --grace-minutes 1 5 --output @waits {common_args}")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/waits"), "grace_minutes", "recall"
    ) == [(1, 0.5), (5, 1.0)]
