"""Small test cases with expected results calculated by hand from each query's specification."""

import pytest

from groundswell.queries import history, lake, social, trends
from tests.builders import (
    alert_record,
    at,
    make_post_frame,
    make_posts_by_authors,
    make_post,
    make_reaction_frame,
    write_inputs,
)
from tests.compare import collect_sorted_tuples


def test_stories_link_alerts_by_adjacent_windows_and_half_post_overlap(spark, tmp_path):
    posts = [
        *make_posts_by_authors("quake tremor", at(61), 3),
        *make_posts_by_authors("tremor", at(61), 3),
        *make_posts_by_authors("quake lunch", at(61), 2),
        *make_posts_by_authors("lunch", at(61), 3),
        *make_posts_by_authors("quake", at(61), 2),
        *make_posts_by_authors("quake " * 6, at(76)),
        *make_posts_by_authors("lunch " * 6, at(81)),
    ]
    stories_df = trends.trend_stories(spark, write_inputs(tmp_path, posts=posts))
    quake_alerts = [
        (start, keyword) for keyword in ("quake", "tremor") for start in (55, 60)
    ] + [(70, "quake"), (75, "quake")]
    assert collect_sorted_tuples(stories_df) == sorted(
        [(at(start), keyword, at(55), "quake", 6, 2) for start, keyword in quake_alerts]
        + [
            (at(story_start + offset), "lunch", at(story_start), "lunch", 2, 1)
            for story_start in (55, 75)
            for offset in (0, 5)
        ]
    )


def test_related_keywords_rank_by_shared_posts_then_rarity(spark, tmp_path):
    texts = [
        "storm wind wind rain",
        "storm wind rain",
        "storm wind hail",
        "storm hail once",
        "storm",
        "rain",
        "",
        "x",
    ]
    posts = [make_post(text, at(61), f"a{i}") for i, text in enumerate(texts)]
    related_df = trends.related_keywords(spark, write_inputs(tmp_path, posts=posts))
    assert collect_sorted_tuples(related_df) == [
        (
            at(start),
            "storm",
            keyword,
            shared_count,
            post_count,
            pytest.approx(shared_count * 8 / (post_count * 5)),
            rank,
        )
        for start in (55, 60)
        for keyword, shared_count, post_count, rank in [
            ("hail", 2, 2, 2),
            ("rain", 2, 3, 3),
            ("wind", 3, 3, 1),
        ]
    ]


def test_threshold_sweep_counts_candidates_before_top_ten_limit_and_respects_warm_up(
    spark, tmp_path
):
    # A rise from 0 to c occurrences has a confidence of c / (c + 1): 0.83 for 5, and 0.92 for 12.
    posts = [
        *make_posts_by_authors(" ".join(f"word{i}" for i in range(11)), at(41)),
        *make_posts_by_authors("strong", at(41), 12),
    ]
    sweep_rows = collect_sorted_tuples(
        trends.trend_threshold_sweep(spark, write_inputs(tmp_path, posts=posts))
    )
    assert len(sweep_rows) == 27
    assert [row for row in sweep_rows if any(row[3:])] == [
        (10, 5, 80, 24, 20, 2, 10),
        (10, 5, 90, 2, 2, 2, 1),
        (10, 10, 80, 2, 2, 2, 1),
        (10, 10, 90, 2, 2, 2, 1),
        (30, 5, 80, 12, 10, 1, 10),
        (30, 5, 90, 1, 1, 1, 1),
        (30, 10, 80, 1, 1, 1, 1),
        (30, 10, 90, 1, 1, 1, 1),
    ]


def test_hashtag_cascades_attribute_only_first_use_to_strictly_earlier_parent(
    spark, tmp_path
):
    posts = [
        make_post("#Tag", at(0), "ann", uri="1"),
        make_post("#tag", at(1), "bo", uri="2", reply_to="1"),
        make_post("#TAG", at(2), "cy", uri="3", reply_to="2"),
        make_post("#tag", at(2), "di", uri="4", reply_to="3"),
        make_post("#tag #other", at(3), "di", uri="5", reply_to="1"),
        make_post("#tag", at(4), "ed", uri="6", reply_to="5"),
    ]
    assert collect_sorted_tuples(
        social.hashtag_cascades(spark, write_inputs(tmp_path, posts=posts))
    ) == [
        ("other", "di", at(3), None, "di", 0),
        ("tag", "ann", at(0), None, "ann", 0),
        ("tag", "bo", at(1), "ann", "ann", 1),
        ("tag", "cy", at(2), "bo", "ann", 2),
        ("tag", "di", at(2), None, "di", 0),
        ("tag", "ed", at(4), "di", "di", 1),
    ]


def test_thread_summaries_include_orphans_and_exclude_cycles_and_standalone_posts(
    spark, tmp_path
):
    posts = [
        make_post("", at(70), "ann", uri="root", reply_to="absent"),
        make_post("", at(50), "bo", uri="early", reply_to="root"),
        make_post("", at(80), "ann", reply_to="root"),
        make_post("", at(130), "cy", reply_to="root"),
        make_post("", at(140), "bo", reply_to="early"),
        make_post(uri="alone"),
        make_post(uri="x", reply_to="y"),
        make_post(uri="y", reply_to="x"),
    ]
    summaries_df = social.thread_summaries(spark, write_inputs(tmp_path, posts=posts))
    assert collect_sorted_tuples(summaries_df) == [
        ("root", "ann", 5, 3, 2, 3, at(50), at(140), at(60), 2)
    ]


def test_episodes_span_long_windows_and_use_latest_alert_versions(spark, tmp_path):
    alerts = [
        alert_record(start=0, length=120, frequency=5, rank=4),
        alert_record(start=10, frequency=99, rank=1),
        alert_record(start=10, frequency=20, rank=3),
        alert_record(start=120, frequency=20, rank=2),
        alert_record(start=125, rank=0),
        alert_record(start=131, frequency=7, rank=6),
    ]
    assert collect_sorted_tuples(
        history.trend_episodes(spark, write_inputs(tmp_path, alert_records=alerts))
    ) == [
        ("rain", at(0), at(130), 3, 2, 20, at(10), 1),
        ("rain", at(131), at(141), 1, 6, 7, at(131), 2),
    ]


def test_engagement_deduplicates_reactions_and_can_reorder_ranking(spark, tmp_path):
    def make_post_uri(author_index):
        return f"at://a{author_index}/example.feed.post/quiet"

    frames = [
        *(make_post_frame("loud loud", at(61), did=f"b{i}") for i in range(5)),
        *(
            make_post_frame("quiet", at(61), did=f"a{i}", rkey="quiet")
            for i in range(5)
        ),
        *(make_reaction_frame("feed.like", "fan", make_post_uri(i)) for i in (0, 0, 1)),
        *(
            make_reaction_frame("feed.repost", did, make_post_uri(0))
            for did in ("fan", "a0", None)
        ),
        *(
            make_reaction_frame("graph.follow", "reader", subject)
            for subject in ("a0", "a1", make_post_uri(2))
        ),
        make_reaction_frame("feed.like", "undone", make_post_uri(0), op="delete"),
    ]
    assert collect_sorted_tuples(
        trends.trend_engagement(spark, write_inputs(tmp_path, feed_frames=frames))
    ) == [
        (at(start), *expected_values)
        for start in (55, 60)
        for expected_values in [
            ("loud", 1, 5, 0, 0, 0, 0, 2),
            ("quiet", 2, 5, 2, 2, 2, 1, 1),
        ]
    ]


def test_deletion_retracts_alert_and_triggers_alert_in_later_window(spark, tmp_path):
    frames = [
        *(
            make_post_frame("rain", at(minute), did=f"a{i}", rkey=str(minute))
            for minute in (61, 71)
            for i in range(5)
        ),
        *(
            make_post_frame(time=at(hours=6), op="delete", did=f"a{i}", rkey="61")
            for i in range(5)
        ),
        make_post_frame("rain rain", at(71), "update", "a0", "71")
        | {"relayed_at": at(hours=12)},
    ]
    changelog_df = lake.trend_retractions(
        spark, write_inputs(tmp_path, feed_frames=frames)
    )
    expected_changes = [
        (0, 55, "added", 5),
        (6, 55, "retracted", None),
        (6, 65, "added", 5),
        (12, 65, "revised", 6),
    ]
    assert collect_sorted_tuples(
        changelog_df, "load_start", "window_start", "change", "frequency"
    ) == [
        (at(hours=load_hour), at(start + offset), *expected_values)
        for load_hour, start, *expected_values in expected_changes
        for offset in (0, 5)
    ]
