"""Tests for incrementally updating counts and alerts after edits and deletes. All accounts and posts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from groundswell.jobs import revisions
from groundswell.jobs.revisions import IncrementalTrendStore
from groundswell.operators.counts import keyword_counts
from groundswell.operators.terms import (
    keyword_occurrences,
    with_keyword_terms,
    with_spellings,
)
from groundswell.operators.trends import detect_trends
from groundswell.schemas import FRAME_SCHEMA
from groundswell.settings import MINUTE, TrendRules, Windows
from tests.builders import LEXICON, at, make_post_frame, make_dataframe, make_post
from tests.compare import assert_same_rows, collect_sorted_tuples


def test_edit_does_not_retokenize_other_posts_in_window(spark, tmp_path, monkeypatch):
    tokenized_counts = []

    def spy_with_spellings(posts, *args):
        tokenized_counts.append(posts.filter(col("text").isNotNull()).count())
        return with_spellings(posts, *args)

    monkeypatch.setattr(revisions, "with_spellings", spy_with_spellings)
    texts = ["RAIN", "Rain", *["rain"] * 38]
    create_frames = [
        make_post_frame(text, at(21), did=f"a{i % 20}", rkey=f"k{i}")
        for i, text in enumerate(texts)
    ]
    update_frame = make_post_frame("snow", at(21), "update", "a0", "k0") | {
        "relayed_at": at(hours=6)
    }
    store = IncrementalTrendStore(spark, str(tmp_path), LEXICON)
    store.merge(make_dataframe(spark, [*create_frames, update_frame], FRAME_SCHEMA))
    assert tokenized_counts == [40, 1]
    counts = collect_sorted_tuples(
        store.counts.read(), "keyword", "count", "unique_authors"
    )
    assert counts == [("Rain", 39, 20)] * 2 + [("snow", 1, 1)] * 2


@pytest.mark.parametrize(("size", "longest_phrase"), [(15, 1), (10, 2)])
def test_each_incremental_load_matches_full_recompute(
    spark, tmp_path, size, longest_phrase
):
    windows = Windows(size * MINUTE)
    rules = TrendRules(
        windows,
        min_frequency=3,
        min_confidence=0.5,
        top=4,
        longest_phrase=longest_phrase,
    )
    words = [
        "rain",
        "rain",
        "Rain",
        "RAIN",
        "snow",
        "Snow",
        "hail",
        "fog",
        "the",
        "gale",
    ]
    store = IncrementalTrendStore(spark, str(tmp_path), LEXICON, rules)
    rng = random.Random(size)
    posts_by_uri = {}
    for load_index, num_changes in enumerate([90, 30, 6]):
        frames = []
        for _ in range(num_changes):
            author = f"a{rng.randrange(6)}"
            key = f"k{rng.randrange(12)}"
            uri = f"at://{author}/example.feed.post/{key}"
            op = rng.choice(["create", "create", "update", "delete"])
            text = " ".join(rng.choices(words, k=rng.randrange(7)))
            created_at = at(rng.randrange(40, 85))
            previous_post = posts_by_uri.pop(uri, None)
            if previous_post and op == "update":
                created_at = previous_post["created_at"]
            if op != "delete":
                posts_by_uri[uri] = make_post(text, created_at, author, uri=uri)
            frames.append(
                make_post_frame(text, created_at, op, author, key)
                | {"relayed_at": at(hours=6 * load_index)}
            )
        store.merge(make_dataframe(spark, frames + frames[:3], FRAME_SCHEMA))
        posts = make_dataframe(spark, posts_by_uri.values())
        expected_counts = keyword_counts(
            keyword_occurrences(posts, LEXICON), rules.windows
        )
        expected_alerts = detect_trends(
            with_keyword_terms(posts, LEXICON, longest_phrase), rules
        )
        assert_same_rows(store.counts.read().drop("lake_hour"), expected_counts)
        assert_same_rows(store.alerts.read().drop("lake_date"), expected_alerts)
    assert set(collect_sorted_tuples(store.log.read(), "change")) == {
        ("added",),
        ("retracted",),
        ("revised",),
    }


def test_interrupted_load_completes_before_late_arriving_earlier_load(
    spark, tmp_path, monkeypatch
):
    earlier_frame = make_post_frame("rain", at(21))
    interrupted_frame = make_post_frame("rain", at(22)) | {"relayed_at": at(hours=6)}
    store = IncrementalTrendStore(spark, str(tmp_path), LEXICON)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.counts, "replace", lambda *_: 1 / 0)
        store.merge(make_dataframe(spark, [interrupted_frame], FRAME_SCHEMA))
    store.merge(make_dataframe(spark, [earlier_frame, interrupted_frame], FRAME_SCHEMA))
    assert (
        collect_sorted_tuples(store.counts.read(), "count", "unique_authors")
        == [(2, 1)] * 2
    )
