"""Tests for selecting an alert's representative posts and publishing the daily story digest."""

import random
from collections import Counter
from datetime import date

from groundswell import TrendRules
from groundswell.jobs.digest import digest_table, publish_digest
from groundswell.schemas import ALERT_RECORD_SCHEMA
from tests.builders import (
    LEXICON,
    at,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    with_terms,
)
from tests.compare import collect_sorted_tuples


def compute_greedy_selection(rows, keyword, start_minute, max_picks):
    words_by_uri = {row["uri"]: set(row["text"].split()) for row in rows}
    candidates = [
        row
        for row in rows
        if at(start_minute) <= row["created_at"] < at(start_minute + 10)
        and keyword in words_by_uri[row["uri"]]
    ]
    counts = Counter(
        word for row in candidates for word in words_by_uri[row["uri"]] - {keyword}
    )
    weights = {word: count for word, count in counts.items() if count >= 2}
    total_weight = sum(weights.values())
    for rank in range(
        1, min(max_picks, len({row["author_did"] for row in candidates})) + 1
    ):
        gains = {
            row["uri"]: sum(weights.get(word, 0) for word in words_by_uri[row["uri"]])
            for row in candidates
        }
        _, _, uri, author = min(
            (-gains[row["uri"]], row["created_at"], row["uri"], row["author_did"])
            for row in candidates
        )
        weights = {
            word: weight
            for word, weight in weights.items()
            if word not in words_by_uri[uri]
        }
        candidates = [row for row in candidates if row["author_did"] != author]
        yield at(start_minute), keyword, rank, uri, author, gains[uri], (
            (total_weight - sum(weights.values())) / total_weight if total_weight else 1
        )


def test_digest_stores_story_spanning_midnight_once_and_preserves_other_dates(
    spark, tmp_path
):
    digest = digest_table(spark, str(tmp_path))
    storm_posts = make_posts_by_authors("storm storm flood", at(-1), 6)
    replies = [
        make_post("", at(days=9), reply_to=storm_posts[3]["uri"]) for _ in range(2)
    ]
    base_posts = [
        *storm_posts,
        *make_posts_by_authors("flood", at(1), 2),
        *make_posts_by_authors("concert", at(-200), 7),
        *replies,
    ]
    publish_digest(
        make_dataframe(spark, base_posts + make_posts_by_authors("eclipse", at(60))),
        digest,
        LEXICON,
        TrendRules(),
    )
    publish_digest(make_dataframe(spark, base_posts), digest, LEXICON, TrendRules())
    assert collect_sorted_tuples(
        digest.read(),
        "digest_date",
        "digest_rank",
        "headline",
        "keywords",
        "posts",
        "top_replies",
    ) == [
        (date(2024, 3, 3), 1, "concert", ["concert"], 7, 0),
        (date(2024, 3, 3), 2, "storm", ["flood", "storm"], 8, 2),
        (date(2024, 3, 4), 1, "eclipse", ["eclipse"], 5, 0),
    ]
