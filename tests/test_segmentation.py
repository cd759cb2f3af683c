"""Tests for word segmentation of unspaced text. The test words are synthetic kana strings."""

import math
import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell import TrendRules
from groundswell.models import segmentation
from groundswell.models.segmentation import UNKNOWN_COST, VOCABULARY_SCHEMA
from groundswell.operators.terms import with_keyword_terms
from groundswell.operators.trends import detect_trends
from groundswell.queries import text
from tests.builders import LEXICON, at, make_dataframe, make_post
from tests.compare import collect_sorted_tuples
from tests.test_plans import get_query_plan


def brute_force_min_cost(clause, costs):
    split_points = range(1, len(clause))
    boundary_sets = (
        boundaries
        for count in range(len(clause))
        for boundaries in combinations(split_points, count)
    )
    return min(
        compute_segmentation_cost(
            [clause[a:b] for a, b in pairwise([0, *boundaries, len(clause)])], costs
        )
        for boundaries in boundary_sets
    )


def compute_segmentation_cost(words, costs):
    return sum(
        costs.get(word, UNKNOWN_COST if len(word) == 1 else math.inf) for word in words
    )


@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(1, 9)),
)
def test_viterbi_segmentation_has_minimum_cost(clause, costs):
    known_spans = [
        (a, b, costs[clause[a:b]])
        for a, b in combinations(range(len(clause) + 1), 2)
        if clause[a:b] in costs
    ]
    words = segmentation.viterbi_segment(clause, known_spans)
    assert "".join(words) == clause and compute_segmentation_cost(
        words, costs
    ) == brute_force_min_cost(clause, costs)


def test_branching_entropy_is_high_at_word_boundaries_and_zero_inside(spark):
    clauses = spark.createDataFrame(
        [("xabc", 1), ("yabcz", 1), ("abcz", 2)], "clause string, weight int"
    )
    entropies = {
        word: stats
        for word, *stats in collect_sorted_tuples(
            segmentation.compute_branching_entropies(clauses, 3)
        )
    }
    assert entropies["abc"] == [
        4,
        pytest.approx(-0.25 * math.log(0.25) - 0.75 * math.log(0.75)),
    ]
    assert entropies["ab"] == entropies["bc"] == [4, 0]


def test_segmented_words_replace_clauses_inside_any_token(spark):
    vocabulary = make_dataframe(
        spark,
        [{"word": word, "cost": 1.0} for word in ("あいう", "えお")],
        VOCABULARY_SCHEMA,
    )
    long_clause = "えお" * 5000
    texts = [
        "Xあいうえお7・漢あいう @あいう https://x.example/えお",
        "no clause @kept",
        long_clause,
    ]
    posts = make_dataframe(
        spark, [make_post(body, uri=f"p{i}") for i, body in enumerate(texts)]
    )
    segmented_clauses = segmentation.segment_clauses(
        segmentation.extract_clauses(posts), vocabulary
    )
    assert collect_sorted_tuples(segmented_clauses) == [
        ("p0", 1, "あいうえお", ["あいう", "えお"]),
        ("p0", 2, "漢あいう", ["漢", "あいう"]),
        ("p2", 1, long_clause, ["えお"] * 5000),
    ]
    segmented_texts = collect_sorted_tuples(
        segmentation.with_segmented_text(posts, segmented_clauses), "uri", "text"
    )
    assert [body.split() for _, body in segmented_texts[:2]] == [
        ["X", "あいう", "えお", "7・", "漢", "あいう"],
        texts[1].split(),
    ]


def test_word_injected_into_varied_clauses_is_detected_as_trend(spark):
    rng = random.Random(3)
    kana = [chr(code_point) for code_point in range(0x3042, 0x3090)]
    words = ["".join(rng.choices(kana, k=rng.randint(3, 4))) for _ in range(120)]
    injected_word = "カタカナ"
    rows = [
        make_post("".join(rng.choices(words, k=3)), at(4 * n), f"a{n}")
        for n in range(500)
    ]
    rows += [
        make_post(
            rng.choice(words) + injected_word + rng.choice(words), at(901), f"b{n}"
        )
        for n in range(12)
    ]
    posts = make_dataframe(spark, rows)
    clauses = segmentation.extract_clauses(posts)
    vocabulary = segmentation.learn_vocabulary(clauses)
    segmented_clauses = segmentation.segment_clauses(clauses, vocabulary)

    costs = dict(collect_sorted_tuples(vocabulary, "word", "cost"))
    segmentations = collect_sorted_tuples(segmented_clauses, "clause", "words")
    assert sum(
        set(segments) <= {*words, injected_word} for _, segments in segmentations
    ) >= 0.95 * len(rows)
    for clause, segments in segmentations[::25]:
        assert compute_segmentation_cost(segments, costs) == pytest.approx(
            brute_force_min_cost(clause, costs)
        )
    segmented_posts = with_keyword_terms(
        segmentation.with_segmented_text(posts, segmented_clauses), LEXICON
    )
    assert (
        collect_sorted_tuples(
            detect_trends(segmented_posts, TrendRules()), "keyword", "frequency"
        )
        == [(injected_word, 12)] * 2
    )


def test_frequent_standalone_words_in_sample_are_found_inside_longer_clauses(
    spark, sample_dir
):
    rows = collect_sorted_tuples(
        text.unspaced_text_words(spark, sample_dir), "clause", "words"
    )
    words_by_clause = dict(rows)
    clauses = [clause for clause, _ in rows]
    assert all(
        "".join(words) == clause and all(words) and words == words_by_clause[clause]
        for clause, words in rows
    )
    standalone_words = [
        clause
        for clause in words_by_clause
        if len(clause) >= 3 and clauses.count(clause) >= 5
    ]
    hits = [
        word in words_by_clause[clause]
        for word in standalone_words
        for clause in words_by_clause
        if word in clause
    ]
    assert len(standalone_words) >= 10 and sum(
        words_by_clause[word] == [word] for word in standalone_words
    ) >= 0.9 * len(standalone_words)
    assert sum(hits) >= 0.85 * len(hits)


def test_substrings_are_not_shuffled_separately_for_left_and_right_context(spark):
    clauses = spark.createDataFrame(
        [("あかい", 1), ("うかい", 1), ("あかえ", 2)], "clause string, weight int"
    )
    entropies = segmentation.compute_branching_entropies(clauses, 2)
    assert not any(
        "side#" in node
        for node in get_query_plan(entropies).split("\n\n")[1:]
        if "Exchange" in node
    )
    stats_by_word = {
        word: (count, entropy)
        for word, count, entropy in collect_sorted_tuples(entropies)
    }
    assert stats_by_word["か"] == (4, pytest.approx(math.log(4) - 0.75 * math.log(3)))
