"""The words in this module are synthetic test data and intentionally misspelled."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm.pivots import (
    GRAM_BUCKETS,
    PivotalPrefixes,
    Spellings,
    select_disjoint_bigrams,
)
from groundswell.llm.spelling import (
    generate_candidate_pairs,
    group_spelling_variants,
    extract_letter_runs,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)

GRAM_FREQUENCIES = [
    np.random.default_rng(seed).integers(0, 9, GRAM_BUCKETS) for seed in range(4)
]


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(occurrences):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and len(word) >= 5 and n >= 3
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word in sorted(counts)
    ]


def make_occurrences(spark, words):
    return table(spark, [(word,) for word in words], "word string")


@given(
    st.dictionaries(st.integers(0, 12), st.integers(0, 50), min_size=5, max_size=7),
    st.integers(1, 3),
)
def test_selects_minimum_cost_disjoint_bigrams(costs, count):
    (selected,) = select_disjoint_bigrams(
        np.array([list(costs)]), np.array([list(costs.values())]), count
    ).tolist()
    disjoint_subsets = [
        subset
        for subset in combinations(sorted(costs), count)
        if all(b - a >= 2 for a, b in pairwise(subset))
    ]
    assert tuple(selected) in disjoint_subsets
    assert sum(map(costs.get, selected)) == min(
        sum(map(costs.get, subset)) for subset in disjoint_subsets
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab🙂", min_size=4, max_size=14),
    st.integers(1, 6),
    st.sampled_from(range(len(GRAM_FREQUENCIES))),
)
def test_pivotal_prefix_filter_retains_all_single_edit_pairs(
    word, zones, frequency_index
):
    splits = [
        (word[:position], word[position + skip :])
        for position in range(len(word) + 1)
        for skip in (0, 1)
    ]
    words = [
        word,
        *({head + char + tail for head, tail in splits for char in "ab🙂c"} - {word}),
    ]
    prefixes = PivotalPrefixes(
        Spellings.of(pa.array(words)), GRAM_FREQUENCIES[frequency_index], zones
    )
    pivots_by_word = defaultdict(set)
    prefixes_by_word = defaultdict(set)
    for signatures_by_word, batches in (
        (pivots_by_word, prefixes.pivot_signatures()),
        (prefixes_by_word, prefixes.prefix_signatures()),
    ):
        for word_index, signature in (
            pair for batch in batches for pair in zip(*batch, strict=True)
        ):
            signatures_by_word[word_index].add(signature)
    for variant_index in range(1, len(words)):
        for left, right in ((0, variant_index), (variant_index, 0)):
            assert (
                prefixes.last_ranks[left] > prefixes.last_ranks[right]
                or pivots_by_word[left] & prefixes_by_word[right]
            )


@pytest.mark.parametrize("zones", [1, 3])
def test_dense_vocabulary_matches_brute_force(spark, zones):
    rng = random.Random(zones)
    vocabulary = [
        "".join(rng.choices("aé漢🙂", [6, 4, 1, 1], k=rng.randint(4, 9)))
        for _ in range(900)
    ]
    words = [
        word for word in vocabulary for _ in range(rng.choice([1, 3, 3, 6, 12, 30]))
    ]
    expected = brute_force_variants(words)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert (
        collect_sorted_tuples(
            group_spelling_variants(
                make_occurrences(spark, words).repartition(3), zones=zones
            )
        )
        == expected
    )


def test_long_common_prefix_does_not_cause_quadratic_candidate_pairs(spark):
    rng = random.Random(5)
    words = {
        "x" * 30 + "".join(rng.choices("abcdefghijklmnopqrstuvw", k=6))
        for _ in range(2000)
    }
    assert generate_candidate_pairs(
        make_occurrences(spark, words), zones=3
    ).count() < 10 * len(words)


def test_handles_nulls_ties_duplicates_long_words_and_conflicting_columns(spark):
    long_word = "ab" * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        "COLOR color-color7 " * 2,
        "colou colou_colou",
        "colon " * 6,
        "Éclat " * 3,
        "éclat " * 6,
    ]
    rows = [
        *enumerate(texts),
        *[(None, f"{long_word} {long_word} {long_word}a " + "filler " * 50_000)] * 3,
    ]
    words_df = extract_letter_runs(
        with_conflicting_columns(make_documents(spark, rows), "word", "run")
    )
    assert collect_sorted_tuples(
        group_spelling_variants(
            with_conflicting_columns(words_df, "n", "form", "root", "source")
        )
    ) == [
        (long_word, None, long_word, 6, 1, None),
        (long_word + "a", long_word, long_word, 3, 1, 6),
        ("colon", None, "colon", 6, 2, None),
        ("color", None, "color", 6, 2, None),
        ("colou", "colon", "colon", 3, 2, 6),
        ("filler", None, "filler", 150_000, 0, None),
        ("Éclat", "éclat", "éclat", 3, 1, 6),
        ("éclat", None, "éclat", 6, 1, None),
    ]


def test_null_or_empty_input_returns_no_rows_and_invalid_dominance_is_rejected(spark):
    assert group_spelling_variants(make_occurrences(spark, [None] * 3)).count() == 0
    assert (
        group_spelling_variants(extract_letter_runs(make_documents(spark, []))).count()
        == 0
    )
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(make_occurrences(spark, []), dominance=1)


def test_extract_letter_runs_skips_short_runs_and_lowercases_only_ascii(spark):
    docs_df = make_documents(
        spark, [(1, "Four FIVES ÉCOLES Édit IMPLICIT ab1cde"), (2, None)]
    )
    assert sorted(
        collect_sorted_tuples(extract_letter_runs(docs_df, min_length=5), "word")
    ) == [("fives",), ("implicit",), ("Écoles",)]
