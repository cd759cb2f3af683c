import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm.automaton import SuffixAutomaton
from groundswell.llm.substrings import remove_repeated_passages
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force_deduplicate(texts, window_size):
    seen_windows, cleaned_rows = set(), []
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        cleaned_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        cleaned_rows.append(
            (doc_id, len(words), len(removed_positions), cleaned_text.decode())
        )
        seen_windows.update(windows)
    return cleaned_rows


@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_are_longest_matches_in_earlier_sources(
    passages, text, source_limit
):
    def longest_match_length(end):
        starts = (
            start
            for start in range(end)
            if any(text[start:end] in passage for passage in passages[:source_limit])
        )
        return end - next(starts, end)

    statistics = SuffixAutomaton(enumerate(passages)).matching_statistics(
        text, source_limit
    )
    assert list(statistics) == [
        longest_match_length(end + 1) for end in range(len(text))
    ]


@pytest.mark.parametrize(
    "min_words, broadcast_tiles", [(13, 3000), (13, 0), (5, 10), (1, 3)]
)
def test_removal_matches_brute_force_for_any_broadcast_limit(
    spark, min_words, broadcast_tiles
):
    rng = random.Random(7)
    passage = random_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "echo " * 90,
        "echo " * 13,
        passage.upper(),
        passage.replace(" ", "\n\t"),
    ]
    texts += [
        f"{random_text(rng, rng.randrange(70))} {replace_random_words(rng, passage, rng.randrange(12))}"
        for _ in range(40)
    ]
    texts += [random_text(rng, rng.randrange(120), 2) for _ in range(60)]
    rng.shuffle(texts)
    docs_df = make_documents(spark, enumerate(texts)).repartition(4)
    cleaned_df = remove_repeated_passages(
        docs_df, min_words, broadcast_tiles=broadcast_tiles
    )
    assert collect_sorted_tuples(
        cleaned_df, *RESULT_COLUMNS
    ) == brute_force_deduplicate(texts, min_words)


def test_long_duplicate_passage_is_removed_as_single_maximal_span(spark):
    long_text = random_text(random.Random(8), 120_000)
    cleaned_df = remove_repeated_passages(
        make_documents(spark, [(2, f"before {long_text} after"), (1, long_text)])
    )
    first, second = collect_dicts(cleaned_df.orderBy("doc_id"))
    assert (first["text"], first["removed_spans"]) == (long_text, [])
    assert (second["text"], second["removed_spans"]) == (
        "before after",
        [{"start": 1, "end": 120_001}],
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (-4, "a b c"),
        (-4, "a b c"),
        (None, "a b c x y"),
        (2, "a b x y"),
        (2, "z b c"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "source", "tile", "own", "n_words", "result"
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, 2), *RESULT_COLUMNS
    ) == [
        (None, 5, 0, "a b c x y"),
        (-4, 3, 0, "a b c"),
        (-4, 3, 0, "a b c"),
        (2, 3, 2, "z"),
        (2, 4, 2, "x y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
