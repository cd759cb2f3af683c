import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_benchmark_overlap,
)
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window):
    words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split(item)
        size = min(window, len(item))
        patterns = (
            {tuple(item[start : start + size]) for start in range(len(item) - size + 1)}
            if size
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + size]) in patterns:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


def overlap_of(row):
    hit_positions = [
        position
        for span in row["hit_spans"]
        for position in range(span["start"], span["end"])
    ]
    return row["n_words"], hit_positions, row["item_ids"]


@given(
    st.lists(st.integers(0, 2), min_size=6),
    st.lists(st.integers(0, 3), max_size=400),
    st.integers(1, 6),
)
def test_wu_manber_finds_all_occurrences(source, text, length):
    starts = np.arange(len(source) - length + 1)
    matcher = WuManber(np.array(source), starts, length)
    matches = set(
        zip(
            *(array.tolist() for array in matcher.search(np.array(text, np.int64))),
            strict=True,
        )
    )
    assert matches == {
        (position, matcher.pattern_of[start])
        for start in starts
        for position in range(len(text))
        if text[position : position + length] == source[start : start + length]
    }


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_overlap_matches_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(1)
    items = [(i, random_text(rng, rng.choice([3, 5, 6, 20]), 4)) for i in range(30)]
    items += [(30 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    items += [
        (None, "without an id"),
        (3, "Same id, other TEXT"),
        (99, items[0][1]),
        items[1],
    ]
    texts = [random_text(rng, rng.randrange(60), 5) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "WITHOUT an-id!",
        "the same id; other text",
        "without an",
        "id",
    ]
    overlap_df = find_benchmark_overlap(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, items),
        5,
        "text",
        shard_bytes,
    )
    expected = {
        doc_id: brute_force_overlap(text, items, 5) for doc_id, text in enumerate(texts)
    }
    assert {
        row["doc_id"]: overlap_of(row) for row in collect_dicts(overlap_df)
    } == expected
    assert (
        20
        < sum(bool(hit_positions) for _, hit_positions, _ in expected.values())
        < len(texts)
    )


def test_finds_overlap_at_end_of_long_text(spark):
    rng = random.Random(2)
    item = random_text(rng, 12)
    docs = make_documents(
        spark, [(1, f"{random_text(rng, 400_000)} {item}"), (2, item.rsplit(" ", 3)[0])]
    )
    rows = collect_dicts(
        find_benchmark_overlap(docs, make_benchmark(spark, [(7, item)]))
        .drop("text")
        .orderBy("doc_id")
    )
    assert list(map(overlap_of, rows)) == [
        (400_012, list(range(400_000, 400_012)), ["7"]),
        (9, [], []),
    ]


def test_preserves_clean_rows_with_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a leaked answer"),
        (2, "clean"),
        (2, "clean"),
        (None, "clean"),
        (None, "Leaked answer"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "row", "hit_spans", "item_ids", "n_words"
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark(spark, [(1, "leaked answer")]), "bytes", "doc_id"
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    assert collect_sorted_tuples(
        find_benchmark_overlap(docs, benchmark_df).filter("doc_id = 1"),
        "n_words",
        "item_ids",
    ) == [(3, ["1"])]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_benchmark_overlap(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    (row,) = collect_dicts(
        find_benchmark_overlap(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        )
    )
    assert overlap_of(row) == (2, [], [])
