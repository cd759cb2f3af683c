import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm import buckets
from groundswell.llm.buckets import pack_entries, plan_range_widths
from groundswell.llm.jaccard import near_duplicate_groups
from groundswell.llm.substrings import remove_repeated_passages
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
)

RECORD_DTYPES = {"key": np.uint64, "place": np.int32}


@given(st.integers(1, 10**10))
def test_shuffle_fan_out_is_bounded(count):
    widths = plan_range_widths(count)
    assert widths[-1] == 1 and len(widths) <= 4
    assert all(
        wider <= 1024 * narrower for wider, narrower in pairwise([count, *widths])
    )
    assert all(wider % narrower == 0 for wider, narrower in pairwise(widths))


@pytest.mark.parametrize("count", [1, 272, 550_000, 55_000_000])
def test_packed_row_count_is_bounded_for_any_bucket_count(count):
    keys = np.random.default_rng(5).integers(1 << 64, size=1 << 17, dtype=np.uint64)
    width = plan_range_widths(count)[0]
    rows = pack_entries(
        {"key": keys, "place": np.arange(len(keys))}, RECORD_DTYPES, count, width
    ).to_pylist()
    positions = [np.frombuffer(row["place"], np.int32) for row in rows]
    assert len(rows) <= 1024 and np.array_equal(
        np.sort(np.concatenate(positions)), np.arange(len(keys))
    )
    assert all(
        (keys[indices] % count // width * width == row["bucket"]).all()
        for row, indices in zip(rows, positions)
    )


@pytest.mark.parametrize(
    ("operator", "outcome"),
    [(near_duplicate_groups, "component_id"), (remove_repeated_passages, "n_removed")],
)
def test_multi_stage_shuffle_does_not_change_results(
    spark, monkeypatch, operator, outcome
):
    rng = random.Random(3)
    originals = [random_text(rng, 300) for _ in range(30)]
    docs = make_documents(
        spark,
        enumerate(
            [
                *originals,
                *(replace_random_words(rng, text, 1) for text in originals),
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    baseline = collect_sorted_tuples(operator(docs), "doc_id", outcome)
    monkeypatch.setattr(buckets, "_FAN_OUT", 5)
    assert collect_sorted_tuples(operator(docs), "doc_id", outcome) == baseline
    assert all(value == doc_id - 30 or value > 200 for doc_id, value in baseline[30:60])
