import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm.arrays import distinct_rows, expand_ranges, segment_sums
from groundswell.llm.tasks import batch_by_weight, iter_weighted_slices
from groundswell.llm.words import WHITESPACE_TABLE, Words

TEXTS_STRATEGY = st.lists(st.text("ab \t\n\x00é🙂", max_size=60), max_size=6)


@given(TEXTS_STRATEGY)
def test_word_split_matches_builtin_split(texts):
    words = Words.split(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    expected = [text.encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.encode() for word in words.strings().to_pylist()] == sum(expected, [])


@given(st.lists(st.text("a\x00", min_size=1, max_size=40), min_size=1, max_size=30))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = (
        Words.split(pa.array([" ".join(words)]), WHITESPACE_TABLE).hashes().tolist()
    )
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@given(st.lists(st.integers(0, 15), max_size=30))
def test_batches_cover_all_items_and_only_singletons_exceed_weight_limit(weights):
    sliced_batches = [
        weights[batch_slice]
        for batch_slice in iter_weighted_slices(np.array(weights), 10)
    ]
    for batches in (sliced_batches, list(batch_by_weight(weights, int, 10))):
        assert sum(batches, []) == weights
        assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)


def test_ragged_arrays_support_empty_rows():
    range_indices, values = expand_ranges(np.array([5, 0, 9]), np.array([2, 0, 1]))
    assert (range_indices.tolist(), values.tolist()) == ([0, 0, 2], [5, 6, 9])
    assert segment_sums(
        np.array([1.0, 2.0, 4.0]), np.array([0, 0, 2, 3, 3])
    ).tolist() == [0, 3, 4, 0]
    rows = distinct_rows(np.array([2, 1, 2, 1]), np.array([0, 3, 0, 1]))
    assert np.transpose(rows).tolist() == [[1, 1], [1, 3], [2, 0]]
