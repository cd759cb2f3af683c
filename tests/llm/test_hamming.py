import numpy as np
import pytest

from groundswell.llm.hamming import MultiIndex, find_hamming_neighbours, binarize_vector
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns

RESULT_COLUMNS = ("query_id", "rank", "distance", "neighbour_id")


def make_codes(spark, rows):
    return table(spark, rows, "id long, code binary")


def brute_force_nearest_neighbours(query, matrix, k):
    distances = np.bitwise_count(matrix ^ query).sum(axis=1, dtype=np.int64)
    return [(distances[row], row) for row in np.argsort(distances, kind="stable")[:k]]


def make_clustered_codes(count, width):
    """Generate binary codes: a third identical, a third clustered around another code, and the rest random."""
    rng = np.random.default_rng(9)
    matrix = rng.integers(0, 256, (count, width), np.uint8)
    matrix[::3] = matrix[0]
    matrix[1::3] = matrix[-1] ^ np.packbits(
        rng.random((len(matrix[1::3]), 8 * width)) < 0.03, axis=1
    )
    return matrix


@pytest.mark.parametrize(
    "count, width, k",
    [(1, 8, 3), (7, 1, 10), (600, 8, 10), (15_000, 8, 5), (15_000, 5, 1)],
)
def test_multi_index_matches_brute_force(count, width, k):
    matrix = make_clustered_codes(count, width)
    queries = np.vstack([matrix[:12], ~matrix[:3]])
    query_indices, ids, distances = MultiIndex(np.arange(count), matrix, k).search(
        queries
    )
    for i, query in enumerate(queries):
        neighbours = list(
            zip(distances[query_indices == i], ids[query_indices == i], strict=True)
        )
        assert neighbours == brute_force_nearest_neighbours(query, matrix, k)


def test_sharded_search_returns_exact_ranks_with_ties_broken_by_id(spark):
    matrix = make_clustered_codes(900, 8)
    codes_df = make_codes(spark, [(i, code.tobytes()) for i, code in enumerate(matrix)])
    neighbours_df = find_hamming_neighbours(
        codes_df.filter("id % 20 = 0"), codes_df, k=4, shard_rows=250, block_queries=10
    )
    assert collect_sorted_tuples(neighbours_df, *RESULT_COLUMNS) == [
        (query_id, rank, *neighbour)
        for query_id in range(0, 900, 20)
        for rank, neighbour in enumerate(
            brute_force_nearest_neighbours(matrix[query_id], matrix, 4), 1
        )
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\x07"),
        (2, b"\x03"),
        (3, None),
        (4, b""),
        (None, b"\x00"),
    ]
    codes_df = with_conflicting_columns(
        make_codes(spark, rows), "distance", "shard", "block", "rank"
    )
    assert collect_sorted_tuples(
        find_hamming_neighbours(codes_df, codes_df), *RESULT_COLUMNS
    ) == [(1, 1, 0, 1), (1, 2, 2, 2), (2, 1, 0, 2), (2, 2, 2, 1)]


def test_empty_input_returns_no_rows_and_short_codes_are_padded(spark):
    codes_df = make_codes(spark, [(1, b"ab")])
    empty_df = make_codes(spark, [])
    assert (
        find_hamming_neighbours(codes_df, empty_df).count()
        == find_hamming_neighbours(empty_df, codes_df).count()
        == 0
    )
    assert collect_sorted_tuples(
        find_hamming_neighbours(codes_df, make_codes(spark, [(2, b"a")])), "distance"
    ) == [(ord("b").bit_count(),)]


def test_binarize_vector_sets_bits_only_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 0.0, 0.0, 2.0],
        None,
        [],
        [0.5],
    ]
    vectors_df = table(spark, enumerate(vectors), "id long, vector array<float>")
    codes_df = vectors_df.select("id", binarize_vector("vector").alias("code"))
    assert collect_sorted_tuples(codes_df) == [
        (0, b"\x84\x80"),
        (1, None),
        (2, None),
        (3, b"\x80"),
    ]
