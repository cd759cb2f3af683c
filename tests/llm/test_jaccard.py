import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm import components, jaccard
from groundswell.llm.arrays import mix64
from groundswell.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from groundswell.llm.parity import SizeBands
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)


def brute_force_components(texts, shingle_words, threshold):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[a] != labels[b]
            and len(left & right) >= Fraction(str(threshold)) * len(left | right)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in range(len(texts))
    ]


@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from(["0.5", "0.8", "0.85", "1"]),
)
def test_similar_sets_share_enough_segment_keys_and_sketch_distance_is_lower_bound(
    shared, only_a, only_b, threshold
):
    hashes = mix64(np.arange(1, shared + only_a + only_b + 1, dtype=np.uint64))
    a = hashes[: shared + only_a]
    b = hashes[only_a:]
    bands = SizeBands(Fraction(threshold))
    band = max(len(a), len(b)).bit_length()
    assert (
        np.bitwise_count(bands.sketch(a, band) ^ bands.sketch(b, band)).sum()
        <= only_a + only_b
    )
    is_similar = shared >= bands.threshold * len(hashes)
    assert is_similar == (only_a + only_b <= bands.allowed_difference(len(a) + len(b)))
    if is_similar:
        num_matching_keys = np.count_nonzero(
            bands.segment_keys(a, band) == bands.segment_keys(b, band)
        )
        for size in (len(a), len(b)):
            assert (
                band in bands.of(size)
                and num_matching_keys >= bands.agreements_needed(size, band) >= 1
            )


@pytest.mark.parametrize("shingle_words, threshold", [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_groups_match_brute_force(spark, monkeypatch, shingle_words, threshold):
    monkeypatch.setattr(jaccard, "_BLOCK_BYTES", 50_000)
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "a b", "b a", "A\tB"]
    for size in (3, 8, 30, 64, 70, 130, 250):
        variants = [random_text(rng, size)]
        for _ in range(20):
            variant = replace_random_words(
                rng, rng.choice(variants), rng.randrange(2 + size // 30)
            )
            variants.append(variant + " end" * rng.randrange(3))
        texts += variants
    boilerplate = random_text(rng, 100)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(texts)).repartition(3), shingle_words, threshold
    )
    assert collect_sorted_tuples(groups_df) == brute_force_components(
        texts, shingle_words, threshold
    )


def test_sampled_rounds_preserve_connectivity_of_templated_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_BYTES", 30_000)
    monkeypatch.setattr(jaccard, "_FIRST_EFFORT", 1)
    rng = random.Random(7)
    template = random_text(rng, 150)
    texts = [
        replace_random_words(rng, template, rng.choice([2, 3, 3])) for _ in range(250)
    ]
    expected = brute_force_components(texts, 4, 0.85)
    assert 1 < len({component for *_, component in expected}) < 200
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(make_documents(spark, enumerate(texts)), 4, 0.85)
        )
        == expected
    )


@pytest.mark.parametrize("links_per_shard", [20, 1000])
def test_connected_components_are_independent_of_edge_sharding(
    spark, monkeypatch, links_per_shard
):
    monkeypatch.setattr(components, "_LINKS_PER_SHARD", links_per_shard)
    nodes = random.Random(3).sample(range(-200, 200), 90)
    paths = [nodes[:2], nodes[2:30], nodes[30:]]
    edges_df = table(
        spark,
        [pair for path in paths for pair in itertools.pairwise(path)],
        "source long, target long",
    )
    assert collect_sorted_tuples(
        components.find_connected_components(edges_df)
    ) == sorted((node, min(path)) for path in paths for node in path)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 20),
        make_text("b", 16),
    ]
    groups_df = near_duplicate_groups(make_documents(spark, enumerate(texts)), 1, 0.85)
    assert collect_sorted_tuples(groups_df) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_handles_thousands_of_duplicates_and_long_texts(spark):
    rng = random.Random(6)
    common_text = random_text(rng, 200)
    long_text = random_text(rng, 150_000)
    texts = [
        long_text,
        replace_random_words(rng, long_text, 1000),
        long_text[:400_000],
        *[common_text] * 1000,
    ]
    texts += [replace_random_words(rng, common_text, 1) for _ in range(2000)]
    group_sizes_df = (
        near_duplicate_groups(make_documents(spark, enumerate(texts)))
        .groupBy("component_id")
        .count()
    )
    assert collect_sorted_tuples(group_sizes_df) == [(0, 2), (2, 1), (3, 3000)]


def test_keeps_one_id_per_group_with_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [
        (5, "one"),
        (5, "one"),
        (7, "ONE"),
        (7, "two"),
        (9, "two"),
        (None, "one"),
        (-1, None),
        (-2, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "component_id", "node", "set_id", "n_shingles"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "one"),
        (-2, None),
        (-1, None),
        (5, "one"),
        (5, "one"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0
