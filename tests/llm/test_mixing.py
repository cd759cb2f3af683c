import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, shiftrightunsigned, xxhash64

from groundswell.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    repeat_documents,
    compute_sample_size,
)
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns


def make_corpus(spark, rows):
    return table(spark, rows, "doc_id long, source string, text string")


def make_weights(spark, **weights):
    return table(spark, weights.items(), "source string, weight double")


def compute_expected_targets(sizes, weights, share=1.0, max_copies=3):
    targets, remaining_budget, pending_sources = (
        {},
        share * sum(sizes.values()),
        {name for name in sizes if weights.get(name)},
    )
    while pending_sources:
        proportional = {
            name: remaining_budget
            * weights[name]
            / sum(map(weights.get, pending_sources))
            for name in pending_sources
        }
        capped = {
            name: max_copies * sizes[name]
            for name in proportional
            if proportional[name] > max_copies * sizes[name]
        }
        targets |= capped or proportional
        remaining_budget -= sum(capped.values())
        pending_sources -= set(targets)
    return dict.fromkeys(sizes, 0.0) | targets


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices("abcde", [1, 8, 30, 60, 5], k=4000)
    return make_corpus(
        spark,
        [
            (i, name, "w " * int(rng.lognormvariate(4, 1.3)))
            for i, name in enumerate(sources)
        ],
    )


def test_sources_reach_targets_using_full_copies_and_pareto_sampling(spark, skewed):
    weights = {"a": 5, "b": 2.5, "c": 5, "d": 1}
    mix_df = mix_sources(skewed, make_weights(spark, **weights), seed=7)
    rows = collect_dicts(
        mix_df.withColumn(
            "bits", shiftrightunsigned(xxhash64("fingerprint", lit(7)), 12)
        )
    )
    sizes = sum_by_source(rows, "size")
    sampled_sizes = sum_by_source(rows, "taken")
    targets = compute_expected_targets(sizes, weights)
    assert [targets[name] / sizes[name] for name in "abe"] == [3, 3, 0]
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in rows} == sizes
    assert sampled_sizes == pytest.approx(targets, rel=0.002)

    strata = defaultdict(list)
    for row in rows:
        extra_copies = row["copies"] - int(row["target"] / row["source_size"])
        if 0 < row["inclusion"] < 1:
            uniform = (row["bits"] + 0.5) / 2**52
            rank = uniform / (1 - uniform) * (1 - row["inclusion"]) / row["inclusion"]
            strata[row["source"], row["size"].bit_length()].append(
                (rank, extra_copies, row["inclusion"])
            )
        else:
            assert extra_copies == row["inclusion"]
    for stratum in strata.values():
        sampled = [extra_copies for _, extra_copies, _ in sorted(stratum)]
        assert sampled == [1] * sum(sampled) + [0] * (len(sampled) - sum(sampled))
    _, sampled, inclusion_probs = zip(*max(strata.values(), key=len), strict=True)
    assert len(set(inclusion_probs)) > 10 and sum(sampled) == pytest.approx(
        sum(inclusion_probs), rel=0.15
    )
    assert_same_rows(
        mix_sources(skewed.repartition(7), make_weights(spark, **weights), seed=7),
        mix_df,
    )


def test_sampling_rate_is_proportional_to_priority(spark):
    priority_expr = "array(1, 3, 6, 0, NULL, double('nan'))[id % 6] AS worth"
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'a' AS source", "'two words' AS text", priority_expr
    )
    mix_df = mix_sources(docs, make_weights(spark, a=1), share=1.2, priority="worth")
    rates = dict(
        collect_sorted_tuples(mix_df.groupBy(col("doc_id") % 6).agg(avg("copies") - 1))
    )
    assert rates == pytest.approx(
        {0: 0.12, 1: 0.36, 2: 0.72, 3: 0, 4: 0, 5: 0}, abs=0.03
    )
    assert mix_df.agg(F.sum("copies")).first()[0] == 10_800


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [(doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "é", "same three words")] * 50 + [
        (70, "Z", "long " * 200_000),
        (71, "a", None),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, rows),
        "size",
        "origin",
        "rank",
        "copy",
        "row",
        "target",
        "fingerprint",
    )
    assert collect_sorted_tuples(assign_cyclic_weights(docs, (5, 2, 1))) == [
        (None, 5.0),
        ("Z", 5.0),
        ("a", 2.0),
        ("é", 1.0),
    ]

    mix_df = mix_sources(
        docs,
        table(
            spark, [(None, 1.0), ("é", 1.0), ("a", 1.0)], "source string, weight double"
        ),
        0.0012,
    )
    mix_rows = collect_dicts(mix_df)
    assert sum_by_source(mix_rows, "size") == {None: 9, "é": 150, "Z": 200_000, "a": 0}
    assert sum_by_source(mix_rows, "taken") == {None: 27, "é": 213, "Z": 0, "a": 0}
    assert Counter(row["copies"] for row in mix_rows if row["source"] == "é") == {
        1: 29,
        2: 21,
    }

    repeated_df = repeat_documents(docs, mix_df)
    assert repeated_df.columns == docs.columns
    assert collect_sorted_tuples(repeated_df.filter("source = 'é'"), "copy") == [
        (i,) for i in range(1, 72)
    ]
    assert collect_sorted_tuples(
        repeated_df.filter("source IS NULL"), "doc_id", "text"
    ) == sorted([*enumerate(EDGE_CASE_TEXTS)] * 3)


def test_empty_input_returns_no_rows_and_negative_share_raises(spark):
    empty_df = make_corpus(spark, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).count() == 0
    with pytest.raises(ValueError, match="share"):
        mix_sources(empty_df, make_weights(spark), share=-1)


@pytest.mark.parametrize(
    ("expected", "missing", "words_after", "size"),
    [
        (3.6, 900, 900, 4),
        (3.6, 350, 900, 3),
        (3.4, 390, 20, 4),
        (3.4, 340, 0, 3),
        (-1, -50, 9, 0),
        (12, 1200, 0, 10),
    ],
)
def test_sample_size_follows_expected_size_unless_shorter_documents_cannot_compensate(
    expected, missing, words_after, size
):
    assert compute_sample_size(10, 1000, expected, missing, words_after) == size
