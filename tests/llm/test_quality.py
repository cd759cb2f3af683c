import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from groundswell.llm.quality import (
    FtrlOptimizer,
    extract_hashed_ngrams,
    score_quality,
    train_quality_model,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def generate_word_order_text(rng, is_ordered):
    """Generate ordered or random text. Both classes share a unigram distribution and differ only in word order."""
    start = rng.randrange(20)
    word_ids = [
        (start + offset) % 20 if is_ordered else rng.randrange(20)
        for offset in range(30)
    ]
    return " ".join(f"w{word_id:02}" for word_id in word_ids)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(3)
    return [
        (doc_id, generate_word_order_text(rng, doc_id % 2)) for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_quality_model(
        make_documents(spark, examples),
        make_labels(spark, [(n, n % 2) for n in range(300)]),
    )


def test_ftrl_update_matches_hand_computed_values():
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.25, l2=0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1, 0.2]), 1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.1], [0.25, 0, 0.01]]))
    assert optimizer.weights(*state) == pytest.approx([1 / 6, 0, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-1 / 6))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) / 6
    )


def test_features_are_independent_of_batching():
    texts = ["b b a", "a", "", "a b"]
    offsets, features, values = extract_hashed_ngrams(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        _, expected_features, expected_values = extract_hashed_ngrams(pa.array([text]))
        assert np.array_equal(
            features[start:end], expected_features
        ) and np.array_equal(values[start:end], expected_values)


def test_model_learns_word_order_and_generalizes_to_held_out_texts(
    spark, examples, model
):
    scores = collect_sorted_tuples(
        score_quality(make_documents(spark, examples[300:]), model), "doc_id", "score"
    )
    assert np.mean([(score > 0.5) == doc_id % 2 for doc_id, score in scores]) >= 0.97


def test_row_order_duplicates_and_null_labels_do_not_change_model(
    spark, examples, model
):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*examples[::-1], *examples[:9], (None, "no id")]),
        "label",
        "turn",
    )
    labels_df = make_labels(
        spark,
        [*((n, n % 2) for n in [*range(300), 4]), (301, None), (None, 1), (9999, 0)],
    )
    retrained_model = train_quality_model(
        docs_df.repartition(5), with_conflicting_columns(labels_df, "text", "label")
    )
    assert retrained_model.weights == pytest.approx(model.weights)


def test_edge_case_rows_get_valid_probabilities(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")]
    scores = collect_sorted_tuples(
        score_quality(
            with_conflicting_columns(make_documents(spark, rows), "score"), model
        ),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] == dict(scores)[2]


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(4)
    text = " ".join(
        [generate_word_order_text(rng, False) for _ in range(100)]
        + [generate_word_order_text(rng, True)] * 10_000
    )
    assert score_quality(make_documents(spark, [(1, text)]), model).first().score > 0.5


def test_untrained_model_scores_one_half(spark):
    untrained_model = train_quality_model(
        make_documents(spark, []), make_labels(spark, [])
    )
    assert collect_sorted_tuples(
        score_quality(make_documents(spark, [(1, "a b")]), untrained_model), "score"
    ) == [(0.5,)]
    assert score_quality(make_documents(spark, []), untrained_model).count() == 0


def test_scores_match_sequential_ftrl_reference(spark, examples):
    docs_df = make_documents(spark, examples[:30])
    z = Counter()
    n = Counter()

    def compute_weight(feature):
        thresholded_z = math.copysign(max(abs(z[feature]) - 0.01, 0), z[feature])
        return -thresholded_z / (0.05 + math.sqrt(n[feature]) + 0.01)

    def featurize_and_score(text):
        _, features, values = (
            array.tolist() for array in extract_hashed_ngrams(pa.array([text]))
        )
        vector = list(zip(features, values, strict=True))
        return vector, 1 / (
            1
            + math.exp(
                -sum(compute_weight(feature) * value for feature, value in vector)
            )
        )

    for _, doc_id, text in (
        collect_sorted_tuples(
            docs_df.selectExpr("xxhash64(doc_id, text)", "*").toDF("turn", "id", "text")
        )
        * 2
    ):
        vector, score = featurize_and_score(text)
        for feature, value in vector:
            gradient = (score - doc_id % 2) * value
            z[feature] += gradient - (
                math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature])
            ) * compute_weight(feature)
            n[feature] += gradient**2

    trained_model = train_quality_model(
        docs_df,
        make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(30)]),
        passes=2,
    )
    scores = collect_sorted_tuples(
        score_quality(make_documents(spark, examples[30:40]), trained_model),
        "doc_id",
        "score",
    )
    assert scores == [
        (doc_id, pytest.approx(featurize_and_score(text)[1], rel=1e-4))
        for doc_id, text in examples[30:40]
    ]
