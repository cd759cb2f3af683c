import math
import random
from collections import Counter
from functools import reduce

import pytest

from groundswell.llm.language import (
    CharNgramHasher,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import make_documents, table, with_conflicting_columns

# Synthetic languages, each defined by a set of syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["ak", "ol", "im", "ut"],
    "cc": ["жи", "ло", "ση", "語"],
}


def make_labelled_texts(spark, rows):
    return table(spark, rows, "lang string, text string")


def generate_text(rng, language, count):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (language, generate_text(rng, language, 30))
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [(None, "unlabelled"), ("aa", None), ("aa", "")]
    return train_language_model(
        with_conflicting_columns(
            make_labelled_texts(spark, rows), "language", "cell", "count"
        )
    )


def test_classifies_unseen_texts_case_insensitively(spark, model):
    rng = random.Random(11)
    rows = [
        (language, generate_text(rng, language, 4).upper())
        for language in SYLLABLES
        for _ in range(20)
    ]
    predictions = collect_sorted_tuples(
        identify_languages(make_labelled_texts(spark, rows), model), "lang", "lang_pred"
    )
    assert predictions == sorted((language, language) for language, _ in rows)


def test_score_is_naive_bayes_posterior(spark):
    training_rows = [("x", "abab"), ("x", "b, b"), ("y", "aab")]
    hasher = CharNgramHasher((2,), 16)
    x_counts = Counter(" a|ab|ba|ab|b | b|b | b|b ".split("|"))
    y_counts = Counter(" a|aa|ab|b ".split("|"))
    joint_x, joint_y, joint_unknown = (
        prior
        * math.prod(
            (counts[ngram] + 1) / (counts.total() + 2**16)
            for ngram in (" a", "ab", "b ")
        )
        for counts, prior in ((x_counts, 2 / 3), (y_counts, 1 / 3), (Counter(), 0.01))
    )
    bigram_model = train_language_model(
        make_labelled_texts(spark, training_rows), grams=hasher, smoothing=1
    )
    row = identify_languages(make_documents(spark, [(1, "AB")]), bigram_model).first()
    assert (row.lang_pred, row.score) == (
        "x",
        pytest.approx(joint_x / (joint_x + joint_y + joint_unknown), rel=1e-4),
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(12)
    text = f"{generate_text(rng, 'aa', 80_000)} {generate_text(rng, 'bb', 160_000)}"
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 🙂"),
        (4, "kalomi"),
        (4, "kalomi"),
        (None, "жило"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "score", "lang_pred", "row"
    )
    assert (
        collect_sorted_tuples(
            identify_languages(docs, model).filter("doc_id < 4"), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, "жило"),
        (4, "kalomi"),
        (4, "kalomi"),
    ]


def test_text_in_unknown_language_is_filtered_out(spark, model):
    docs = make_documents(
        spark, [(1, "שפה שהמודל לא ראה מעולם"), (2, "xqz wvvy prrgh jjxd qqwz")]
    )
    assert all(
        score < 0.1
        for (score,) in collect_sorted_tuples(identify_languages(docs, model), "score")
    )
    assert filter_by_language_score(docs, model).count() == 0


def test_tied_prediction_is_resolved_alphabetically_and_filtered_out(spark):
    ambiguous_df = make_labelled_texts(spark, [("zz", "same"), ("yy", "same")])
    tied_model = train_language_model(ambiguous_df)
    predictions = collect_sorted_tuples(
        identify_languages(ambiguous_df, tied_model), "lang_pred", "score"
    )
    assert predictions == [("yy", pytest.approx(0.5, abs=1e-6))] * 2
    assert filter_by_language_score(ambiguous_df, tied_model).count() == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(make_labelled_texts(spark, []))
    assert collect_sorted_tuples(
        identify_languages(make_documents(spark, [(1, "a")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(make_documents(spark, []), empty_model).count() == 0


def test_hashed_ngrams_of_all_lengths_match_reference_naive_bayes(spark):
    def hash_ngrams(text):
        code_points = list(map(ord, f" {text} "))
        ngrams = (
            code_points[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(code_points) - size + 1)
        )
        return [
            reduce(
                lambda acc, code_point: (acc + code_point) * 0x9E3779B1 % 2**32,
                ngram,
                1,
            )
            >> 16
            for ngram in ngrams
        ]

    rng = random.Random(12)
    rows = [
        (language, generate_text(rng, language, 5))
        for language in rng.choices(list(SYLLABLES), k=12)
    ]
    counts = {
        language: Counter(
            b for label, text in rows if label == language for b in hash_ngrams(text)
        )
        for language in SYLLABLES
    }

    def predict(text):
        joint = {None: 0.01 * 2 ** (-4 * len(hash_ngrams(text)))}
        for language, bucket_counts in counts.items():
            likelihoods = [
                ((bucket_counts[bucket] + 0.1) / (bucket_counts.total() + 6553.6))
                ** 0.25
                for bucket in hash_ngrams(text)
            ]
            joint[language] = (
                math.prod(likelihoods)
                * sum(label == language for label, _ in rows)
                / len(rows)
            )
        best = max(counts, key=joint.get)
        return best, pytest.approx(joint[best] / sum(joint.values()), rel=1e-4)

    texts = ["ka", "akalo", "tu ut", "жиka", "zzz"]
    predictions_df = identify_languages(
        make_documents(spark, enumerate(texts)),
        train_language_model(make_labelled_texts(spark, rows)),
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        (i, *predict(text)) for i, text in enumerate(texts)
    ]
