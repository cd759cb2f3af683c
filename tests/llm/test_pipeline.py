"""End-to-end tests of the corpus pipeline on synthetic cases. The key, email address and credentials are fake."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from groundswell.llm.packing import assemble_sequences
from groundswell.llm.queries import PSEUDONYM_SECRET_CONF
from groundswell.plans.reuse import materialize
from groundswell.session import CHECKPOINT_DIR_KEY, session_settings
from groundswell.sources.inputs import input_path
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = random_text(random.Random(20), 30)
EMAIL_ADDRESS = "someone@mail.example.com"
CREDENTIALS = f"🙂 password = hunter22; token: {'0123456789abcdef' * 2}xyz"


@pytest.fixture(autouse=True)
def key(spark):
    with session_settings(
        spark, {PSEUDONYM_SECRET_CONF: "a key made up for the tests"}
    ):
        yield


@pytest.fixture
def data_dir(spark, tmp_path):
    table(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def collect_stage_outputs(spark, docs, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return outputs


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_dir):
    rng = random.Random(21)
    original_text = random_text(rng, 200)
    duplicate_text = random_text(rng, 40)
    texts = [
        (1, original_text),
        (2, original_text.upper()),
        (3, replace_random_words(rng, original_text, 2)),
        (4, f"{random_text(rng, 80)} {BENCHMARK_TEXT} {random_text(rng, 80)}"),
        (5, f"{random_text(rng, 20)} {EMAIL_ADDRESS} {CREDENTIALS}"),
        (6, None),
        (7, ""),
        (8, "12 345 !"),
        (9, random_text(rng, 100_000)),
        (10, duplicate_text),
        (10, duplicate_text),
        (None, random_text(rng, 20)),
    ]
    rows = [
        (doc_id, text, None if doc_id == 5 else "en", None, text and len(text) or None)
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA),
        "row",
        "score",
        "component_id",
        "hit_spans",
        "pii_spans",
        "ids",
    )
    *filtered_dfs, pieces_df = collect_stage_outputs(spark, docs, data_dir).values()

    assert all(output.dtypes == docs.dtypes for output in filtered_dfs)
    assert [
        [doc_id for (doc_id,) in collect_sorted_tuples(output, "doc_id")]
        for output in filtered_dfs
    ] == [
        [None, 1, 2, 3, 4, 5, 9, 10, 10],
        [None, 1, 4, 5, 9, 10, 10],
        [None, 1, 5, 9, 10, 10],
        [None, 1, 5, 9, 10, 10],
    ]
    assert_same_rows(
        filtered_dfs[-1].filter("doc_id != 5"), docs.filter("doc_id IN (1, 9, 10)")
    )
    ((text, n_chars),) = collect_sorted_tuples(
        filtered_dfs[-1].filter("doc_id = 5"), "text", "n_chars"
    )
    assert EMAIL_ADDRESS not in text and len(text) == n_chars
    assert text.endswith(f"🙂 password = {'*' * 8}; token: {'*' * 35}")
    assert collect_sorted_tuples(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_tuples(filtered_dfs[-1], "doc_id")

    docs.write.parquet(input_path(data_dir, "documents"))
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])
    (new_checkpoint,) = set(checkpoint_dir.iterdir()) - existing_checkpoints
    assert_same_rows(spark.read.parquet(str(new_checkpoint)), filtered_dfs[-1])
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/sequences"),
        assemble_sequences(pieces_df, pad_id=0),
    )


def test_warns_and_keeps_documents_when_no_language_labels_exist(spark, data_dir):
    docs = table(
        spark,
        [
            (1, "words", None, None, 5),
            (2, "1 2", None, None, 3),
            (3, None, None, None, None),
        ],
        DOCUMENT_SCHEMA,
    )
    with pytest.warns(UserWarning, match="no document has a language"):
        assert collect_sorted_tuples(
            corpus_pipeline.identify_language(spark, docs, data_dir), "doc_id"
        ) == [(1,)]


def test_cli_exits_without_pseudonym_secret(spark, data_dir):
    spark.conf.unset(PSEUDONYM_SECRET_CONF)
    with pytest.raises(SystemExit):
        corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])


@pytest.mark.filterwarnings("ignore:no document has a language")
def test_all_stages_handle_empty_input(spark, data_dir):
    assert not any(
        output.count()
        for output in collect_stage_outputs(
            spark, table(spark, [], DOCUMENT_SCHEMA), data_dir
        ).values()
    )
