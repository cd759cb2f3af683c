"""Tests for the predefined queries, run against the sample tables."""

import hashlib
import html
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from groundswell.llm import queries, sql
from groundswell.session import session_settings
from groundswell.sources.inputs import input_path
from tests.compare import assert_same_table, collect_dicts, collect_sorted_tuples
from tests.llm.test_mixing import compute_expected_targets, sum_by_source
from tests.llm.test_secrets import forms_by_brute_force

SQL_BY_QUERY = {
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.repeated_passage_removal: sql.REPEATED_PASSAGES_SQL,
    queries.hamming_neighbours: sql.HAMMING_NEIGHBOURS_SQL,
}


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(input_path(data_dir, table_name))
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{input_path(sample_dir, table_name)}'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, sample_dir).toArrow(), expected)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir, texts):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = collect_dicts(queries.quality_scores(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows]) >= 0.9
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir, texts):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in texts
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.95
    )


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))
            ).split()
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(sample_dir, "pages", "html").items()
    }
    actual = collect_sorted_tuples(
        queries.page_main_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )


def test_secret_counts_and_digests(spark, sample_dir, texts):
    rows = collect_dicts(queries.secret_findings(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts) and any(
        row["spans"] for row in rows
    )
    for row in rows:
        spans = [
            "{}:{}:{}".format(*span)
            for span in forms_by_brute_force(texts[row["doc_id"]], whole_matches=True)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
        assert set(spans) <= set(row["spans"].split(","))


def test_packed_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_dir, texts
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    rows = collect_dicts(queries.packed_pieces(spark, sample_dir))
    assert all(
        row["ids_crc32"]
        == zlib.crc32(token_ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]])
        for row in rows
    )

    def sum_contiguous_lengths(group_col, offset_col):
        lengths = defaultdict(int)
        for row in sorted(rows, key=lambda row: row[offset_col]):
            assert row[offset_col] == lengths[row[group_col]]
            lengths[row[group_col]] += row["length"]
        return lengths

    assert sum_contiguous_lengths("doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    sequence_lengths = list(sum_contiguous_lengths("sequence_id", "offset").values())
    assert max(sequence_lengths) <= 4096 and np.mean(sequence_lengths) >= 0.97 * 4096


def test_pseudonymization_changes_only_documents_with_pii(spark, sample_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b"
    )
    with session_settings(
        spark, {queries.PSEUDONYM_SECRET_CONF: "a key made up for the test"}
    ):
        rows = collect_dicts(queries.pseudonymized_documents(spark, sample_dir))
    assert len(rows) == len(texts) and any(row["n_replaced"] for row in rows)
    for row in rows:
        pii_values = pii_pattern.findall(texts[row["doc_id"]])
        assert not any(value in row["text"] for value in pii_values)
        assert pii_values or (row["text"], row["n_replaced"]) == (
            texts[row["doc_id"]],
            0,
        )


def test_missing_pseudonym_key_warns(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.get_pseudonym_key(spark)


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir, texts):
    rows = collect_dicts(queries.source_mix(spark, sample_dir))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    sizes = sum_by_source(rows, "size")
    sampled_sizes = sum_by_source(rows, "taken")
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in rows if row["source"] == source) / 2
        )
