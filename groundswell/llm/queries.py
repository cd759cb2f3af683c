"""Queries that run each corpus operator with its default settings on the tables in a data directory."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from groundswell.llm.decontamination import find_benchmark_overlap
from groundswell.llm.hamming import find_hamming_neighbours, binarize_vector
from groundswell.llm.jaccard import near_duplicate_groups
from groundswell.llm.language import identify_languages, train_language_model
from groundswell.llm.mixing import assign_cyclic_weights, mix_sources
from groundswell.llm.packing import pack_documents
from groundswell.llm.pseudonyms import pseudonymize
from groundswell.llm.quality import score_quality, train_quality_model
from groundswell.llm.secrets import (
    NOVEL_KIND,
    PATTERN_KINDS,
    find_secrets,
    learn_identifier_dictionary,
)
from groundswell.llm.site_style import extract_main_text
from groundswell.llm.substrings import remove_repeated_passages
from groundswell.sources.inputs import input_path

PSEUDONYM_SECRET_CONF = "spark.groundswell.pseudonym.secret"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# This key is public and offers no protection. It only allows trying out the jobs before a real key is configured.
_DEMO_PSEUDONYM_KEY = "groundswell trial key, not a secret"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    overlaps = find_benchmark_overlap(
        _read_document_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of one of five folds from training."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _is_in_fold(0, of=5)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on 4-word shingles."""
    return near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and summarize the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, data_dir), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 100."""
    codes = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), binarize_vector("embedding").alias("code")
    )
    return find_hamming_neighbours(codes.filter(col("id") % 100 == 0), codes, k=10)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials in each document by kind, and list each full match as ``kind:start:end``."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_document_texts(spark, data_dir)
    return find_secrets(
        docs, learn_identifier_dictionary(docs), whole_matches=True
    ).select(
        "doc_id",
        *map(count_findings, PATTERN_KINDS),
        sha2(
            format_findings(
                F.filter("secrets", lambda finding: finding["kind"] != NOVEL_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each chunk."""
    return pack_with_default_tokenizer(_read_document_texts(spark, data_dir)).drop(
        "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    pseudonymized = pseudonymize(
        _read_document_texts(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("pii_spans").cast("long").alias("n_replaced")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), share=1.0, max_copies=3
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` using the tokenizer in ``tokenizer_dir`` (or ``$TOKENIZER_DIR``), with a checksum per chunk."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path, END_OF_DOCUMENT_ID, capacity=4096).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from the session config. Spark redacts it from logs because the config name contains "secret"."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if key is None:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
        key = _DEMO_PSEUDONYM_KEY
    return key.encode()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
