"""Turn a table of raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. It takes
the full output of the previous stage, and all stages except the last return the ``documents`` schema.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. All stages except
the last pass extra columns through unchanged, regardless of their names; the last ignores them.
"""

import warnings
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from groundswell.llm.decontamination import drop_contaminated
from groundswell.llm.jaccard import drop_near_duplicates
from groundswell.llm.language import (
    LanguageModel,
    filter_by_language_score,
    train_language_model,
)
from groundswell.llm.packing import assemble_sequences
from groundswell.llm.pseudonyms import pseudonymize
from groundswell.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    get_pseudonym_key,
    read_table,
    pack_with_default_tokenizer,
)
from groundswell.llm.secrets import (
    build_compression_dictionary,
    find_secrets,
    mask_secrets,
)
from groundswell.plans.reuse import materialize, short_lived_steps
from groundswell.session import build_session, new_work_dir


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents that confidently match a language of ``model``, trained on their ``lang`` labels by default.

    Texts that are null or contain no letters are dropped. If no row has a ``lang`` there is no training data,
    so all remaining rows are kept and a warning is issued. Duplicate rows are kept or dropped together.
    """
    model = model or train_language_model(docs)
    if model.languages:
        return filter_by_language_score(docs, model)
    warnings.warn(
        "no document has a language to learn from, so all that have a letter are kept",
        stacklevel=2,
    )
    return docs.filter(col("text").rlike(r"\p{L}"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, at a Jaccard threshold of 0.8 on five-word shingles.

    Rows with a null id or no words are kept, as are all rows that share a retained id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and null and empty benchmark items match nothing. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask credentials with asterisks and pseudonymize PII.

    All rows, text lengths and nulls are preserved, and duplicate rows produce the same text.
    The secret scan uses no corpus vocabulary, which saves a pass over the data and errs on the side of masking.
    """
    scanned_df = find_secrets(
        docs.select(struct("*").alias("row"), "text"), build_compression_dictionary()
    )
    redacted_df = pseudonymize(
        scanned_df.select("row", mask_secrets().alias("text")), get_pseudonym_key(spark)
    )
    return redacted_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return chunks of token ids assigned to sequences of 4,096 tokens.

    A null or empty text yields only the end-of-document id. Duplicate rows and null ids are packed normally.
    """
    return pack_with_default_tokenizer(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing intermediate results in the shared checkpoint directory.

    Only the input of the last stage is retained. Earlier results, which still contain PII, are deleted.
    """
    *filter_stages, (_, pii_stage), (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    redacted_path = new_work_dir(spark, "protected-documents")
    with short_lived_steps(spark):
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        pii_stage(spark, docs, sf_dir).write.parquet(redacted_path)
    return final_stage(spark, spark.read.parquet(redacted_path), sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token id that fills a sequence up"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    if spark.conf.get(PSEUDONYM_SECRET_CONF, None) is None:
        parser.error(
            f"set {PSEUDONYM_SECRET_CONF}, or anyone could undo the pseudonyms"
        )
    assemble_sequences(run(spark, args.data), args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
