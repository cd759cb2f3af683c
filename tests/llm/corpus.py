"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Covers texts with no words, unusual whitespace and multibyte (2-4 byte) UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "...",
    "x",
    "É é İ ς 🙂 漢字",
    "nul\x00byte",
    "a" * 100,
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with those an operator uses internally."""
    return df.withColumns(
        {name: lit("the caller's own") for name in (*names, "dotted.name")}
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, count, vocab_size))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace up to ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), min(num_replacements, len(words))):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)
