"""Readers for a deployment's input tables, each stored at ``<data_dir>/<table_name>.parquet``."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundswell import schemas
from groundswell.functions.text import Lexicon, normalize
from groundswell.operators.validation import require_columns

INPUT_SCHEMAS = {
    "posts": schemas.DELIVERY_SCHEMA,
    "feed_frames": schemas.FRAME_SCHEMA,
    "post_messages": schemas.MESSAGE_SCHEMA,
    "count_records": schemas.COUNT_RECORD_SCHEMA,
    "alert_records": schemas.ALERT_RECORD_SCHEMA,
    "metric_samples": schemas.METRIC_SAMPLE_SCHEMA,
    "processing_times": schemas.PROCESSING_TIME_SCHEMA,
    "scrape_configs": schemas.SCRAPE_CONFIG_SCHEMA,
    "stop_words": schemas.STOP_WORD_SCHEMA,
}

# Stop words are embedded in query plans, so a larger list is rejected as a misconfiguration.
MAX_STOP_WORDS = 50_000


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_parquet_checked(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with ``schema``, failing fast if any column other than an optional post field is missing."""
    optional_columns = (
        set(schemas.POST_SCHEMA.names) - set(schemas.REQUIRED_POST_FIELDS)
        if "uri" in schema.names
        else set()
    )
    require_columns(
        spark.read.parquet(path),
        [name for name in schema.names if name not in optional_columns],
    )
    return spark.read.schema(schema).parquet(path)


def load_lexicon(stop_words: DataFrame) -> Lexicon:
    """Build a lexicon from a DataFrame of (word, language) rows."""
    rows = (
        stop_words.select("language", normalize("word"))
        .dropna()
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list can have at most {MAX_STOP_WORDS} entries")
    words_by_language = defaultdict(set)
    for language, word in rows:
        words_by_language[language].add(word)
    return Lexicon(
        {language: frozenset(words) for language, words in words_by_language.items()}
    )
