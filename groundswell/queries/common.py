"""Default settings and input loaders for the predefined queries."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from groundswell.functions.text import Lexicon
from groundswell.operators.posts import dedupe_posts
from groundswell.operators.terms import with_keyword_terms
from groundswell.settings import HOUR, MINUTE, Period, TrendRules, Windows
from groundswell.sources.inputs import load_lexicon, read_input

# The week that the standard reports cover.
WEEK = Period(datetime(2024, 3, 4, tzinfo=UTC), datetime(2024, 3, 11, tzinfo=UTC))

RULES = TrendRules(observed_from=WEEK.start)

# Tags, mentions and per-language counts are sparser than keywords, so they use longer windows.
HOURLY_RULES = replace(RULES, windows=Windows(HOUR, 15 * MINUTE))


def load_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored posts, deduplicated to one complete post per URI."""
    return dedupe_posts(read_input(spark, data_dir, "posts"))


def load_stored_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return load_lexicon(read_input(spark, data_dir, "stop_words"))


def load_keyword_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored posts with their keywords in ``terms``."""
    return with_keyword_terms(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )
