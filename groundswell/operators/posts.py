"""Validate and deduplicate raw deliveries into posts, and fill in fields that clients omitted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from groundswell.functions.text import (
    Lexicon,
    extract_hashtags,
    language_code,
    extract_mentions,
    tokenize,
)
from groundswell.functions.times import shift
from groundswell.operators.validation import OK, conform_posts
from groundswell.plans.ranking import first_per_key
from groundswell.settings import Lateness

DELIVERY_ORDER = ("ingested_at", "seq")

# Streaming jobs deduplicate on event time as well as uri, so they can evict the state of old posts.
LIVE_DEDUPE_KEY = ("uri", "created_at")

UNDETERMINED_LANGUAGE = "und"
LATE, FUTURE_DATED = "late", "future_dated"


def dedupe_posts(deliveries: DataFrame) -> DataFrame:
    """Return the first valid delivery for each uri, even if it is late or future-dated."""
    return first_per_key(conform_posts(deliveries, "drop"), ["uri"], DELIVERY_ORDER)


def timeliness_status(arrival_col: str, lateness: Lateness) -> Column:
    """Classify each row as 'late', 'future_dated' or 'ok', independently of any other row."""
    return (
        when(col("created_at") < shift(arrival_col, -lateness.late), LATE)
        .when(col("created_at") > shift(arrival_col, lateness.early), FUTURE_DATED)
        .otherwise(OK)
    )


def with_delivery_status(deliveries: DataFrame, lateness: Lateness) -> DataFrame:
    """Conform ``deliveries`` and add ``status``: 'ok' if streaming jobs accept the row, else the rejection reason."""
    status = coalesce("violation", timeliness_status("ingested_at", lateness))
    return conform_posts(deliveries).withColumn("status", status).drop("violation")


def filter_timely_deliveries(deliveries: DataFrame, lateness: Lateness) -> DataFrame:
    """Return the valid deliveries that are neither late nor future-dated. Duplicates are kept."""
    return conform_posts(deliveries, "drop").filter(
        timeliness_status("ingested_at", lateness) == OK
    )


def get_live_posts(deliveries: DataFrame, lateness: Lateness = Lateness()) -> DataFrame:
    """Return the posts that the streaming services use, computed in batch."""
    return first_per_key(
        filter_timely_deliveries(deliveries, lateness), LIVE_DEDUPE_KEY, DELIVERY_ORDER
    )


def with_hashtags(posts: DataFrame) -> DataFrame:
    """Fill ``hashtags`` from the text where none were supplied, and record the source in ``hashtags_origin``."""
    return _fill_array_from_text(posts, "hashtags", extract_hashtags("text"))


def with_mentions(posts: DataFrame) -> DataFrame:
    """Fill ``mentions`` from the text where none were supplied, and record the source in ``mentions_origin``."""
    return _fill_array_from_text(posts, "mentions", extract_mentions("text"))


def with_language(
    posts: DataFrame, lexicon: Lexicon, default_language: str | None = None
) -> DataFrame:
    """Normalize ``language`` to a two-letter code, and set ``language_origin`` to 'supplied', 'detected' or 'unknown'.

    If no usable code was supplied, pick the language with the most distinct stop words in the text, breaking ties
    alphabetically. Fall back to ``default_language`` if the text has no stop words.
    """
    supplied = col("_supplied")
    detected = col("_detected")
    stop_words = F.filter(
        tokenize("text"), lambda token: token.isin(lexicon.all_stop_words)
    )
    origin = when(supplied.isNotNull(), "supplied").when(
        detected.isNotNull(), "detected"
    )
    return (
        posts.withColumn("_supplied", language_code("language"))
        .withColumn("_stop_words", when(supplied.isNull(), stop_words))
        .withColumn("_detected", _detect_language(col("_stop_words"), lexicon))
        .withColumn("language", coalesce(supplied, detected, lit(default_language)))
        .withColumn("language_origin", origin.otherwise("unknown"))
        .drop("_supplied", "_stop_words", "_detected")
    )


def enrich_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fill in hashtags, mentions and language. This needs no shuffle, so it also works on streaming DataFrames."""
    return with_language(with_mentions(with_hashtags(posts)), lexicon).select(
        *posts.columns
    )


def _fill_array_from_text(
    posts: DataFrame, col_name: str, extracted: Column
) -> DataFrame:
    is_supplied = size("_supplied") > 0
    return (
        posts.withColumn("_supplied", F.filter(col_name, lambda element: element != ""))
        .withColumn(col_name, when(is_supplied, col("_supplied")).otherwise(extracted))
        .withColumn(
            f"{col_name}_origin", when(is_supplied, "supplied").otherwise("text")
        )
        .drop("_supplied")
    )


def _detect_language(stop_words: Column, lexicon: Lexicon) -> Column:
    if not lexicon.stop_words:
        return lit(None).cast("string")
    language_scores = [
        struct(
            (-size(array_intersect(lit(sorted(words)), stop_words))).alias(
                "fewer_hits"
            ),
            lit(language).alias("language"),
        )
        for language, words in sorted(lexicon.stop_words.items())
    ]
    return when(size(stop_words) > 0, array_min(array(*language_scores))["language"])
