"""Vocabulary reports: spelling variants, collocations and stop word candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    count_distinct,
    desc,
    inline_outer,
    struct,
    substring_index,
    when,
)

from groundswell.functions.text import Lexicon
from groundswell.functions.times import floor_time
from groundswell.operators.counts import KEYWORD
from groundswell.operators.terms import explode_terms, with_phrase_terms, with_spellings
from groundswell.plans.joins import join_summary
from groundswell.plans.ranking import top_k
from groundswell.plans.reuse import materialize, materialize_in_small_tasks
from groundswell.settings import HOUR


def build_keyword_dictionary(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each normalized keyword with its usage counts, spelling statistics and first and last seen times.

    A single pass counts all occurrences by spelling, and each post's distinct keywords by author.
    """
    is_spelling = col("spelling").isNotNull()
    count = col("count")
    keyword_spelling_pairs = arrays_zip(
        concat("keywords", array_distinct("keywords")), "spellings"
    )
    return (
        with_spellings(posts, lexicon)
        .select(
            "author_did",
            "created_at",
            inline_outer(keyword_spelling_pairs).alias(KEYWORD, "spelling"),
        )
        .filter(col(KEYWORD).isNotNull())
        .groupBy(
            KEYWORD,
            "spelling",
            when(~is_spelling, col("author_did")).alias("author_did"),
        )
        .agg(
            F.count("*").alias("count"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
        .groupBy(KEYWORD)
        .agg(
            F.sum(when(is_spelling, count)).alias("occurrences"),
            F.sum(when(~is_spelling, count)).alias("posts"),
            F.count("author_did").alias("unique_authors"),
            F.count("spelling").alias("spellings"),
            F.min(when(is_spelling, struct(-count, "spelling")))["spelling"].alias(
                "commonest_spelling"
            ),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def find_collocations(
    posts: DataFrame, lexicon: Lexicon, min_occurrences: int = 5, min_authors: int = 3
) -> DataFrame:
    """Return bigrams with their ``lift``: observed count over the count expected if the words were independent."""
    bigrams = materialize(
        explode_terms(with_phrase_terms(posts, lexicon, [2]), "phrase")
        .groupBy("phrase")
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("author_did").alias("unique_authors"),
        )
    ).withColumns(
        {
            "first_word": substring_index("phrase", " ", 1),
            "second_word": substring_index("phrase", " ", -1),
        }
    )
    frequent = bigrams.filter(
        (col("occurrences") >= min_occurrences) & (col("unique_authors") >= min_authors)
    )
    for word_col in ("first_word", "second_word"):
        frequent = join_summary(
            frequent,
            bigrams.groupBy(word_col).agg(
                F.sum("occurrences").alias(f"{word_col}_total")
            ),
            [word_col],
        )
    total_occurrences = bigrams.agg(F.sum("occurrences")).scalar()
    expected_occurrences = (
        col("first_word_total").cast("double")
        * col("second_word_total")
        / total_occurrences
    )
    return frequent.withColumn(
        "lift", col("occurrences") / expected_occurrences
    ).select(
        "phrase",
        "occurrences",
        "unique_authors",
        "first_word_total",
        "second_word_total",
        "lift",
    )


def find_stop_word_candidates(
    posts: DataFrame, top: int = 50, min_authors: int = 3
) -> DataFrame:
    """Return the ``top`` keywords per ``language``, ranked by the number of distinct hours in which they occur."""
    usage = (
        explode_terms(posts, KEYWORD, once_per_post=True)
        .groupBy("language", KEYWORD)
        .agg(
            count_distinct(floor_time("created_at", HOUR)).alias("active_hours"),
            count_distinct("author_did").alias("unique_authors"),
            F.count("*").alias("posts"),
        )
        .filter(col("unique_authors") >= min_authors)
    )
    order_by = [desc("active_hours"), desc("unique_authors"), KEYWORD]
    return materialize_in_small_tasks(top_k(usage, ["language"], order_by, top))
