"""Normalize keywords beyond case folding by mapping rare misspellings to a canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    left,
    levenshtein,
    lit,
    map_from_entries,
    right,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from groundswell.operators.counts import KEYWORD
from groundswell.operators.terms import explode_terms
from groundswell.plans.graphs import resolve_roots
from groundswell.plans.joins import join_summary
from groundswell.plans.reuse import materialize

# A keyword has at most twice this many patterns. Up to this length, each wildcard covers a single code point.
_MAX_WILDCARD_POSITIONS = 32


def build_canonical_forms(
    dictionary: DataFrame, min_length: int = 5, dominance_ratio: float = 10
) -> DataFrame:
    """Map each keyword in ``dictionary`` (see ``vocabulary.build_keyword_dictionary``) to its canonical form.

    Keywords of at least ``min_length`` code points are neighbours if their Levenshtein distance is 1. A keyword's
    ``correction`` is its neighbour with the most posts (ties broken lexicographically), provided that neighbour has
    at least ``dominance_ratio`` times as many posts. Corrections are followed transitively to the
    ``canonical_keyword``, and ``canonical_occurrences`` sums the occurrences of all keywords that resolve to it.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "dominance must be above 1, or corrections could go round in a circle"
        )
    keywords = materialize(dictionary.select(KEYWORD, "posts", "occurrences"))
    corrections = _find_corrections(
        keywords.filter(F.length(KEYWORD) >= min_length), dominance_ratio
    )
    corrected = materialize(keywords.join(corrections, KEYWORD, "left"))
    roots = resolve_roots(
        corrected.select(KEYWORD, "correction").toDF("node", "parent")
    )
    canonical_forms = materialize(
        corrected.join(
            roots.select("node", "root").toDF(KEYWORD, "canonical_keyword"), KEYWORD
        )
    )
    totals = canonical_forms.groupBy("canonical_keyword").agg(
        F.sum("occurrences").alias("canonical_occurrences")
    )
    return join_summary(canonical_forms, totals, ["canonical_keyword"]).select(
        KEYWORD, "posts", "correction", "canonical_keyword", "canonical_occurrences"
    )


def with_canonical_terms(posts: DataFrame, canonical_forms: DataFrame) -> DataFrame:
    """Replace ``terms`` with their canonical forms, leaving unmapped terms unchanged. ``posts`` must be unique by uri."""
    replacements = materialize(
        canonical_forms.dropna(subset="correction").select(KEYWORD, "canonical_keyword")
    )
    matched_terms = explode_terms(
        posts.select("uri", "terms"), KEYWORD, once_per_post=True
    ).join(replacements, KEYWORD)
    replacements_by_post = matched_terms.groupBy("uri").agg(
        map_from_entries(collect_list(struct(*replacements.columns))).alias("_forms")
    )
    terms = transform(
        "terms", lambda term: coalesce(try_element_at("_forms", term), term)
    )
    return (
        posts.join(replacements_by_post, "uri", "left")
        .withColumn("terms", terms)
        .select(*posts.columns)
    )


def _find_corrections(keywords: DataFrame, dominance_ratio: float) -> DataFrame:
    """Return the ``correction`` of each keyword that has one. Only the few frequent keywords are indexed."""
    frequent_patterns = _hash_wildcard_patterns(
        keywords.filter(col("posts") >= dominance_ratio)
    ).toDF("pattern", "correction", "correction_posts")
    is_dominant = col("correction_posts") >= dominance_ratio * col("posts")
    return (
        _hash_wildcard_patterns(keywords)
        .join(materialize(frequent_patterns), "pattern")
        .filter(is_dominant & (levenshtein(KEYWORD, "correction", 1) == 1))
        .groupBy(KEYWORD)
        .agg(
            F.min(struct(-col("correction_posts"), "correction"))["correction"].alias(
                "correction"
            )
        )
    )


def _hash_wildcard_patterns(keywords: DataFrame) -> DataFrame:
    """Hash each keyword with a wildcard at each position, both at its own length and at that length plus one.

    Two keywords at edit distance 1 share a pattern at the length of the longer one. Keywords that share a pattern
    differ only at the wildcard, so the number per pattern is roughly bounded by the alphabet size.
    """
    length = col("length")
    wildcard_index = col("gap")
    num_positions = least(length, lit(_MAX_WILDCARD_POSITIONS))
    prefix_length = floor(wildcard_index * length / num_positions)
    suffix_length = length - floor((wildcard_index + 1) * length / num_positions)
    pattern = xxhash64(
        length,
        wildcard_index,
        left(KEYWORD, prefix_length.cast("int")),
        right(KEYWORD, suffix_length.cast("int")),
    )
    return (
        keywords.withColumn(
            "length", explode(array(F.length(KEYWORD), F.length(KEYWORD) + 1))
        )
        .withColumn("gap", explode(sequence(lit(0), num_positions - 1)))
        .select(pattern.alias("pattern"), KEYWORD, "posts")
    )
