"""Group misspellings under their most frequent forms, using an exact similarity join on pivotal bigrams."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    greatest,
    is_valid_utf8,
    least,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from groundswell.llm.pivots import (
    GRAM_BUCKETS,
    MIN_WORD_LENGTH,
    PivotalPrefixes,
    Signatures,
    Spellings,
)
from groundswell.llm.tasks import broadcast, eager_shuffle_cleanup, rebatch_by_text_size
from groundswell.plans.graphs import symmetrize_edges, resolve_roots
from groundswell.plans.reuse import materialize

# ASCII letters plus the upper Latin-1 range, which contains the accented letters.
LETTER_PATTERN = "[A-Za-zÀ-ÿ]"


def extract_letter_runs(
    docs: DataFrame, letter_pattern: str = LETTER_PATTERN, min_length: int = 1
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of ``letter_pattern`` in the full ``text``.

    Only A-Z is lowercased. Runs shorter than ``min_length`` and null or empty texts produce no rows.
    Duplicate input rows produce duplicate words.
    """
    run = col("run")
    pattern = lit(f"{letter_pattern}{{{max(min_length, 1)},}}")
    ascii_lowercased = translate(run, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(run) == length(run), lower(run)).otherwise(
        ascii_lowercased
    )
    # With a plain explode, Spark adds a filter for empty arrays that evaluates the regex a second time.
    runs_df = docs.select(
        "doc_id", explode_outer(regexp_extract_all("text", pattern, 0)).alias("run")
    )
    return runs_df.filter(run.isNotNull()).select("doc_id", word.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    zones: int = 3,
) -> DataFrame:
    """Group spelling variants, returning a row per ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    ``n`` is the word's row count, and ``n_near`` is the number of words one inserted, deleted or substituted
    code point away. The most frequent of these neighbours (the smallest on a tie) becomes the word's ``form``
    if it is at least ``dominance`` times as frequent, and ``form_n`` is its count; otherwise both are null.
    ``root`` is the word reached by following ``form`` transitively.

    Null words are dropped, duplicate rows count as separate occurrences, and words are never truncated.
    Other columns are ignored, and empty input returns no rows. ``zones`` is passed to ``find_one_edit_pairs``.
    """
    if min_length < MIN_WORD_LENGTH or dominance <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH}, and dominance above 1"
        )
    with eager_shuffle_cleanup(occurrences.sparkSession):
        counts_df = materialize(
            occurrences.groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        # Filter after materializing, or each predicate is pushed below the aggregation and recomputes every word.
        words_df = counts_df.filter(
            (length("word") >= min_length) & is_valid_utf8("word")
        )
        neighbours_df = symmetrize_edges(
            materialize(find_one_edit_pairs(words_df, zones))
        ).join(words_df.toDF("target", "n"), "target")
        neighbour_stats_df = neighbours_df.groupBy(col("source").alias("word")).agg(
            count("*").alias("n_near"),
            F.min(struct(-col("n"), "target", "n")).alias("best"),
        )
        dominant_form = when(col("best.n") >= dominance * col("n"), col("best"))
        forms_df = materialize(
            words_df.join(neighbour_stats_df, "word", "left")
            .select(
                "word",
                dominant_form["target"].alias("form"),
                "n",
                "n_near",
                dominant_form["n"].alias("form_n"),
            )
            .fillna(0, "n_near")
        )
        roots_df = resolve_roots(
            forms_df.select(col("word").alias("node"), col("form").alias("parent"))
        )
    variants_df = forms_df.join(
        roots_df.select(col("node").alias("word"), "root"), "word"
    )
    return variants_df.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_pairs(words_df: DataFrame, zones: int = 3) -> DataFrame:
    """Return each pair of words at edit distance 1 once, with ``source`` < ``target``. Input words must be distinct.

    Words shorter than four code points have no pivots and are skipped. Increasing ``zones`` produces more
    signatures per word and fewer candidates to verify, without changing the result.
    """
    pairs_df = generate_candidate_pairs(words_df, zones).filter(
        levenshtein("word", "other", 1) == 1
    )
    return (
        pairs_df.select(least("word", "other"), greatest("word", "other"))
        .toDF("source", "target")
        .distinct()
    )


def generate_candidate_pairs(words_df: DataFrame, zones: int) -> DataFrame:
    """Pair each ``word`` with every ``other`` whose prefix contains one of its pivots at a position one edit allows."""
    if zones < 1:
        raise ValueError("a word has at least one zone")
    words_df = words_df.filter(length("word") >= MIN_WORD_LENGTH).select("word")
    frequencies = broadcast(words_df.sparkSession, _count_bigram_frequencies(words_df))

    def build_signatures(
        signature_fn: Callable[[PivotalPrefixes], Iterator[Signatures]],
    ) -> DataFrame:
        def generate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, "word"):
                prefixes = PivotalPrefixes(
                    Spellings.of(batch["word"]), frequencies.value, zones
                )
                for word_indices, hashes in signature_fn(prefixes):
                    columns = [
                        hashes.view(np.int64),
                        batch["word"].take(word_indices),
                        prefixes.last_ranks[word_indices],
                    ]
                    yield pa.record_batch(columns, ["signature", "word", "last_rank"])

        return words_df.mapInArrow(
            generate_batches, "signature long, word string, last_rank long"
        )

    prefixes_df = build_signatures(PivotalPrefixes.prefix_signatures).toDF(
        "signature", "other", "other_rank"
    )
    rank = col("last_rank")
    other_rank = col("other_rank")
    return (
        build_signatures(PivotalPrefixes.pivot_signatures)
        # Force a sort-merge join: both sides have many rows per word, which Spark's size estimate misses.
        .join(prefixes_df.hint("merge"), "signature")
        .filter(
            (rank < other_rank) | ((rank == other_rank) & (col("word") < col("other")))
        )
        .select("word", "other")
    )


def _count_bigram_frequencies(words_df: DataFrame) -> np.ndarray:
    """Return the number of bigram occurrences in ``words_df`` for each bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(GRAM_BUCKETS, np.int64)
        for batch in rebatch_by_text_size(batches, "word"):
            spellings = Spellings.of(batch["word"])
            counts += np.bincount(
                spellings.grams[spellings.gram_places()[1]], minlength=GRAM_BUCKETS
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        words_df.mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(GRAM_BUCKETS, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies
