"""Unsupervised word segmentation for scripts that are written without spaces.

Branching entropy is low inside a word, where the next character is predictable, and high at word boundaries (Jin
and Tanaka-Ishii, "Unsupervised Segmentation of Chinese Text by Use of Branching Entropy", 2006). Substrings with
high enough entropy on both sides form the initial vocabulary. Clauses are then segmented at minimum total cost
and word counts are re-estimated from the result, which prunes unused fragments and chance combinations.

All steps run on deduplicated clauses, and vocabulary lookups are joins, so the vocabulary can be any size.
"""

import sys
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    least,
    length,
    lit,
    ln,
    md5,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from groundswell.functions.text import WORD_CHAR_PATTERN, strip_links_and_mentions
from groundswell.plans.reuse import (
    materialize,
    materialize_and_measure,
    use_small_tasks,
)
from groundswell.schemas import DOUBLE, LONG, STRING, STRING_ARRAY, record

# Pickle this module by value so that executors can run the Viterbi search without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kana and common Han characters, restricted to those that are valid in tokens.
CLAUSE_PATTERN = (
    rf"[[\x{{3040}}-\x{{30FF}}\x{{4E00}}-\x{{9FFF}}]&&{WORD_CHAR_PATTERN}]+"
)

VOCABULARY_SCHEMA = record(word=STRING, uses=LONG, cost=DOUBLE)

# Fallback cost of an out-of-vocabulary character, so every clause can be segmented. It exceeds any word's cost.
UNKNOWN_COST = 64.0


def extract_clauses(posts: DataFrame) -> DataFrame:
    """Return ``uri``, ``clause_position`` and ``clause`` for each run of unspaced script outside links and mentions."""
    matches = posexplode_outer(
        regexp_extract_all(strip_links_and_mentions("text"), lit(CLAUSE_PATTERN), 0)
    ).alias("index", "clause")
    clauses = posts.select("uri", matches).dropna(subset="clause")
    return clauses.select(
        "uri", (col("index") + 1).cast("long").alias("clause_position"), "clause"
    )


def learn_vocabulary(
    occurrences: DataFrame,
    longest_word: int = 12,
    min_entropy: float = 1.0,
    rounds: int = 2,
) -> DataFrame:
    """Learn a vocabulary from the ``clause`` column: each ``word``, its count (``uses``) and its ``cost`` per use.

    Words have at most ``longest_word`` characters, and multi-character words need ``min_entropy`` nats on both sides.
    Clauses are weighted by 1 + floor(log2(count)), so that heavily duplicated text does not become a single word.
    """
    if longest_word < 1 or rounds < 0:
        raise ValueError(
            "longest_word must be at least 1, and rounds cannot be negative"
        )
    clauses = materialize(
        occurrences.groupBy("clause").agg(length(F.bin(count("*"))).alias("weight"))
    )
    is_word = (length("word") == 1) | (col("entropy") >= min_entropy)
    with use_small_tasks(clauses.sparkSession):
        vocabulary = _with_word_costs(
            compute_branching_entropies(clauses, longest_word).filter(is_word)
        )
    for _ in range(rounds):
        used_words = _with_segmented_words(clauses, vocabulary, longest_word).select(
            explode("words").alias("word"), "weight"
        )
        vocabulary = _with_word_costs(
            used_words.groupBy("word").agg(F.sum("weight").alias("uses"))
        )
    return vocabulary


def segment_clauses(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``words``, the minimum-cost segmentation of ``clause``. Each distinct clause is segmented only once."""
    longest_word = vocabulary.agg(F.max(length("word"))).first()[0] or 1
    segmentations = materialize(
        _with_segmented_words(
            materialize(occurrences.select("clause").distinct()),
            vocabulary,
            longest_word,
        )
    )
    return occurrences.join(segmentations, "clause").select(
        *occurrences.columns, "words"
    )


def with_segmented_text(posts: DataFrame, segmented_clauses: DataFrame) -> DataFrame:
    """Rewrite each post's ``text`` with spaces between the words of its ``segmented_clauses``.

    Keyword operators then treat those words as tokens. ``posts`` must be unique by ``uri``. Links and mentions
    are stripped from posts that contain clauses.
    """
    spaced_clause = struct("clause_position", array_join("words", " ").alias("words"))
    clauses = segmented_clauses.groupBy("uri").agg(
        sort_array(collect_list(spaced_clause))["words"].alias("_clauses")
    )
    parts = zip_with(
        split(strip_links_and_mentions("text"), CLAUSE_PATTERN),
        "_clauses",
        lambda gap, words: concat_ws(" ", gap, words),
    )
    text = when(col("_clauses").isNull(), col("text")).otherwise(array_join(parts, " "))
    return (
        posts.join(clauses, "uri", "left")
        .withColumn("text", text)
        .select(*posts.columns)
    )


def compute_branching_entropies(clauses: DataFrame, longest_word: int) -> DataFrame:
    """Return each substring (``word``), its weighted count (``uses``) and the lower of its left and right ``entropy``.

    Each clause boundary counts as a distinct neighbour, since any character could have appeared there. Substrings
    are shuffled together with both neighbours, and are only exploded into left and right sides after the shuffles.
    """
    weight = col("weight")
    total_weight = F.sum("weight")
    mean_log_weight = (
        F.sum(when(col("neighbour") != " ", weight * ln(weight)).otherwise(0.0))
        / total_weight
    )
    return (
        _explode_substrings(clauses, longest_word)
        .groupBy("word", "before", "after")
        .agg(total_weight.alias("weight"))
        .repartition("word")
        .select(
            "word",
            "weight",
            posexplode(array("before", "after")).alias("side", "neighbour"),
        )
        .groupBy("word", "side", "neighbour")
        .agg(total_weight.alias("weight"))
        .groupBy("word", "side")
        .agg(
            total_weight.alias("uses"),
            F.round(ln(total_weight) - mean_log_weight, 9).alias("entropy"),
        )
        .groupBy("word")
        .agg(F.max("uses").alias("uses"), F.min("entropy").alias("entropy"))
    )


def viterbi_segment(
    clause: str, lattice: Iterable[tuple[int, int, float]]
) -> list[str]:
    """Return the minimum-cost path through a ``lattice`` of (start, end, cost) edges. Ties favor a longer last word."""
    edges_by_end = [[(end - 1, UNKNOWN_COST)] for end in range(len(clause) + 1)]
    for start, end, cost in lattice:
        edges_by_end[end].append((start, cost))
    best = [(0.0, 0)]
    for edges in edges_by_end[1:]:
        best.append(min((best[start][0] + cost, start) for start, cost in edges))
    words, end = [], len(clause)
    while end:
        _, start = best[end]
        words.append(clause[start:end])
        end = start
    return words[::-1]


def _with_word_costs(counts: DataFrame) -> DataFrame:
    """Add ``cost``: the word's negative log probability, plus one nat per character amortized over its uses."""
    counts, metrics = materialize_and_measure(
        counts.select("word", "uses"), total=F.sum("uses")
    )
    uses = col("uses")
    return counts.withColumn(
        "cost", ln((metrics["total"] or 1) / uses) + length("word") / uses
    )


def _with_segmented_words(
    clauses: DataFrame, vocabulary: DataFrame, longest_word: int
) -> DataFrame:
    def segment_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array, costs: pa.Array
    ) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (texts, starts, ends, costs)))
        segmentations = [
            viterbi_segment(text, zip(*fields) if fields[0] else ())
            for text, *fields in rows
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    matches = _explode_substrings(clauses, longest_word).join(
        vocabulary.select("word", "cost"), "word"
    )
    lattices = matches.groupBy("clause_id").agg(
        collect_list(struct("start", "end", "cost")).alias("lattice")
    )
    # Mark the UDF as nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    words = arrow_udf(segment_batch, STRING_ARRAY).asNondeterministic()(
        "clause", "lattice.start", "lattice.end", "lattice.cost"
    )
    with_lattices = clauses.select("*", _clause_id()).join(
        lattices, "clause_id", "left"
    )
    return with_lattices.select(*clauses.columns, words.alias("words"))


def _explode_substrings(clauses: DataFrame, longest_word: int) -> DataFrame:
    """Return one row per substring (``word``), with its ``start`` and ``end`` offsets and neighbouring characters.

    ``before`` and ``after`` hold the neighbours, or ' ' at a clause boundary.
    """
    start = col("start")
    size = col("size")
    context = col("around")
    padded = concat(lit(" "), "clause", lit(" ")).alias("padded")
    return (
        clauses.select("*", _clause_id(), length("clause").alias("length"), padded)
        .withColumn("start", explode(sequence(lit(0), col("length") - 1)))
        .withColumn("around", substring("padded", start + 1, longest_word + 2))
        .withColumn(
            "size",
            explode(sequence(lit(1), least(col("length") - start, lit(longest_word)))),
        )
        .withColumns({"end": start + size, "word": substring(context, 2, size)})
        .withColumns(
            {
                "before": substring(context, 1, 1),
                "after": substring(context, size + 2, 1),
            }
        )
    )


def _clause_id() -> Column:
    return unhex(md5("clause")).alias("clause_id")
