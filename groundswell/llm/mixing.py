"""Mix the sources of a corpus to target weights by Pareto order sampling.

Rosén, "On Sampling with Probability Proportional to Size", 1997: rank the units by random odds divided by
their inclusion odds, and select a fixed-size sample of the lowest ranks.

A source with a sampling rate of 1.4 contributes every document once, plus a sample for the remaining 0.4.
A fixed sample size gives a stable word count only if the documents have similar lengths, so sampling is
stratified by power-of-two size class. Strata are sampled from longest to shortest, and each sample size
compensates for the word count error of the previous strata.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    left,
    length,
    lit,
    ln,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from groundswell.llm.arrays import is_run_start
from groundswell.llm.words import count_words
from groundswell.plans.ordered import with_position
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import materialize

# The source wrapped in a struct, so that the join key is never null.
_SOURCE_KEY = "origin"
_STRATUM_KEY = [_SOURCE_KEY, "size_class"]
# Histogram bins per unit of ln(rank), chosen so that a bin holds at most a thousandth of a stratum.
_NUM_RANK_BINS = 256
_CUTOFF_FIELDS = {
    "size_class": pa.int32(),
    "last_bin": pa.int64(),
    "from_last_bin": pa.int64(),
}


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    priority: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document needed for each ``source`` to match its ``weight``.

    The mix has ``share`` times the word count of ``docs``. A source's ``target`` is capped at ``max_copies``
    times its ``source_size``, and the excess is redistributed to the other sources by weight.

    Returns one row per input row, with ``source``, ``source_size``, ``target``, ``copies``, ``doc_id``, a row
    ``fingerprint``, its ``size`` in words, the words ``taken``, and the ``inclusion`` probability of one extra
    copy beyond those that every document of the source gets. Within a size class, that probability is
    proportional to the ``priority`` column, or to document size by default. For a given ``seed``, the result
    does not depend on row order or partitioning.

    A null source is treated like any other, and sources without a positive weight are excluded from the mix.
    Null and blank texts have size 0, and long texts are not truncated. Documents with no words, or without a
    positive finite priority, are never sampled. Duplicate rows are counted separately and tie in rank. Other
    columns are ignored, and empty input returns no rows. The text column is never shuffled.
    """
    if not 0 <= share < math.inf or max_copies < 1:
        raise ValueError("share cannot be negative, and max_copies must be at least 1")
    priority_col = (
        col(priority).cast("double") if priority else lit(None).cast("double")
    )
    doc_sizes_df = materialize(
        docs.select(
            "doc_id",
            _build_source_key(),
            _fingerprint(),
            count_words("text").alias("size"),
            priority_col.alias("priority"),
        )
    )
    doc_sizes_df = (
        doc_sizes_df
        if priority
        else doc_sizes_df.withColumn("priority", col("size").cast("double"))
    )
    targets_df = materialize(
        _compute_source_targets(doc_sizes_df, weights, share, max_copies)
    )
    ranked_df = materialize(
        _with_pareto_ranks(
            _with_inclusion_probability(doc_sizes_df.join(targets_df, _SOURCE_KEY)),
            seed,
        )
    )

    with_cutoffs_df = ranked_df.join(
        materialize(_compute_sample_cutoffs(ranked_df)), _STRATUM_KEY, "left"
    )
    in_boundary_bin = col("bin").eqNullSafe(col("last_bin")) & col("bin").isNotNull()
    position_in_bin = row_number().over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("rank", "fingerprint", "doc_id")
    )
    non_boundary_df = with_cutoffs_df.filter(~in_boundary_bin).withColumn(
        "is_drawn", col("bin") < col("last_bin")
    )
    boundary_df = with_cutoffs_df.filter(in_boundary_bin).withColumn(
        "is_drawn", position_in_bin <= col("from_last_bin")
    )
    copies = col("certain") + when(col("is_drawn"), 1).otherwise(0)
    return non_boundary_df.unionByName(boundary_df).select(
        "doc_id",
        f"{_SOURCE_KEY}.source",
        "fingerprint",
        "size",
        "source_size",
        "target",
        "inclusion",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` as ``mix`` specifies, numbered from 1 in ``copy``.

    Rows with the same id, source and text are deduplicated and their copies summed. An existing ``copy``
    column is replaced.
    """
    join_key = struct("doc_id", "fingerprint").alias("identity")
    copy_counts_df = (
        mix.filter(col("copies") > 0)
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_df = docs.select(
        struct("doc_id", _fingerprint()).alias("identity"), struct("*").alias("row")
    )
    return (
        first_per_key(keyed_df, ["identity"], ["identity"])
        .join(copy_counts_df, "identity")
        .select("row", explode(sequence(lit(1), "copies")).alias("copy"))
        .select(col("row").withField("copy", col("copy")).alias("row"))
        .select("row.*")
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    is_null = col("source").isNull()
    source_prefix = struct(
        is_null.alias("is_null"), left("source", lit(2)).alias("initial")
    )
    numbered_df = with_position(
        docs.select("source").distinct(),
        [],
        [is_null, "source"],
        source_prefix,
        "number",
    )
    weight = get(
        lit([float(value) for value in pattern]),
        ((col("number") - 1) % len(pattern)).cast("int"),
    )
    return numbered_df.select("source", weight.alias("weight"))


def compute_sample_size(
    num_docs: int,
    num_words: int,
    expected_size: float,
    words_needed: float,
    shorter_doc_words: int,
) -> int:
    """Return how many documents to sample from a stratum of ``num_docs`` documents and ``num_words`` words.

    The result deviates from ``expected_size`` only as needed to avoid exceeding ``words_needed``, or leaving
    a shortfall larger than the ``shorter_doc_words`` available in the remaining strata.
    """
    mean_words = num_words / num_docs
    min_size = (words_needed - shorter_doc_words) / mean_words
    max_size = words_needed / mean_words
    clamped_size = min(max(min(expected_size, max_size), min_size, 0), num_docs)
    return min(
        math.floor(clamped_size),
        math.ceil(clamped_size),
        key=lambda n: (max(n - max_size, min_size - n, 0), abs(n - clamped_size)),
    )


def _build_source_key() -> Column:
    return struct(col("source").cast("string").alias("source")).alias(_SOURCE_KEY)


def _fingerprint() -> Column:
    return xxhash64("doc_id", "source", "text").alias("fingerprint")


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count.

    Uses water-filling: the words per unit of weight increase as sources reach their cap, and iteration
    stops when no additional source is capped.
    """
    weights = (
        weights.filter(_is_finite_positive("weight"))
        .groupBy(_build_source_key())
        .agg(F.sum("weight").cast("double").alias("w"))
    )
    sources_df = (
        doc_sizes_df.groupBy(_SOURCE_KEY)
        .agg(F.sum("size").alias("source_size"))
        .join(weights, _SOURCE_KEY, "left")
    )
    sources_df = materialize(sources_df.fillna(0, "w"))
    weight = col("w")
    max_words = max_copies * col("source_size")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = words_per_weight * weight > max_words
        num_capped, remaining_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            share * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.select(
                _SOURCE_KEY,
                "source_size",
                least(words_per_weight * weight, max_words).alias("target"),
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _with_inclusion_probability(docs: DataFrame) -> DataFrame:
    """Add each document's guaranteed copies (``certain``) and the ``inclusion`` probability of an extra copy.

    An extra copy with probability 1 is counted in ``certain``.
    """
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    priority = when(
        (col("size") > 0) & _is_finite_positive("priority"), col("priority")
    )
    docs = docs.withColumns({"size_class": length(F.bin("size")), "priority": priority})
    # Cast to single precision to mask rounding differences caused by summation order.
    weighted_mean_priority = try_divide(
        F.sum(col("priority") * col("size")), F.sum("size")
    ).cast("float")
    strata_df = materialize(
        docs.groupBy(*_STRATUM_KEY).agg(weighted_mean_priority.alias("usual_priority"))
    )
    inclusion = try_divide(
        (sampling_rate - floor(sampling_rate)) * col("priority"), "usual_priority"
    )
    return (
        docs.join(strata_df, _STRATUM_KEY, "left")
        .withColumn("inclusion", least(coalesce(inclusion, lit(0.0)), lit(1.0)))
        .withColumn("certain", floor(sampling_rate) + floor("inclusion"))
        .drop("priority", "usual_priority")
    )


def _with_pareto_ranks(docs: DataFrame, seed: int) -> DataFrame:
    """Add the Pareto ``rank`` and its ``bin`` for documents with an inclusion probability strictly between 0 and 1."""
    uniform = (shiftrightunsigned(xxhash64("fingerprint", lit(seed)), 12) + 0.5) / 2**52
    inclusion = col("inclusion")
    rank = when(
        (inclusion > 0) & (inclusion < 1),
        (uniform / (1 - uniform)) / (inclusion / (1 - inclusion)),
    )
    return docs.withColumn("rank", rank).withColumn(
        "bin", floor(ln("rank") * _NUM_RANK_BINS)
    )


def _compute_sample_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Compute each stratum's cutoff: the ``last_bin`` sampled and how many documents to take ``from_last_bin``."""

    def compute_group_cutoffs(bins: pa.Table) -> pa.Table:
        words_needed = bins["target"][0].as_py() - int(
            bins["certain_words"].to_numpy().sum()
        )
        eligible_bins = bins.drop_null().sort_by(
            [("size_class", "descending"), ("bin", "ascending")]
        )
        cutoffs = pa.Table.from_pylist(
            _compute_source_cutoffs(eligible_bins, words_needed),
            pa.schema(_CUTOFF_FIELDS),
        )
        return cutoffs.append_column(_SOURCE_KEY, bins[_SOURCE_KEY][: len(cutoffs)])

    # Sum integer parts per million so that the result does not depend on summation order.
    inclusion_ppm = ceil(col("inclusion") * 1e6)
    histogram_df = ranked_df.groupBy(*_STRATUM_KEY, "bin", "target").agg(
        count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum(col("certain") * col("size")).alias("certain_words"),
        (F.sum(inclusion_ppm) / 1e6).alias("expected_documents"),
        (F.sum(inclusion_ppm * col("size")) / 1e6).alias("expected_words"),
    )
    schema = f"size_class int, last_bin long, from_last_bin long, {_SOURCE_KEY} struct<source: string>"
    return histogram_df.groupBy(_SOURCE_KEY).applyInArrow(compute_group_cutoffs, schema)


def _compute_source_cutoffs(bins: pa.Table, words_needed: float) -> list[dict]:
    """Compute the cutoffs for one source. ``bins`` must be sorted by descending size class, then ascending rank."""
    size_classes, doc_counts, word_counts = (
        bins[name].to_numpy() for name in ("size_class", "documents", "words")
    )
    expected_documents = bins["expected_documents"].to_numpy()
    expected_words = bins["expected_words"].to_numpy()
    stratum_starts = np.flatnonzero(is_run_start(size_classes)).tolist()
    cutoffs = []
    for start, end in zip(stratum_starts, [*stratum_starts[1:], len(bins)]):
        cum_docs, cum_words = (
            np.cumulative_sum(counts[start:end], include_initial=True)
            for counts in (doc_counts, word_counts)
        )
        expected_size = (
            expected_documents[start:end].sum()
            * words_needed
            / expected_words[start:].sum()
        )
        sample_size = compute_sample_size(
            cum_docs[-1],
            cum_words[-1],
            expected_size,
            words_needed,
            word_counts[end:].sum(),
        )
        words_needed -= np.interp(sample_size, cum_docs, cum_words)
        last_index = int(np.searchsorted(cum_docs[1:], sample_size))
        cutoffs.append(
            dict(
                zip(
                    _CUTOFF_FIELDS,
                    (
                        size_classes[start],
                        bins["bin"][start + last_index].as_py(),
                        sample_size - cum_docs[last_index],
                    ),
                )
            )
        )
    return cutoffs


def _is_finite_positive(column: str) -> Column:
    return (col(column) > 0) & (col(column) < math.inf)
