"""Identify languages by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from groundswell.llm.arrays import segment_sums
from groundswell.llm.tasks import (
    broadcast,
    limit_arrow_batch_size,
    struct_array,
    rebatch_by_text_size,
    make_text_udf,
    sanitize_text,
    expand_struct,
)
from groundswell.llm.words import make_translation_table

UNDETERMINED_LANGUAGE = "und"

# The language-by-bucket matrix is collected to the driver and broadcast, so its size is capped.
MAX_MATRIX_CELLS = 1 << 24

_UNKNOWN_LANGUAGE_PRIOR = 0.01

_LETTER_ALPHABET = make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalpha())
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams after lowercasing and collapsing each run of ASCII non-letters to one space."""

    lengths: tuple[int, ...] = (1, 2, 3, 4)
    bucket_bits: int = 16

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, offsets)`` per n-gram length, where text ``t`` has ``buckets[offsets[t] : offsets[t + 1]]``.

        An n-gram that would run past the end of its text maps to the sentinel bucket ``2 ** bucket_bits``.
        """
        lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        padded = [
            f" {text.translate(_LETTER_ALPHABET).decode()} " for text in lowercased
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, padded)])
        is_space = code_points == ord(" ")
        is_extra_space = is_space & np.roll(is_space, 1)
        is_extra_space[offsets[:-1]] = False
        code_points = code_points[~is_extra_space]
        offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)

        hashes = np.ones(len(code_points), np.uint32)
        for length in range(1, max(self.lengths) + 1):
            last_code_points = code_points[length - 1 :]
            hashes[: len(last_code_points)] += last_code_points
            hashes *= _HASH_MULTIPLIER
            if length in self.lengths:
                buckets = (hashes >> (32 - self.bucket_bits)).astype(np.intp)
                for distance_from_end in range(1, length):
                    buckets[
                        np.maximum(offsets[1:] - distance_from_end, offsets[:-1])
                    ] = (1 << self.bucket_bits)
                yield buckets, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Multinomial naive Bayes language classifier.

    ``log_likelihoods`` has one column per hash bucket, plus a final column of zeros for the sentinel bucket.
    It has one row per language, plus a final row with a uniform distribution for unknown languages.
    """

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return struct_array(
                lang_pred=[UNDETERMINED_LANGUAGE] * len(texts),
                score=np.zeros(len(texts)),
            )
        log_likelihood_sums = np.zeros((len(self.log_priors), len(texts)))
        for buckets, offsets in self.grams.of(texts):
            log_likelihood_sums += [
                segment_sums(row.take(buckets), offsets) for row in self.log_likelihoods
            ]
        # Every n-gram length covers the same characters, so average the log-likelihoods to avoid overcounting.
        log_joint = (
            log_likelihood_sums / len(self.grams.lengths) + self.log_priors[:, None]
        )
        posterior = np.exp(
            log_joint[:-1].max(axis=0) - np.logaddexp.reduce(log_joint, axis=0)
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint[:-1].argmax(axis=0)),
                UNDETERMINED_LANGUAGE,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a language classifier on the full text of every row whose ``language`` is not null.

    Each task pre-aggregates n-gram counts into one array per language, so the data shuffled and collected
    does not grow with the amount of text. Duplicate rows are counted each time. If no text is labelled,
    the model has no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select(
        col(language).cast("string").alias("language"), sanitize_text(text)
    ).dropna()
    num_buckets = 1 << grams.bucket_bits
    doc_counts = dict(
        labelled_df.groupBy("language")
        .count()
        .take(MAX_MATRIX_CELLS // num_buckets + 1)
    )
    if len(doc_counts) * num_buckets > MAX_MATRIX_CELLS:
        raise ValueError(
            f"over {MAX_MATRIX_CELLS // num_buckets} languages need fewer than {grams.bucket_bits} bucket bits"
        )
    languages = tuple(sorted(doc_counts))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in rebatch_by_text_size(
            input_batch.sort_by("language") for input_batch in batches
        ):
            for lang in batch["language"].unique():
                for buckets, _ in grams.of(
                    batch["text"].filter(pc.equal(batch["language"], lang))
                ):
                    counts_by_language[lang.as_py()] += np.bincount(
                        buckets, minlength=num_buckets + 1
                    )
        for lang, bucket_counts in counts_by_language.items():
            nonzero_buckets = np.flatnonzero(bucket_counts[:num_buckets])
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * num_buckets + nonzero_buckets,
                    "count": bucket_counts[nonzero_buckets],
                }
            )

    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, count long")
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages) + 1, num_buckets), smoothing, np.float64)
    counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [
            *(doc_counts[lang] / sum(doc_counts.values()) for lang in languages),
            _UNKNOWN_LANGUAGE_PRIOR,
        ]
    )
    return LanguageModel(
        grams, languages, log_priors, np.pad(log_likelihoods, [(0, 0), (0, 1)])
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    The score is near 0 for text that resembles none of the model's languages. Text that is null or has no
    letters gets ``und`` and 0, as does all text if the model has no languages. Ties go to the first language
    in sorted order. Rows are classified independently, without a shuffle. Existing ``lang_pred`` and
    ``score`` columns are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = broadcast(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return expand_struct(docs, predict_udf(sanitize_text(text)))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at least ``min_score`` for one of the model's languages."""
    scored_df = identify_languages(
        docs.select(struct("*").alias("row"), sanitize_text(text)), model
    )
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED_LANGUAGE) & (col("score") >= min_score)
    ).select("row.*")
