"""Score text quality with logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013. Shards are trained
in parallel and averaged after each epoch (iterative parameter mixing), as in McDonald et al., "Distributed
Training Strategies for the Structured Perceptron", 2010.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, xxhash64

from groundswell.llm.arrays import is_run_start, mix64, rolling_hashes, segment_sums
from groundswell.llm.tasks import (
    broadcast,
    limit_arrow_batch_size,
    struct_array,
    make_text_udf,
    sanitize_text,
)
from groundswell.llm.words import WHITESPACE_TABLE, Words
from groundswell.plans.reuse import cached, materialize_and_measure

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_EXAMPLES_PER_SHARD = 2500
_MAX_SHAPE_LENGTH = 8

# Maps each byte to its word shape class: uppercase, lowercase or non-ASCII, digit, or the symbol itself.
_BYTE_TO_SHAPE = np.array(
    [
        ord(
            "a"
            if c > "\x7f" or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for c in map(chr, range(256))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with per-feature learning rate ``alpha / (beta + sqrt(n))`` and ``l1``/``l2`` regularization.

    The state has two rows over all features: ``z``, the adjusted gradient sum, and ``n``, the squared gradient sum.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one example. ``features`` must not contain duplicates."""
        z, n = state.take(features, axis=1)
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = updated_n


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        offsets, features, values = extract_hashed_ngrams(texts)
        return pa.array(
            _sigmoid(segment_sums(self.weights[features] * values, offsets))
        )


def extract_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a CSR matrix (row offsets, feature indices, values) with one row per text.

    Features are unigrams and bigrams of words and of word shapes; the shapes let the model generalize to
    unseen words. Each value is ``sqrt(feature count / word count)``. Feature 0 is the bias.
    """
    words = Words.split(texts, WHITESPACE_TABLE)
    word_hashes = words.hashes()
    shape_hashes = _hash_word_shapes(words, word_hashes)
    row_bases = np.arange(len(texts) + 1) << FEATURE_BITS
    flat_indices = [row_bases[:-1]]
    for ngram_size in (1, 2):
        rows, starts = words.runs(ngram_size)
        for token_hashes in (word_hashes, shape_hashes):
            features = (
                rolling_hashes(token_hashes, ngram_size)[starts] >> (64 - FEATURE_BITS)
            ).view(np.int64)
            flat_indices.append(row_bases[rows] + np.maximum(features, 1))
    flat_indices = np.sort(
        np.concatenate(flat_indices).astype(np.min_scalar_type(row_bases[-1]))
    )
    starts = np.flatnonzero(is_run_start(flat_indices))
    counts = np.diff(starts, append=len(flat_indices))
    flat_indices = flat_indices[starts].astype(np.int64)
    offsets = np.searchsorted(flat_indices, row_bases)
    values = np.sqrt(
        counts / np.maximum(words.counts, 1)[flat_indices >> FEATURE_BITS]
    ).astype(np.float32)
    values[offsets[:-1]] = 1
    return (
        offsets.astype(np.int32),
        (flat_indices & (NUM_FEATURES - 1)).astype(np.int32),
        values,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    max_examples: int = 20_000,
    passes: int = 4,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict the 0/1 ``label_col`` of ``labels`` from the full texts of ``docs``.

    The inputs are joined on ``doc_id``. At most ``max_examples`` labelled ids are sampled, by smallest hash, so
    the model does not depend on input order or partitioning. Null ids and labels are dropped, rows are
    deduplicated, and conflicting labels are averaged. With no training examples, every text scores 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels, sample_stats = materialize_and_measure(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples),
        size=count("*"),
    )
    vectorize_udf = make_text_udf(
        _vectorize_texts, "features array<int>, values array<float>"
    )
    examples = (
        docs.select("doc_id", sanitize_text(text_col))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id", "text").alias("turn"), "text", "label")
        .distinct()
        .repartition(sample_stats["size"] // _EXAMPLES_PER_SHARD + 1, "turn")
        .sortWithinPartitions("turn")
        .select("label", vectorize_udf("text").alias("vector"))
        .select("label", "vector.*")
    )
    state = np.zeros((2, NUM_FEATURES))
    with cached(examples):
        for _ in range(passes):
            state = _train_averaged_epoch(examples, state, optimizer)
    return QualityModel(optimizer.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability of label 1 for the full text.

    Null and empty texts are scored on the bias term only. Rows are processed independently without a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = broadcast(docs.sparkSession, model)
    return docs.withColumn(
        "score",
        make_text_udf(lambda texts: broadcast_model.value.score(texts), "double")(
            sanitize_text(text_col)
        ),
    )


def _train_averaged_epoch(
    examples: DataFrame, state: np.ndarray, optimizer: FtrlOptimizer
) -> np.ndarray:
    """Train each partition for one epoch from ``state``, then average the results weighted by example count."""
    broadcast_state = broadcast(examples.sparkSession, state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        num_examples = 0
        for batch in batches:
            num_examples += len(batch)
            for label, features, values in zip(*batch.columns):
                optimizer.learn(
                    local_state,
                    features.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
        weighted_delta = (local_state - broadcast_state.value) * num_examples
        updated_features = np.union1d(0, np.flatnonzero(weighted_delta.any(axis=0)))
        z, n = weighted_delta[:, updated_features]
        yield pa.record_batch(
            {
                "feature": updated_features,
                "z": z,
                "n": n,
                "seen": np.where(updated_features == 0, num_examples, 0),
            }
        )

    deltas = examples.mapInArrow(
        train_partition, "feature long, z double, n double, seen long"
    )
    totals = deltas.groupBy("feature").sum("z", "n", "seen").toArrow()
    broadcast_state.destroy()
    features, z, n, example_counts = (column.to_numpy() for column in totals.columns)
    averaged_state = state.copy()
    averaged_state[:, features] += np.array([z, n]) / max(example_counts.sum(), 1)
    return averaged_state


def _vectorize_texts(texts: pa.Array) -> pa.StructArray:
    offsets, features, values = extract_hashed_ngrams(texts)
    return struct_array(
        features=pa.ListArray.from_arrays(offsets, features),
        values=pa.ListArray.from_arrays(offsets, values),
    )


def _hash_word_shapes(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte class, its length bucket, and whether it repeats the previous word."""
    data = np.frombuffer(words.data, np.uint8)
    differs_from_previous = is_run_start(word_hashes)
    differs_from_previous[words.bounds[:-1][words.counts > 0]] = True
    length_bucket = (
        np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).astype(np.uint64) // 4
    )
    return mix64(
        _BYTE_TO_SHAPE[data[words.starts]] << 56
        | _BYTE_TO_SHAPE[data[words.ends - 1]] << 48
        | length_bucket << 1
        | differs_from_previous
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
