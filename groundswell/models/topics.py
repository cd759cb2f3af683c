"""Topic modelling of posts, to detect themes that trend even when no single keyword does.

Posts are short, so each is assumed to have one topic: the model is a mixture of unigrams (Nigam et al., Machine
Learning 2000), fitted by tempered expectation maximization (EM). Keywords are hashed into a fixed number of
features, which bounds the model size without dropping any keywords or posts.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)

from groundswell.functions.scores import confidence_score, growth_rate
from groundswell.functions.times import floor_time, time_bucket_index
from groundswell.models.quality import write_quality_report
from groundswell.operators.terms import explode_terms
from groundswell.plans.ranking import top_k
from groundswell.plans.reuse import cached, materialize
from groundswell.settings import HOUR

NUM_FEATURES = 1 << 18

# Each post's log-likelihood is scaled to this many independent words, regardless of its length. Without
# tempering, posts would stay in the topics assigned by the random initialization.
_SHARPNESS = 3.0
_SMOOTHING = 0.05


class TopicModel(NamedTuple):
    """The sorted observed ``features`` and, per topic, the expected ``counts`` of posts containing each one."""

    features: np.ndarray
    counts: np.ndarray


def track_topics(
    posts: DataFrame, output_dir: str, topics: int = 20, num_keywords: int = 8
) -> DataFrame:
    """Train a topic model on ``terms``, save it to the new ``output_dir``, and return hourly statistics per topic.

    Each post is assigned its most likely topic, or null if it has no terms. A topic is labelled with the
    ``num_keywords`` keywords found in the most of its posts. Growth and confidence are relative to the previous hour.
    """
    spark = posts.sparkSession
    hashed_terms = transform(
        array_distinct("terms"), lambda term: pmod(F.hash(term), lit(NUM_FEATURES))
    )
    with cached(
        posts.select("created_at", "terms", hashed_terms.alias("features"))
    ) as documents:
        model, training_metrics = train_topic_model(documents, topics)
        columns = {"feature": model.features} | {
            f"topic_{topic_id}": row for topic_id, row in enumerate(model.counts)
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{output_dir}/model")
        write_quality_report(spark, output_dir, training_metrics)
        assigned = assign_topics(documents, model)
        volumes = assigned.groupBy(
            floor_time("created_at", HOUR).alias("hour_start"), "topic"
        ).count()
        volumes = materialize(
            volumes.join(_top_keywords(assigned, num_keywords), "topic", "left")
        )
    previous_hour = (
        Window.partitionBy("topic")
        .orderBy(time_bucket_index("hour_start", HOUR))
        .rangeBetween(-1, -1)
    )
    current = col("posts")
    previous = col("previous_posts")
    return (
        volumes.select(
            "hour_start", "topic", "top_keywords", col("count").alias("posts")
        )
        .withColumn(
            "share", current / F.sum(current).over(Window.partitionBy("hour_start"))
        )
        .withColumn(
            "previous_posts", coalesce(F.sum(current).over(previous_hour), lit(0))
        )
        .withColumns(
            {
                "growth_rate": growth_rate(current, previous),
                "confidence_score": confidence_score(current, previous),
            }
        )
    )


def train_topic_model(
    documents: DataFrame, topics: int, tolerance: float = 0.02, max_passes: int = 1000
) -> tuple[TopicModel, dict]:
    """Fit a model to the ``features`` of all ``documents``. Return it with the pass count and the final change.

    Training converges when the L1 change in counts, relative to their spread across topics, is at most ``tolerance``.
    Raises ``RuntimeError`` if the model has not converged after ``max_passes``.
    """
    observed_features = (
        documents.select(explode("features").alias("feature")).distinct().toArrow()
    )
    features = np.sort(observed_features["feature"].to_numpy())
    model = TopicModel(
        features, np.random.default_rng(0).lognormal(size=(topics, len(features)))
    )
    for passes in range(1, max_passes + 1):
        previous = model
        model = TopicModel(features, _compute_expected_counts(documents, model))
        # Add 1 to avoid division by zero when all topics are identical.
        spread = np.abs(model.counts - model.counts.mean(axis=0)).sum() + 1
        change = float(np.abs(model.counts - previous.counts).sum() / spread)
        if change <= tolerance:
            return model, {"passes": passes, "last_change": change}
    raise RuntimeError(f"the topics did not settle in {max_passes} passes")


def assign_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Add each post's most likely ``topic``, or null if it has no ``features``."""
    responsibility_fn = _make_responsibility_function(
        documents.sparkSession.sparkContext.broadcast(_compute_log_likelihoods(model))
    )

    def predict_topic(features: pa.Array) -> pa.Array:
        return pa.array(
            responsibility_fn(features)[-1].argmax(axis=0),
            mask=features.value_lengths().to_numpy() == 0,
        )

    return documents.withColumn("topic", arrow_udf(predict_topic, "long")("features"))


def _compute_expected_counts(documents: DataFrame, model: TopicModel) -> np.ndarray:
    """Run one EM pass. Each task sums its posts' responsibilities into one matrix, which avoids shuffling posts."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        _compute_log_likelihoods(model)
    )
    responsibility_fn = _make_responsibility_function(broadcast_model)
    shape = model.counts.shape
    topic_columns = [f"topic_{topic_id}" for topic_id in range(shape[0])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            post_indices, feature_indices, responsibilities = responsibility_fn(
                batch["features"]
            )
            for total, responsibility in zip(totals, responsibilities, strict=True):
                total += np.bincount(
                    feature_indices, responsibility[post_indices], len(total)
                )
        nonzero_indices = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *totals[:, nonzero_indices]], ["place", *topic_columns]
        )

    schema = ", ".join(["place long", *(f"{name} double" for name in topic_columns)])
    partial_counts = documents.select("features").mapInArrow(
        aggregate_partition, schema
    )
    feature_indices, *sums = (
        partial_counts.groupBy("place").sum(*topic_columns).toArrow().columns
    )
    broadcast_model.destroy()
    counts = np.zeros(shape)
    counts[:, feature_indices.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _compute_log_likelihoods(model: TopicModel) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature-to-column lookup and a matrix of tempered log-likelihoods with one row per topic.

    Unseen features map to a final column of zeros, so they favour no topic.
    """
    index_lookup = np.full(NUM_FEATURES, len(model.features), np.int32)
    index_lookup[model.features] = np.arange(len(model.features))
    smoothed = model.counts + _SMOOTHING
    log_likelihoods = _SHARPNESS * np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return index_lookup, np.pad(log_likelihoods, [(0, 0), (0, 1)])


def _make_responsibility_function(
    broadcast_model: Broadcast,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build the E-step as a closure, so it is pickled by value and executors do not need this package."""

    def compute_responsibilities(
        features: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the post and column index of every feature in a batch, and the topic-by-post responsibilities."""
        index_lookup, log_likelihoods = broadcast_model.value
        sizes = features.value_lengths().to_numpy()
        post_indices = np.repeat(np.arange(len(sizes)), sizes)
        feature_indices = index_lookup[features.flatten().to_numpy()]
        logits = np.array(
            [
                np.bincount(post_indices, row[feature_indices], len(sizes))
                for row in log_likelihoods
            ]
        ) / np.maximum(sizes, 1)
        weights = np.exp(logits - logits.max(axis=0))
        return post_indices, feature_indices, weights / weights.sum(axis=0)

    return compute_responsibilities


def _top_keywords(assigned: DataFrame, num_keywords: int) -> DataFrame:
    counts = (
        explode_terms(assigned, once_per_post=True).groupBy("topic", "keyword").count()
    )
    keywords_by_rank = sort_array(collect_list(struct("rank", "keyword")))["keyword"]
    ranked = top_k(counts, ["topic"], [desc("count"), "keyword"], num_keywords)
    return ranked.groupBy("topic").agg(keywords_by_rank.alias("top_keywords"))
