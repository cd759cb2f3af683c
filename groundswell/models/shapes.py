"""Cluster keywords by the shape of their daily activity, from a single sharp spike to steady volume."""

import json
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from groundswell.functions.times import utc_date
from groundswell.models.quality import write_quality_report
from groundswell.operators.counts import KEYWORD, hourly_counts
from groundswell.plans.reuse import materialize
from groundswell.session import run_concurrently
from groundswell.sources.files import HadoopFileSystem

_HOURS_PER_DAY = 24
_UNLIMITED_ITERATIONS = 2**31 - 1


def compute_daily_shapes(posts: DataFrame, min_occurrences: int = 20) -> DataFrame:
    """Compute ``shape`` per keyword and date: the fraction of occurrences in each of the 24 hours, sorted descending."""
    zero_padding = array_repeat(lit(0), _HOURS_PER_DAY - size("by_hour"))
    shape = transform(
        concat("by_hour", zero_padding), lambda count: count / col("occurrences")
    )
    return (
        hourly_counts(posts)
        .groupBy(KEYWORD, utc_date("hour_start").alias("post_date"))
        .agg(
            F.sum("frequency").alias("occurrences"),
            sort_array(collect_list("frequency"), False).alias("by_hour"),
        )
        .filter(col("occurrences") >= min_occurrences)
        .select(KEYWORD, "post_date", "occurrences", shape.alias("shape"))
    )


def cluster_shapes(
    shapes: DataFrame, model_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Assign each shape to the nearest of at most ``num_clusters`` centroids, numbered from flattest to spikiest.

    The centroids and fit statistics are saved to ``model_dir``, which must be a new directory.
    """
    shapes = materialize(shapes)
    centroids, fit_stats = fit_centroids(shapes, num_clusters)
    write_quality_report(shapes.sparkSession, model_dir, fit_stats)
    HadoopFileSystem(shapes.sparkSession, model_dir).create_text(
        "centres.json", json.dumps(centroids)
    )
    return shapes.select(
        KEYWORD,
        "post_date",
        "occurrences",
        col("shape")[0].alias("peak_share"),
        _nearest_centroid(centroids).alias("cluster"),
    )


def fit_centroids(
    shapes: DataFrame, num_clusters: int, num_runs: int = 3, tolerance: float = 2e-3
) -> tuple[list[list[float]], dict]:
    """Fit k-means and return the centroids in ascending order, with the iteration count and sum of squared distances.

    A run converges when no centroid moves by ``tolerance``. It can reach a poor local optimum, so the best of
    ``num_runs`` runs is kept.
    """
    distinct_shapes = [
        shape for (shape,) in shapes.select("shape").distinct().take(num_clusters + 1)
    ]
    if len(distinct_shapes) <= num_clusters:
        return sorted(distinct_shapes), {"steps": 0, "squared_distances": 0.0}
    features_df = shapes.select(array_to_vector(col("shape")).alias("features"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=_UNLIMITED_ITERATIONS, tol=tolerance)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        shapes.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    fit_stats = {
        "steps": best_model.summary.numIter,
        "squared_distances": best_model.summary.trainingCost,
    }
    return (
        sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
        fit_stats,
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
        return struct(
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x),
            index.alias("number"),
        )

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return array_min(transform(centroid_array, squared_distance_with_index))[
        "number"
    ].cast("long")
