"""Caching, materialization and shuffle reuse helpers that tolerate executor loss."""

import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from groundswell.session import session_settings, get_unset_defaults, new_work_dir
from groundswell.sources.files import HadoopFileSystem

# Without this, adaptive query execution cannot coalesce or split the last shuffle of a cached plan.
_ADAPTIVE_CACHING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_CACHE_LOCK = threading.Lock()

_SMALL_TASK_BYTES = 8 << 20
_SMALL_TASK_PARTITIONS = 512

# A thread-local Spark property, inherited by the actions that ``run_concurrently`` runs.
_STEP_FOLDER_KEY = "groundswell.stepFolder"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed from their lineage."""
    with _CACHE_LOCK, session_settings(rows.sparkSession, _ADAPTIVE_CACHING_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and read them back.

    Besides truncating the lineage, this gives Spark the actual size of the result: a later join broadcasts
    it only if it is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
    """
    spark = rows.sparkSession
    step_dir = spark.sparkContext.getLocalProperty(_STEP_FOLDER_KEY)
    path = f"{step_dir}/{uuid.uuid4().hex}" if step_dir else new_work_dir(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregates ``measures`` over them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized, observation.get


def use_small_tasks(spark: SparkSession) -> AbstractContextManager:
    """Reduce the input size per task within the context, for steps that explode rows and then aggregate or sort them.

    Spark sizes a task by the compressed bytes that it reads. A hash table with an entry for each word of those
    rows is tens of times as large, so this uses more shuffle partitions and coalesces them only up to a few megabytes.
    """
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _SMALL_TASK_PARTITIONS
    )
    size_keys = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    )
    defaults = get_unset_defaults(
        spark,
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)},
    )
    return session_settings(
        spark, dict.fromkeys(size_keys, str(_SMALL_TASK_BYTES)) | defaults
    )


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    with use_small_tasks(rows.sparkSession):
        return materialize(rows)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized within the context on exit, so recurring jobs do not accumulate files."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_STEP_FOLDER_KEY)
    with HadoopFileSystem.temporary(spark) as temp_dir:
        sc.setLocalProperty(_STEP_FOLDER_KEY, temp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_STEP_FOLDER_KEY, previous_dir)


def share_via_shuffle(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition ``rows`` so that all consumers in one query reuse the shuffle. Unlike a cache, this works on streams.

    Spark reuses an exchange only if it is identical for every consumer, so each row is shuffled as one struct and
    unpacked by a generator, which blocks predicate pushdown and column pruning.
    """
    packed = rows.select(struct("*").alias("row"))
    return packed.repartition(*(col("row")[name] for name in partition_by)).select(
        inline(array("row"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
