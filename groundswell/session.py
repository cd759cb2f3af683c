"""Spark session setup and the shared working directory for intermediate results."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These only take effect at JVM startup. Override them through ``build_session``.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming services run the same plans in every micro-batch; the default codegen cache is too small to hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamp encoding has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "groundswell", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using the recommended settings for any keys left unset."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    return apply_recommended_settings(spark)


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings to an existing session without overriding explicitly set values."""
    for key, value in get_unset_defaults(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory, where data survives executor loss."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _get_local_temp_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that one job's last tasks overlap with another's first.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@functools.cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="groundswell-")
