"""Record service health metrics in the format that the monitoring operators read."""

import hashlib
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from groundswell.operators.monitoring import UP_METRIC
from groundswell.operators.workload import HISTOGRAM_BOUNDS
from groundswell.plans.reuse import union_all
from groundswell.schemas import METRIC_SAMPLE_SCHEMA, PROCESSING_TIME_SCHEMA
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import LoadId, Table


class JobMetricsSpec(NamedTuple):
    """A job's name, the per-batch ``counter`` it accumulates, and the metric name of its duration ``histogram``."""

    name: str
    counter: str
    histogram: str

    @property
    def total(self) -> str:
        return f"{self.counter}_total"


PRODUCER = JobMetricsSpec(
    "feed-producer", "posts_processed", "post_processing_seconds_bucket"
)
PROCESSOR = JobMetricsSpec(
    "trend-processor", "trends_detected", "trend_processing_seconds_bucket"
)
JOBS = (PRODUCER, PROCESSOR)


class ServiceMetrics:
    """Stores a job's metric ``samples`` and batch ``durations`` under ``folder``. Totals persist across restarts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: JobMetricsSpec,
        instance: str = "main",
    ) -> None:
        self.job = job
        self.instance = instance
        self.samples = LakeTable(
            spark, f"{folder}/{job.name}/samples", METRIC_SAMPLE_SCHEMA, "ts"
        )
        self.durations = LakeTable(
            spark,
            f"{folder}/{job.name}/durations",
            PROCESSING_TIME_SCHEMA,
            "finished_at",
        )

    def record(self, seconds: float, counters: Mapping[str, int], load: LoadId) -> None:
        """Record metrics for a completed batch. A replayed batch is counted once, using its first stored duration."""
        if self.samples.has_taken(load):
            return
        now = datetime.now(UTC)
        observation_id = int(hashlib.sha256(repr(load).encode()).hexdigest()[:15], 16)
        if self.durations.has_taken(load):
            seconds = (
                _read_latest_partition(self.durations)
                .filter(col("observation_id") == observation_id)
                .first()
                .duration_seconds
            )
        append_rows(
            self.durations,
            [(observation_id, self.job.name, self.instance, now, seconds)],
            load,
        )

        increments = {
            (self.job.histogram, _bucket_label(bound)): int(seconds <= float(bound))
            for bound in HISTOGRAM_BOUNDS
        }
        increments[self.job.total, ""] = counters.get(self.job.counter, 0)
        latest_values = (
            _read_latest_partition(self.samples)
            .groupBy("metric", "labels")
            .max("value")
            .collect()
        )
        totals = Counter(
            {(metric, labels): value for metric, labels, value in latest_values}
        )
        points = [
            (UP_METRIC, "", now, 1),
            *(
                (*series, now, totals[series] + amount)
                for series, amount in increments.items()
            ),
        ]
        if not totals:
            points += [
                (*series, now - timedelta(seconds=seconds), 0) for series in increments
            ]
        target = (self.job.name, self.instance)
        append_rows(
            self.samples,
            [
                (metric, *target, labels, ts, float(n))
                for metric, labels, ts, n in points
            ],
            load,
        )

    def summary(self) -> DataFrame:
        """Return the latest count per bucket ``le``, with the latest counter total and the count and sum of durations."""

        def latest_value(metric: str, labels: str = "") -> Column:
            is_series = (col("metric") == metric) & (col("labels") == labels)
            return coalesce(max_by("value", when(is_series, col("ts"))), lit(0)).cast(
                "long"
            )

        buckets = [
            struct(lit(bound), latest_value(self.job.histogram, _bucket_label(bound)))
            for bound in HISTOGRAM_BOUNDS
        ]
        duration_stats = self.durations.read().agg(
            struct(count("*"), coalesce(F.sum("duration_seconds"), lit(0.0)))
        )
        return (
            self.samples.read()
            .agg(
                array(*buckets).alias("buckets"),
                latest_value(self.job.total).alias("counter_total"),
            )
            .select("counter_total", inline("buckets").alias("le", "bucket_count"))
            .withColumns(
                {
                    "job": lit(self.job.name),
                    "metric": lit(self.job.total),
                    "timed": duration_stats.scalar(),
                }
            )
            .select("job", "le", "metric", "counter_total", "bucket_count", "timed.*")
            .withColumnsRenamed({"col1": "observations", "col2": "sum_seconds"})
        )


def read_recorded_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metric samples of all jobs under ``folder``."""
    return union_all(
        ServiceMetrics(spark, folder, job).samples.read().drop("lake_date")
        for job in JOBS
    )


def append_rows(table: Table, rows: Sequence[tuple], load: LoadId) -> None:
    """Append a small number of driver-side ``rows`` to ``table``."""
    arrow_table = pa.table(
        [list(column) for column in zip(*rows, strict=True)], table.schema.names
    )
    table.append(table.spark.createDataFrame(arrow_table), load)


def _bucket_label(bound: str) -> str:
    return f'le="{bound}"'


def _read_latest_partition(table: LakeTable) -> DataFrame:
    return table.read(sorted(table.pieces_per_partition())[-1:])
