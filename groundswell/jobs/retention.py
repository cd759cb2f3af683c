"""Roll up monitoring samples into permanent hourly summaries, and expire raw samples after a retention period."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    when,
)

from groundswell.functions.times import floor_time
from groundswell.jobs.loads import iter_arrival_batches
from groundswell.operators.monitoring import hourly_summaries, filter_numeric_samples
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import cached
from groundswell.schemas import (
    DOUBLE,
    LONG,
    METRIC_SAMPLE_SCHEMA,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    record,
)
from groundswell.settings import DAY, HOUR
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import LoadId, Table

RAW_RETENTION = 200 * HOUR

HOURLY_SUMMARY_SCHEMA = record(
    **dict.fromkeys(SERIES_KEY, STRING),
    hour_start=TIMESTAMP,
    samples=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
    mean_value=DOUBLE,
    closing_value=DOUBLE,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
)
RETENTION_RUN_SCHEMA = record(
    run_at=TIMESTAMP,
    loaded=LONG,
    expired=LONG,
    summaries_extended=LONG,
    raw_rows=LONG,
    oldest_raw=TIMESTAMP,
    summary_rows=LONG,
    summarized_samples=LONG,
)
_SERIES_HOUR_KEY = [*SERIES_KEY, "hour_start"]


class _PartitionUpdate(NamedTuple):
    """New contents of the hourly and raw tables for the ``dates`` partitions and any that do not exist yet."""

    dates: list[str]
    hourly: DataFrame
    raw: DataFrame


class MetricStore:
    """Tables under ``root`` for ``raw`` samples, ``hourly`` summaries and an audit log of ``runs``."""

    def __init__(
        self, spark: SparkSession, root: str, retention: timedelta = RAW_RETENTION
    ) -> None:
        self.retention = retention
        self.raw = LakeTable(spark, f"{root}/raw", METRIC_SAMPLE_SCHEMA, "ts")
        self.hourly = LakeTable(
            spark, f"{root}/hourly", HOURLY_SUMMARY_SCHEMA, "hour_start"
        )
        self.runs = Table(spark, f"{root}/runs", RETENTION_RUN_SCHEMA)
        self._open_accounts = Table(
            spark, f"{root}/open-accounts", RETENTION_RUN_SCHEMA
        )

    def add(self, samples: DataFrame, now: datetime) -> None:
        """Add ``samples`` to both tables, then expire raw samples older than the retention period as of ``now``.

        Replayed samples are counted only once. If an hour's raw samples have expired, a sample between the
        ``first_at`` and ``last_at`` of that hour's summary is assumed to be a duplicate.
        """
        with self._planned(samples, now) as update:
            self._apply(update)

    def run(self, samples: DataFrame, now: datetime) -> None:
        """``add`` the samples and record run statistics in ``runs``. Skip the run if it has already completed.

        Statistics are staged before any data changes, so a restarted run reports the same values.
        """
        load_id = LoadId(f"run at {now.timestamp()}", 0)
        if self.runs.has_taken(load_id):
            return
        with self._planned(samples, now) as update:
            self._open_accounts.append(self._account(update, now), load_id)
            self._apply(update)
        self.runs.append(
            self._open_accounts.read().filter(col("run_at") == now), load_id
        )

    def run_daily(self, samples: DataFrame, time_of_day: timedelta) -> None:
        """Backfill daily runs, assigning each sample to the first run after it and skipping days with no samples."""
        for start, batch in iter_arrival_batches(samples, "ts", DAY, time_of_day):
            self.run(batch, start + DAY)

    def summaries(self) -> DataFrame:
        """Return the hourly summaries with ``raw_kept``, the number of raw samples still retained for each."""
        raw_counts = (
            self.raw.read()
            .groupBy(*SERIES_KEY, floor_time("ts", HOUR).alias("hour_start"))
            .count()
        )
        summaries = self.hourly.read().drop("first_at", "last_at", "lake_date")
        return summaries.join(
            raw_counts.withColumnRenamed("count", "raw_kept"), _SERIES_HOUR_KEY, "left"
        ).fillna(0, "raw_kept")

    @contextmanager
    def _planned(self, samples: DataFrame, now: datetime) -> Iterator[_PartitionUpdate]:
        samples = filter_numeric_samples(samples)
        cutoff = now - self.retention
        affected_dates = self.hourly.partitions_of(
            samples.select(col("ts").alias("hour_start"))
        )
        dates = [*affected_dates, *self.raw.dates_before(cutoff + DAY)]
        with cached(
            self.raw.read(dates).drop("lake_date").unionByName(samples).distinct()
        ) as raw_samples:
            summaries = _merge_hourly_summaries(
                self.hourly.read(dates).drop("lake_date"), raw_samples
            )
            with cached(summaries.select(*HOURLY_SUMMARY_SCHEMA.names)) as hourly:
                yield _PartitionUpdate(
                    dates, hourly, raw_samples.filter(col("ts") >= cutoff)
                )

    def _apply(self, update: _PartitionUpdate) -> None:
        # Commit summaries first so that no sample expires before it has been aggregated.
        self.hourly.replace(update.hourly, update.dates)
        self.raw.replace(update.raw, update.dates)

    def _account(self, update: _PartitionUpdate, now: datetime) -> DataFrame:
        def preview_update(table: LakeTable, df: DataFrame) -> DataFrame:
            return (
                table.read(set(table.pieces_per_partition()) - set(update.dates))
                .drop("lake_date")
                .unionByName(df)
            )

        samples_added = col("samples") - coalesce("before", lit(0))
        raw_stats = {
            "rows_before": self.raw.read().agg(count("*")),
            "raw_rows": preview_update(self.raw, update.raw).agg(count("*")),
            "oldest_raw": preview_update(self.raw, update.raw).agg(F.min("ts")),
        }
        return (
            preview_update(self.hourly, update.hourly)
            .join(
                self.hourly.read().select(
                    *_SERIES_HOUR_KEY, col("samples").alias("before")
                ),
                _SERIES_HOUR_KEY,
                "left",
            )
            .agg(
                coalesce(F.sum(samples_added), lit(0)).alias("loaded"),
                count_if(col("samples") > col("before")).alias("summaries_extended"),
                count("*").alias("summary_rows"),
                coalesce(F.sum("samples"), lit(0)).alias("summarized_samples"),
            )
            .withColumns({name: stat.scalar() for name, stat in raw_stats.items()})
            .withColumns(
                {
                    "run_at": lit(now),
                    "expired": col("rows_before") + col("loaded") - col("raw_rows"),
                }
            )
        )


def _merge_hourly_summaries(
    stored_summaries: DataFrame, raw_samples: DataFrame
) -> DataFrame:
    """Build two candidate summaries per series and hour, and keep the one with more samples.

    One is recomputed from ``raw_samples`` and is complete unless some samples have expired. The other extends
    the stored summary with the raw samples outside its time range. Neither can double-count a sample.
    """
    out_of_range_samples = (
        raw_samples.withColumn("hour_start", floor_time("ts", HOUR))
        .join(stored_summaries, _SERIES_HOUR_KEY)
        .filter(~col("ts").between(col("first_at"), col("last_at")))
    )
    weighted_mean = F.sum(col("mean_value") * col("samples")) / F.sum("samples")
    extended = (
        stored_summaries.unionByName(hourly_summaries(out_of_range_samples))
        .groupBy(*_SERIES_HOUR_KEY)
        .agg(
            F.sum("samples").alias("samples"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            when(count("*") == 1, F.max("mean_value"))
            .otherwise(weighted_mean)
            .alias("mean_value"),
            max_by("closing_value", "last_at").alias("closing_value"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    recomputed = hourly_summaries(raw_samples).withColumn("is_recomputed", lit(True))
    candidates = extended.withColumn("is_recomputed", lit(False)).unionByName(
        recomputed
    )
    return first_per_key(
        candidates, _SERIES_HOUR_KEY, [desc("samples"), "is_recomputed"]
    )
