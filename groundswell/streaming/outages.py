"""Track outages of monitored services, from the first failed scrape to recovery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from groundswell.functions.times import floor_time, utc_date
from groundswell.operators.monitoring import (
    TARGET_KEY,
    UP_METRIC,
    filter_numeric_samples,
)
from groundswell.plans.reuse import cached
from groundswell.schemas import LONG, STRING, TIMESTAMP, record
from groundswell.settings import MINUTE
from groundswell.sources.keyed import UpsertTable
from groundswell.sources.table import LoadId, Partitioning, Table
from groundswell.streaming.service import (
    Flow,
    Service,
    store_late_records,
    late_record_table,
)

OUTAGE_SCHEMA = record(
    **dict.fromkeys(TARGET_KEY, STRING),
    down_from=TIMESTAMP,
    last_down_at=TIMESTAMP,
    failed_scrapes=LONG,
    recovered_at=TIMESTAMP,
)
_PROGRESS_SCHEMA = record(**dict.fromkeys(TARGET_KEY, STRING), reached=TIMESTAMP)
_OPEN_PARTITION = "open"


class OutageStore:
    """Outages partitioned by recovery date. Open outages have their own partition, the only one ever rewritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partition_value = coalesce(
            utc_date("recovered_at").cast("string"), lit(_OPEN_PARTITION)
        )
        self.table = Table(
            spark, path, OUTAGE_SCHEMA, Partitioning("recovery", partition_value)
        )

    def update(self, scrapes: DataFrame, load: LoadId | None = None) -> None:
        """Open, extend and close outages from ``scrapes``, which must be distinct and newer than those already applied."""
        is_down, ts = col("value") < 1, col("ts")
        events = scrapes.select(
            *TARGET_KEY,
            floor_time(ts, 10 * MINUTE).alias("block"),
            when(is_down, ts).alias("down_from"),
            when(is_down, ts).alias("last_down_at"),
            is_down.cast("long").alias("failed_scrapes"),
            when(~is_down, ts).alias("recovered_at"),
        )
        # Pre-aggregate each series by time block. A run between two recoveries in one block is already complete
        # and gets its own key; only runs at block boundaries are merged in a single task per series.
        complete_run_key = when(col("run") > 0, col("recovered_at")).alias("whole")
        block_runs = _merge_runs(events, [*TARGET_KEY, "block"]).select(
            *OUTAGE_SCHEMA.names, complete_run_key
        )
        open_outages = self.table.read([_OPEN_PARTITION]).select(*OUTAGE_SCHEMA.names)
        outages = _merge_runs(
            block_runs.unionByName(open_outages, allowMissingColumns=True),
            [*TARGET_KEY, "whole"],
        )
        self.table.replace(
            outages.filter(col("failed_scrapes") > 0), [_OPEN_PARTITION], load
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*OUTAGE_SCHEMA.names)


def build_outage_service(
    samples: DataFrame, outages: OutageStore, checkpoint: str
) -> Service:
    """Build a service that updates ``outages`` from a stream of samples in which each series is in time order.

    Each series has its own high-water mark, so it may lag arbitrarily far behind the others. A scrape at or
    before that mark, usually a duplicate, is stored as a late record.
    """
    scrapes = filter_numeric_samples(samples, UP_METRIC)
    progress = UpsertTable(
        Table(samples.sparkSession, f"{checkpoint}/progress", _PROGRESS_SCHEMA),
        TARGET_KEY,
        [desc("reached")],
    )
    late_table = late_record_table(scrapes, checkpoint)
    is_new = col("reached").isNull() | (col("ts") > col("reached"))

    def update_outages(batch: DataFrame, load: LoadId) -> dict[str, int] | None:
        if progress.table.has_taken(load):
            return None
        with cached(
            batch.distinct().join(progress.read(), list(TARGET_KEY), "left")
        ) as scrapes_with_progress:
            outages.update(scrapes_with_progress.filter(is_new), load)
            counters = store_late_records(
                scrapes_with_progress.filter(~is_new), late_table, load
            )
        # Commit progress last, so a replay of this batch does not treat its own scrapes as late.
        progress.update(batch.withColumnRenamed("ts", "reached"), load)
        return counters

    return Service(checkpoint, Flow("outages", scrapes, update_outages))


def _merge_runs(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's consecutive segments into runs split at recoveries. Drop runs without failures, except the first."""
    window_spec = Window.partitionBy(*keys).orderBy(
        coalesce("down_from", "recovered_at")
    )
    prior_recoveries = count("recovered_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("run", prior_recoveries)
        .groupBy(*keys, "run")
        .agg(
            F.min("down_from").alias("down_from"),
            F.max("last_down_at").alias("last_down_at"),
            F.sum("failed_scrapes").alias("failed_scrapes"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .filter((col("failed_scrapes") > 0) | (col("run") == 0))
    )
