"""Serving cache that holds the latest alert for each keyword."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from groundswell.operators.validation import validate_alerts, get_violations
from groundswell.schemas import ALERT_SCHEMA, LONG, record
from groundswell.session import run_concurrently
from groundswell.sources.keyed import UpsertTable
from groundswell.sources.table import LoadId, Table
from groundswell.streaming.service import Flow, Service

_CACHE_ENTRY_SCHEMA = record(record(record_id=LONG), ALERT_SCHEMA)


class TrendCache:
    """A cache with one entry per keyword. An update writes only the incoming entries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.entries = UpsertTable(
            Table(spark, path, _CACHE_ENTRY_SCHEMA),
            ["keyword"],
            [desc("window_end"), desc("record_id")],
        )

    def update(self, alerts: DataFrame, load: LoadId | None = None) -> None:
        """Upsert alerts, preferring the latest window, then the latest revision. A late alert never replaces a newer one."""
        self.entries.update(alerts, load)

    def read(self) -> DataFrame:
        """Return the entries, with ``is_current`` set to true for those in the latest window."""
        entries = self.entries.read()
        max_window_end = entries.agg(F.max("window_end")).scalar()
        return entries.select(
            *_CACHE_ENTRY_SCHEMA.names,
            (col("window_end") == max_window_end).alias("is_current")
        )


def build_cache_service(
    records: DataFrame, cache: TrendCache, quarantine: Table, checkpoint: str
) -> Service:
    """Build a service that updates ``cache`` from a stream of alert records and quarantines invalid or keyless ones."""

    def write_batch(batch_df: DataFrame, load: LoadId) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: cache.update(batch_df.filter(col("violation").isNull()), load),
            lambda: quarantine.append_unseen(get_violations(batch_df), load),
        )

    return Service(
        checkpoint, Flow("cache", validate_alerts(records, keyed=True), write_batch)
    )
