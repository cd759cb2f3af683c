"""The two consumers of the alert topic: the per-keyword cache and the notifier."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from groundswell.schemas import MESSAGE_SCHEMA, quarantine_schema
from groundswell.settings import Lateness
from groundswell.sources.lake import LakeTable
from groundswell.sources.messages import decode_alerts
from groundswell.sources.table import Table
from groundswell.streaming.cache import TrendCache, build_cache_service
from groundswell.streaming.notifications import (
    NOTIFICATION_SCHEMA,
    build_notification_service,
)
from groundswell.streaming.service import Service


@dataclass(frozen=True)
class ServingLayer:
    """The consumer ``services`` by name and their output tables. Invalid messages are quarantined with their raw bytes."""

    services: dict[str, Service]
    cache: TrendCache
    notifications: Table
    quarantine: Table

    def trace(self, alerts: DataFrame) -> DataFrame:
        """Add boolean columns showing whether each alert is currently ``cached`` and whether it was ``notified``."""
        join_keys = ["window_start", "keyword"]
        result_df = alerts
        for flag, sink_df in {
            "cached": self.cache.read(),
            "notified": self.notifications.read(),
        }.items():
            result_df = result_df.join(
                sink_df.select(*join_keys, lit(True).alias(flag)), join_keys, "left"
            ).fillna(False, flag)
        return result_df.select(*alerts.columns, "cached", "notified")


def build_serving(
    messages: DataFrame,
    lake: str,
    checkpoint_root: str,
    disorder: timedelta = Lateness.disorder,
) -> ServingLayer:
    """Build the consumers for a stream of alert ``messages``, with their tables under ``lake``.

    Notification cooldowns are measured between window end times.
    """
    spark = messages.sparkSession
    records = decode_alerts(messages).withColumns(
        {"record_id": col("msg_offset"), "emitted_at": col("window_end")}
    )
    cache = TrendCache(spark, f"{lake}/trend_cache")
    notifications = Table(spark, f"{lake}/notifications", NOTIFICATION_SCHEMA)
    quarantine = LakeTable(
        spark,
        f"{lake}/quarantine/alerts",
        quarantine_schema(MESSAGE_SCHEMA),
        "appended_at",
    )
    services = {
        "cache": build_cache_service(
            records, cache, quarantine, f"{checkpoint_root}/cache"
        ),
        "notifier": build_notification_service(
            records, notifications, f"{checkpoint_root}/notifier", disorder=disorder
        ),
    }
    return ServingLayer(services, cache, notifications, quarantine)
