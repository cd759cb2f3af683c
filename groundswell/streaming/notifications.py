"""Turn alerts into notifications, throttled by a per-keyword cooldown.

Whether an alert is sent depends on the previously sent one, which would normally require a sequential
scan of each keyword's alerts in one task. To parallelize this, link every alert to the latest alert that
is at least one cooldown older, and define its depth as the length of the resulting chain. The first
alert at each depth is sent, and it suppresses the other alerts at that depth.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lag,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from groundswell.functions.times import floor_time, shift
from groundswell.operators.validation import validate_alerts
from groundswell.plans.graphs import resolve_roots
from groundswell.plans.ordered import with_running_max
from groundswell.plans.reuse import materialize
from groundswell.schemas import LONG, STRING, TIMESTAMP, record
from groundswell.settings import MINUTE, Lateness
from groundswell.sources.keyed import UpsertTable
from groundswell.sources.table import LoadId, Table
from groundswell.streaming.service import Flow, Service, late_record_side_output
from groundswell.streaming.state import dedupe_within_watermark

_ALERT_SCHEMA = record(
    record_id=LONG,
    keyword=STRING,
    emitted_at=TIMESTAMP,
    window_start=TIMESTAMP,
    rank=LONG,
)
NOTIFICATION_SCHEMA = record(_ALERT_SCHEMA, held_back=LONG)

# A cooldown row holds a sent alert and the number of alerts since then, including the sent one.
_COOLDOWN_SCHEMA = record(_ALERT_SCHEMA, alerts=LONG)


def build_notification_service(
    records: DataFrame,
    notifications: Table,
    checkpoint: str,
    cooldown: timedelta = 30 * MINUTE,
    disorder: timedelta = Lateness.disorder,
) -> Service:
    """Build a service that appends a keyword's first alert to ``notifications``, then the first after each ``cooldown``.

    Each keyword's ``records`` must arrive in emission order. A record that trails any other by more than both
    ``disorder`` and ``cooldown`` goes to the late-record side output. ``held_back`` counts the alerts suppressed
    since the last notification; suppressed alerts do not extend the cooldown.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the cooldown must be positive")
    state_table = Table(records.sparkSession, f"{checkpoint}/pauses", _COOLDOWN_SCHEMA)
    latest_cooldowns = UpsertTable(
        state_table, ["keyword"], [desc("emitted_at"), desc("alerts")]
    )

    def write_notifications(batch: DataFrame, load: LoadId) -> None:
        # The batch is small and read by many stages, so rebalance it to avoid one task per state partition in each.
        batch = materialize(batch.hint("rebalance"))
        previous_cooldowns = latest_cooldowns.look_up(batch)
        alerts = batch.withColumns({"alerts": lit(1), "is_new": lit(True)}).unionByName(
            previous_cooldowns.select(
                *_COOLDOWN_SCHEMA.names, lit(False).alias("is_new")
            )
        )
        cooldowns = materialize(_pauses(alerts, cooldown))
        suppressed_count = (
            lag("alerts", default=1).over(
                Window.partitionBy("keyword").orderBy("emitted_at")
            )
            - 1
        )
        # Commit notifications first: a replay of this batch must start from the previous cooldown state.
        notifications.append(
            cooldowns.withColumn("held_back", suppressed_count).filter("is_new"), load
        )
        latest_cooldowns.update(cooldowns, load)

    valid_alerts = validate_alerts(records, "drop", keyed=True)
    delay = max(cooldown, disorder)
    deduped = dedupe_within_watermark(
        valid_alerts.select(*_ALERT_SCHEMA.names),
        ["record_id", "keyword"],
        "emitted_at",
        delay,
    )
    late_output = late_record_side_output(valid_alerts, col("emitted_at"), checkpoint)
    return Service(
        checkpoint,
        Flow("notifications", deduped, write_notifications, aside=late_output),
    )


def _pauses(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return one row per cooldown: the first alert for each keyword and depth, with that group's sum of ``alerts``."""
    depths = resolve_roots(_build_cooldown_links(alerts, cooldown)).select(
        "node.*", "depth"
    )
    first_alert = min_by(
        struct(*_ALERT_SCHEMA.names, "is_new"),
        struct("is_new", "emitted_at", "record_id"),
    )
    return (
        alerts.join(depths, ["keyword", "emitted_at"])
        .groupBy("keyword", "depth")
        .agg(first_alert.alias("first"), F.sum("alerts").alias("alerts"))
        .select("first.*", "alerts")
    )


def _build_cooldown_links(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Link each alert timestamp to the same keyword's latest one that is at least ``cooldown`` earlier."""
    node_keys = ["keyword", "emitted_at"]
    # As-of lookup: each timestamp yields an event row, plus a probe row one cooldown earlier that finds the latest event.
    timeline = (
        alerts.select(*node_keys)
        .distinct()
        .select(
            *node_keys,
            posexplode(array("emitted_at", shift("emitted_at", -cooldown))).alias(
                "is_probe", "at"
            ),
        )
        .withColumn("seen", when(col("is_probe") == 0, col("at")))
    )
    parent = when(
        col("latest").isNotNull(), struct("keyword", col("latest").alias("emitted_at"))
    )
    return (
        with_running_max(
            timeline, ["keyword"], "at", floor_time("at", MINUTE), "seen", "latest"
        )
        .filter(col("is_probe") == 1)
        .select(struct(*node_keys).alias("node"), parent.alias("parent"))
    )
