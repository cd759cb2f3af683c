"""Update the overview panels from a stream of monitoring samples."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros

from groundswell.functions.times import EPOCH, from_micros
from groundswell.operators.dashboard import (
    PANEL_POINT_SCHEMA,
    DashboardView,
    overview_panels,
)
from groundswell.schemas import METRIC_SAMPLE_SCHEMA
from groundswell.settings import Lateness, Period
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import LoadId, Table
from groundswell.streaming.service import (
    END_OF_TIME,
    Flow,
    Service,
    store_late_records,
    late_record_table,
    with_end_marker,
)


class LiveDashboard:
    """Dashboard tables: ``history`` holds the points of every refresh, and ``served`` those currently displayed."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.history = LakeTable(
            spark, f"{base_path}/history", PANEL_POINT_SCHEMA, "eval_at"
        )
        self.served = Table(spark, f"{base_path}/served", PANEL_POINT_SCHEMA)

    def read(self) -> DataFrame:
        """Return the history, with ``on_display`` set to true for the points currently served."""
        served_df = self.served.read().drop("value")
        points_df = self.history.read().join(
            served_df.withColumn("on_display", lit(True)), served_df.columns, "left"
        )
        return points_df.select(*PANEL_POINT_SCHEMA.names, "on_display").fillna(
            False, "on_display"
        )


def build_dashboard_service(
    samples: DataFrame,
    dashboard: LiveDashboard,
    checkpoint: str,
    refresh_interval: timedelta = DashboardView.refresh,
    time_range: timedelta = DashboardView.span,
    allowed_lateness: timedelta = timedelta(0),
) -> Service:
    """Build a service that appends each refresh's points to the history and serves those of the last ``time_range``.

    A refresh is due once a sample arrives that is more than ``allowed_lateness`` after it, and is then final. A sample
    that misses its refresh still counts toward later ones, and is recorded in the service's late record table.
    Clock skew cannot trigger refreshes early: future-dated samples are only recorded in that table, and samples at
    a single timestamp far ahead of all others are buffered until a second timestamp confirms the jump.
    ``refresh_interval`` and ``allowed_lateness`` must not change for a given ``checkpoint``.
    """
    if refresh_interval <= timedelta(0):
        raise ValueError("the time between refreshes must be positive")
    sample_buffer = Table(
        samples.sparkSession, f"{checkpoint}/recent-samples", METRIC_SAMPLE_SCHEMA
    )
    late_records = late_record_table(samples, checkpoint)

    def get_due_refresh_range(df: DataFrame) -> tuple[datetime | None, datetime | None]:
        """Return the first refresh that includes any sample in ``df``, and the last refresh that is due."""
        timestamps_df = (
            df.filter(col("ts") < END_OF_TIME)
            .select(unix_micros("ts").alias("instant"))
            .distinct()
        )
        latest_times = [
            from_micros(micros)
            for (micros,) in timestamps_df.orderBy(desc("instant")).take(2)
        ]
        min_micros, has_ended = df.agg(
            F.min(unix_micros("ts")), F.max("ts") >= END_OF_TIME
        ).first()
        if len(latest_times) < (1 if has_ended else 2):
            return None, None
        is_outlier = latest_times[0] - latest_times[-1] > DashboardView.lookback
        cutoff = (
            latest_times[0]
            if has_ended
            else latest_times[1 if is_outlier else 0]
            - allowed_lateness
            - refresh_interval
        )
        return _round_up(from_micros(min_micros), refresh_interval), _round_up(
            cutoff, refresh_interval
        )

    def write_batch(batch_df: DataFrame, load: LoadId) -> dict[str, int] | None:
        if sample_buffer.has_taken(load):
            return None
        buffered_df = sample_buffer.read()
        is_future = (col("ts") > datetime.now(UTC) + Lateness.early) & (
            col("ts") != END_OF_TIME
        )
        combined_df = (
            batch_df.filter(~is_future)
            .select(*buffered_df.columns)
            .unionByName(buffered_df)
        )
        (_, last_completed), (first_due, last_due) = get_due_refresh_range(
            buffered_df
        ), get_due_refresh_range(combined_df)
        if last_due != last_completed:
            view = DashboardView(
                last_due,
                last_due
                - (last_completed + refresh_interval if last_completed else first_due),
                refresh_interval,
            )
            dashboard.history.append(overview_panels(combined_df, view), load)
            dashboard.served.replace(
                dashboard.history.read_period(
                    Period(last_due - time_range, last_due + refresh_interval)
                ),
                load=load,
            )
        counters = store_late_records(
            batch_df.filter(is_future | (col("ts") <= last_completed)),
            late_records,
            load,
        )
        # Commit the sample buffer last, so a retry of this batch finds the same refreshes due.
        sample_buffer.replace(
            (
                combined_df.filter(
                    col("ts") > last_due - refresh_interval - DashboardView.lookback
                )
                if last_due
                else combined_df
            ),
            load=load,
        )
        return counters

    return Service(
        checkpoint,
        Flow("panels", with_end_marker(samples, "ts", checkpoint), write_batch),
    )


def _round_up(time: datetime, step: timedelta) -> datetime:
    return time + (EPOCH - time) % step
