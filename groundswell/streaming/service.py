"""Run streaming queries as a single service that can be stopped, resumed and drained."""

import itertools
import json
import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.times import EPOCH, from_micros, to_interval_string
from groundswell.plans.reuse import cached, short_lived_steps
from groundswell.schemas import TIMESTAMP, record
from groundswell.session import run_concurrently, session_settings, get_unset_defaults
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.table import LoadId, Table
from groundswell.sources.topics import FolderTopic
from groundswell.streaming.metrics import ServiceMetrics
from groundswell.streaming.progress import STATE_ROW_TRACKING_SETTINGS, StreamProgress

log = logging.getLogger(__name__)

END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)
LATE_RECORDS = "stragglers"
_END_MARKER_DIR = "end-of-input"

# Use RocksDB to keep state on executor disks instead of the heap, and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per file rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class SideOutput:
    """A side output for late input ``rows`` that a stateful operator would otherwise drop.

    ``write`` receives the rows whose ``deadline`` is null or was at or before the watermark on arrival.
    """

    rows: DataFrame
    deadline: Column
    write: Callable[[DataFrame, LoadId], None]


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the handler for its non-empty micro-batches.

    ``write`` receives the cached batch and a ``LoadId`` to pass to its tables and topics, which makes
    replays after a crash idempotent. It may return counters for the service report.
    ``emits_on_watermark`` marks queries that buffer rows until the watermark passes them.
    ``expire`` is called after each batch with the time up to which no more rows can arrive, even in a replay.
    ``counted`` maps additional counter names to row predicates. These counters need no extra pass over the data.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, LoadId], Mapping[str, int] | None]
    emits_on_watermark: bool = False
    aside: SideOutput | None = None
    expire: Callable[[datetime], None] | None = None
    counted: Mapping[str, Column] = field(default_factory=dict)


@dataclass
class ServiceReport:
    """Cumulative processing statistics since the service was created."""

    batches: int = 0
    processing_seconds: float = 0.0
    counters: Counter[str] = field(default_factory=Counter)


class Service:
    """A group of concurrent flows that store their offsets and state under one ``checkpoint`` directory.

    The number of state partitions is fixed at ``spark.sql.shuffle.partitions`` on the first start.
    ``progress`` computes a flow's input metrics from the rows of its side output.
    """

    def __init__(
        self,
        checkpoint: str,
        *flows: Flow,
        metrics: ServiceMetrics | None = None,
        progress: StreamProgress | None = None,
    ) -> None:
        self.spark = flows[0].rows.sparkSession
        self.checkpoint = checkpoint
        self.flows = flows
        self.metrics = metrics
        self.progress = progress
        self.report = ServiceReport()
        self._report_lock = threading.Lock()

    @staticmethod
    def run_continuously(
        services: Sequence["Service"], trigger_interval: timedelta
    ) -> None:
        """Run ``services`` with a micro-batch every ``trigger_interval`` until any query fails or is stopped."""
        with ExitStack() as stack:
            active_queries = [
                query
                for service in services
                for query in stack.enter_context(
                    service._running(
                        processingTime=to_interval_string(trigger_interval)
                    )
                )
            ]
            for query in itertools.cycle(active_queries):
                if query.awaitTermination(1):
                    break

    def catch_up(self) -> ServiceReport:
        """Process all currently available input and stop. Open windows remain in the checkpointed state."""
        with self._running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
        return self.report

    def drain(self) -> ServiceReport:
        """Process the remaining input and close all windows. Any later posts on this checkpoint count as late."""
        self.catch_up()
        self.mark_end_of_input()
        return self.catch_up()

    def mark_end_of_input(self) -> None:
        """Publish the end-of-input marker, so all windows close once the next batch has been processed."""
        if HadoopFileSystem(self.spark, self.checkpoint).exists(_END_MARKER_DIR):
            marker_df = self.spark.range(0, 1, numPartitions=1).select(
                lit(END_OF_TIME).alias("created_at")
            )
            _end_marker_topic(self.spark, self.checkpoint).publish(
                marker_df, LoadId("end", 0), files=1
            )

    @contextmanager
    def _running(self, **trigger: bool | str) -> Iterator[list[StreamingQuery]]:
        """Start a query for each flow and stop them all on exit, including on error."""
        queries: list[StreamingQuery] = []
        with self.progress.listening(queries) if self.progress else nullcontext():
            try:
                for flow in self.flows:
                    queries.append(self._start(flow, trigger))
                yield queries
            finally:
                for query in queries:
                    query.stop()

    def _start(self, flow: Flow, trigger: Mapping[str, bool | str]) -> StreamingQuery:
        # No-data micro-batches are only useful when advancing the watermark emits rows.
        no_data_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                flow.emits_on_watermark
            )
        }
        mount_conf = (
            MOUNTED_CHECKPOINT_SETTINGS
            if HadoopFileSystem(self.spark, self.checkpoint).is_mounted
            else {}
        )
        required_conf = no_data_conf | (
            STATE_ROW_TRACKING_SETTINGS if self.progress else {}
        )
        with session_settings(
            self.spark,
            get_unset_defaults(self.spark, STATE_STORE_SETTINGS | mount_conf)
            | required_conf,
        ):
            return (
                _with_side_output(flow)
                .writeStream.outputMode(
                    "append" if flow.emits_on_watermark else "update"
                )
                .option("checkpointLocation", f"{self.checkpoint}/{flow.name}")
                .foreachBatch(partial(self._write_batch, flow))
                .trigger(**trigger)
                .start()
            )

    def _write_batch(self, flow: Flow, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        spark = batch_df.sparkSession
        # The query ID is stored in the checkpoint, so batches from a new checkpoint are not mistaken for replays.
        load_id = LoadId(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        watermark = self._watermark_before(flow, batch_id)
        is_output = col("deadline").isNull() | (col("deadline") <= watermark)
        input_aggs = self.progress.input_measures(col("aside")) if self.progress else {}
        aggs = {
            name: count_if(is_output & col(name).isNotNull())
            for name in batch_df.columns
        } | input_aggs
        observation = Observation()
        batch_df = batch_df.observe(
            observation, *(agg.alias(name) for name, agg in aggs.items())
        ).filter(is_output)
        # Spark disables AQE for the stateful plan, but the downstream batch work needs it to handle skew.
        with session_settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), short_lived_steps(spark), cached(batch_df):
            # A single pass executes the streaming plan, populates the cache and collects the observed metrics.
            batch_df.write.format("noop").mode("append").save()
            observed_metrics = observation.get
            if self.progress:
                self.progress.record(
                    {name: observed_metrics[name] for name in input_aggs}, load_id
                )
            write_tasks = [
                partial(
                    output.write,
                    batch_df.filter(col(name).isNotNull()).select(f"{name}.*"),
                    load_id,
                )
                for name, output in (("main", flow), ("aside", flow.aside))
                if observed_metrics[name]
            ]
            counters = Counter(report_late_records(observed_metrics["deadline"]))
            counters.update(
                {
                    name: observed_metrics[name]
                    for name in flow.counted
                    if observed_metrics[name]
                }
            )
            for task_counters in run_concurrently(spark, *write_tasks):
                counters.update(task_counters)
        if flow.expire:
            flow.expire(watermark)
        elapsed_seconds = time.monotonic() - start_time
        log.info(
            "%s batch %d took %.2f s: %s",
            flow.name,
            batch_id,
            elapsed_seconds,
            dict(counters),
        )
        with self._report_lock:
            if self.metrics:
                self.metrics.record(elapsed_seconds, counters, load_id)
            self.report.batches += 1
            self.report.processing_seconds += elapsed_seconds
            self.report.counters.update(counters)

    def _watermark_before(self, flow: Flow, batch_id: int) -> datetime:
        """Read the previous batch's watermark from the offset log. Spark uses it to filter this batch's late rows."""
        if not batch_id:
            return EPOCH
        offset_entry = HadoopFileSystem(self.spark, self.checkpoint).read_text(
            f"{flow.name}/offsets/{batch_id - 1}"
        )
        return from_micros(
            1000 * json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"]
        )


def late_record_table(df: DataFrame, checkpoint: str) -> Table:
    """Return the table where the service at ``checkpoint`` stores late records from its input ``df``."""
    return Table(
        df.sparkSession, f"{checkpoint}/{LATE_RECORDS}", df.schema.toNullable()
    )


def late_record_side_output(
    df: DataFrame, deadline: Column, checkpoint: str
) -> SideOutput:
    """Return a side output that appends late records to the ``late_record_table``."""
    return SideOutput(df, deadline, late_record_table(df, checkpoint).append)


def store_late_records(
    late_df: DataFrame, table: Table, load_id: LoadId
) -> dict[str, int]:
    """Store late records that a service detected without a watermark, and return the counters for its report."""
    if count := late_df.count():
        table.append(late_df, load_id)
    return report_late_records(count)


def report_late_records(count: int) -> dict[str, int]:
    """Log a warning if there are late records, and return their ``count`` as a service report counter."""
    if not count:
        return {}
    log.warning(
        "set aside %d rows that came too far out of order, or after the service was drained",
        count,
    )
    return {"rows_behind_watermark": count}


def with_end_marker(df: DataFrame, time_col: str, checkpoint: str) -> DataFrame:
    """Union ``df`` with a marker row, emitted when the service at ``checkpoint`` is drained.

    The marker's ``time_col`` is ``END_OF_TIME``. It comes from a separate source, so no write access to the input is needed.
    """
    marker_df = _end_marker_topic(df.sparkSession, checkpoint).stream()
    return df.unionByName(marker_df.toDF(time_col), allowMissingColumns=True)


def with_closing_watermark(
    posts: DataFrame, delay: timedelta, checkpoint: str
) -> DataFrame:
    """Add a watermark on ``created_at`` that the service at ``checkpoint`` can advance to close all windows.

    The watermark never passes the end marker itself, so operators that wait for the watermark never emit it.
    """
    return with_end_marker(posts, "created_at", checkpoint).withWatermark(
        "created_at", to_interval_string(delay)
    )


def _with_side_output(flow: Flow) -> DataFrame:
    """Union the main and side outputs. They must run in one query to see the same watermark in each batch."""
    counter_flags = (
        when(condition, True).alias(name) for name, condition in flow.counted.items()
    )
    main_df = flow.rows.select(struct("*").alias("main"), *counter_flags)
    if not flow.aside:
        return main_df.withColumns(
            {"aside": lit(None).cast("int"), "deadline": lit(None).cast(TIMESTAMP)}
        )
    side_df = flow.aside.rows.select(
        struct("*").alias("aside"), flow.aside.deadline.alias("deadline")
    )
    return main_df.unionByName(side_df, allowMissingColumns=True)


def _end_marker_topic(spark: SparkSession, checkpoint: str) -> FolderTopic:
    return FolderTopic(
        spark,
        f"{checkpoint}/{_END_MARKER_DIR}",
        record(created_at=TIMESTAMP),
        "created_at",
    )
