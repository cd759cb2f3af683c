"""The end-to-end streaming pipeline: producer, processor and alert consumers, connected through topics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from groundswell.functions.text import Lexicon
from groundswell.models.wording import Wording
from groundswell.settings import BatchLimit, Lateness, TrendRules
from groundswell.sources.feed import POST_COLLECTION, REJECTED_FRAME_SCHEMA
from groundswell.sources.table import Table
from groundswell.sources.topics import FolderTopic
from groundswell.streaming.metrics import JOBS, ServiceMetrics
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from groundswell.streaming.producer import build_producer_service
from groundswell.streaming.progress import StreamProgress
from groundswell.streaming.service import Service
from groundswell.streaming.serving import ServingLayer, build_serving


@dataclass(frozen=True)
class StreamingPipeline:
    """The pipeline's services. Each has its own checkpoint, so it can stop and resume independently."""

    producer: Service
    processor: Service
    serving: ServingLayer
    tables: ProcessorTables


def build_pipeline(
    frames: DataFrame,
    root: str,
    lexicon: Lexicon,
    rules: TrendRules = TrendRules(),
    lateness: Lateness = Lateness(),
    collection: str = POST_COLLECTION,
    limit: BatchLimit | None = BatchLimit(),
    metrics: str | None = None,
    normalizer: Wording = Wording(),
) -> StreamingPipeline:
    """Build the pipeline from a stream of raw ``frames`` to alerts, with topics, lake and checkpoints under ``root``.

    If ``metrics`` is set, the producer and processor write their health metrics to that directory.
    """
    spark = frames.sparkSession
    post_topic = FolderTopic(spark, f"{root}/topics/posts")
    alert_topic = FolderTopic(spark, f"{root}/topics/alerts")
    quarantine = Table(spark, f"{root}/lake/quarantine/frames", REJECTED_FRAME_SCHEMA)
    tables = ProcessorTables.under(spark, f"{root}/lake")
    checkpoint_root = f"{root}/checkpoints"
    disorder = lateness.disorder
    producer_metrics, processor_metrics = (
        metrics and ServiceMetrics(spark, metrics, job) for job in JOBS
    )
    processor_args = (
        lexicon,
        rules,
        lateness,
        processor_metrics,
        metrics and StreamProgress(spark, metrics),
        normalizer,
    )
    return StreamingPipeline(
        build_producer_service(
            frames,
            post_topic,
            quarantine,
            f"{checkpoint_root}/producer",
            lexicon,
            collection,
            disorder,
            producer_metrics,
        ),
        build_processor_service(
            post_topic.stream(limit),
            alert_topic,
            tables,
            f"{checkpoint_root}/processor",
            *processor_args,
        ),
        build_serving(
            alert_topic.stream(limit), f"{root}/lake", checkpoint_root, disorder
        ),
        tables,
    )
