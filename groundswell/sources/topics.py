"""Message transports between services: a folder of append-only segments, or a Kafka topic."""

import uuid
from datetime import UTC, date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from groundswell.schemas import MESSAGE_SCHEMA
from groundswell.settings import BatchLimit
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.table import LoadId

Reader = DataFrameReader | DataStreamReader

KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """A topic that one job publishes to and others consume, as a batch or as a stream of bounded micro-batches."""

    def publish(self, df: DataFrame, load: LoadId | None = None) -> None: ...

    def read(self) -> DataFrame: ...

    def stream(self, limit: BatchLimit | None = BatchLimit()) -> DataFrame: ...


class FolderTopic:
    """A topic backed by a folder of files with a declared schema, by default Parquet files of keyed messages.

    Each segment is written to a hidden staging folder and then renamed, so readers never see a partial write,
    and republishing a load is a no-op. This requires a file system with atomic folder renames.
    Files are range-partitioned by the ``arrived_at`` column, so a stream that reads a segment over several
    micro-batches receives the rows in order.

    Segments are stored under their UTC publish date, regardless of row timestamps. A stream lists its folders
    before every micro-batch, so a consumer that has read everything published before a given date can pass it
    as ``since`` and keep its checkpoint: earlier dates are then neither listed nor read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = MESSAGE_SCHEMA,
        arrived_at: str = "appended_at",
        since: date | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.arrived_at = arrived_at
        self.since = since
        self._files = HadoopFileSystem(spark, path)

    def publish(
        self, df: DataFrame, load: LoadId | None = None, files: int | None = None
    ) -> None:
        """Publish ``df`` as one segment. ``files`` sets the file count, which otherwise depends on the data size."""
        attempt_id = uuid.uuid4().hex
        segment = (
            f"segment-{load.writer}-{load.number:010d}"
            if load
            else f"segment-{attempt_id}"
        )
        if not (load and self._holds(segment)):
            staging_dir = f"_draft-{attempt_id}"
            # The hash acts as a salt, so rows with a skewed timestamp can be split across several files.
            df = df.select(*self.schema.names)
            range_cols = [self.arrived_at, F.hash(*self.schema.names)]
            partitioned_df = (
                df.repartitionByRange(files, *range_cols)
                if files
                else df.repartitionByRange(*range_cols)
            )
            self._save(partitioned_df, self._files.path(staging_dir))
            self._files.stamp_in_order(
                sorted(self._files.matching(f"{staging_dir}/part-*"))
            )
            publish_date = _today().isoformat()
            HadoopFileSystem(self.spark, self._files.path(publish_date)).create_root()
            self._files.publish(staging_dir, f"{publish_date}/{segment}")

    def read(self) -> DataFrame:
        if self.since and not self._files.matching(date_glob_from(self.since)):
            return self.spark.createDataFrame([], self.schema)
        return self._open(self.spark.read)

    def stream(self, limit: BatchLimit | None = BatchLimit()) -> DataFrame:
        reader = self.spark.readStream
        return self._open(
            reader.option("maxBytesPerTrigger", limit.bytes) if limit else reader
        )

    def _holds(self, segment: str) -> bool:
        """Check whether ``segment`` exists under any date, or at the root for topics without date folders."""
        return self._files.exists(segment) or bool(
            self._files.matching(f"????-??-??/{segment}")
        )

    def _open(self, reader: Reader) -> DataFrame:
        # A consumer may start before anything has been published.
        self._files.create_root()
        path = (
            self._files.path(date_glob_from(self.since))
            if self.since
            else self._files.root
        )
        return self._load(reader.option("recursiveFileLookup", "true"), path)

    def _load(self, reader: Reader, path: str) -> DataFrame:
        return reader.schema(self.schema).parquet(path)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class KafkaTopic:
    """A Kafka topic of keyed messages. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once, and the broker assigns each message its offset and timestamp.
    """

    def __init__(self, spark: SparkSession, servers: str, name: str) -> None:
        self.spark = spark
        self.servers = servers
        self.name = name

    def publish(self, df: DataFrame, load: LoadId | None = None) -> None:
        writer = to_kafka_records(df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._read_options)
        )

    def stream(self, limit: BatchLimit | None = BatchLimit()) -> DataFrame:
        limit_options = {"maxOffsetsPerTrigger": limit.messages} if limit else {}
        return from_kafka_records(
            self.spark.readStream.load(
                format="kafka", **self._read_options, **limit_options
            )
        )

    @property
    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


def open_topic(spark: SparkSession, address: str, since: date | None = None) -> Topic:
    """The topic of keyed messages at ``kafka://<servers>/<name>``, or in the folder ``address``."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address, since=since)
    if since:
        raise ValueError(
            "only a folder has days to skip; a broker's topic resumes from the checkpoint's offsets"
        )
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<name>, got {address}")
    return KafkaTopic(spark, servers, name)


def date_glob_from(first: date) -> str:
    """Build a glob matching ISO dates from ``first`` onward. A date is later if its first differing digit is greater."""
    iso_date = first.isoformat()
    later_patterns = [
        f"{iso_date[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(iso_date)
        if digit not in "-9"
    ]
    return "{" + ",".join([iso_date, *later_patterns]) + "}"


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def _today() -> date:
    return datetime.now(UTC).date()
