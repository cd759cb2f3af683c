"""Builders for small test inputs. All accounts, posts and texts are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundswell.functions.text import Lexicon
from groundswell.operators.terms import with_keyword_terms
from groundswell.schemas import DELIVERY_SCHEMA
from groundswell.sources.inputs import INPUT_SCHEMAS, input_path
from groundswell.sources.topics import FolderTopic

START = datetime(2024, 3, 4, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
LEXICON = Lexicon(
    {"en": frozenset({"the", "and", "was"}), "de": frozenset({"der", "und", "was"})}
)

_numbers = itertools.count(1)


def at(minutes: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from the start of the sample week."""
    return START + timedelta(minutes=minutes, **more)


def make_post(
    text: str | None = "",
    created_at: datetime | None = START,
    author: str | None = "a",
    **fields,
) -> dict:
    """Build a delivery with a unique ``uri`` and ``seq``, ingested at its creation time. ``fields`` override the defaults."""
    seq = next(_numbers)
    row = {
        "seq": seq,
        "uri": f"p{seq:06d}",
        "author_did": author,
        "text": text,
        "created_at": created_at,
    }
    return row | {"ingested_at": created_at or START} | fields


def make_posts_by_authors(
    text: str, created_at: datetime, num_authors: int = 5, **fields
) -> list[dict]:
    """Build posts with the same text from ``num_authors`` distinct authors."""
    return [make_post(text, created_at, f"a{n}", **fields) for n in range(num_authors)]


def count_record(
    keyword: str | None = "rain", start: float = 0, length: float = 10, **fields
) -> dict:
    row = {"keyword": keyword, "normalized_keyword": keyword, "count": 9}
    return _make_windowed_record(start, length) | row | fields


def alert_record(
    keyword: str | None = "rain", start: float = 0, length: float = 10, **fields
) -> dict:
    row = {
        "keyword": keyword,
        "frequency": 9,
        "growth_rate": 80.0,
        "confidence_score": 0.9,
        "rank": 1,
    }
    return _make_windowed_record(start, length) | row | {"sample_posts": ["p"]} | fields


def sample(value: float, ts: datetime, metric: str = "up", **fields) -> dict:
    return {
        "metric": metric,
        "job": "kafka",
        "instance": "test:1",
        "labels": "",
        "ts": ts,
        "value": value,
    } | fields


def frame(payload: str | None, relayed_at: datetime = START, **fields) -> dict:
    return {
        "frame_seq": next(_numbers),
        "relayed_at": relayed_at,
        "payload": payload,
    } | fields


def make_post_frame(
    text: str | None = "hi",
    time: datetime = START,
    op: str = "create",
    did="a",
    rkey=None,
    **record,
) -> dict:
    """Build a feed frame that applies ``op`` to a post."""
    body = {
        "did": did,
        "op": op,
        "collection": "example.feed.post",
        "rkey": rkey or f"k{next(_numbers)}",
    }
    if op != "delete":
        body["record"] = {"text": text, "createdAt": time.isoformat()} | record
    return frame(json.dumps(body), time)


def make_reaction_frame(
    kind: str, did: str | None, subject: str, op: str = "create"
) -> dict:
    return frame(
        json.dumps(
            {
                "did": did,
                "op": op,
                "collection": f"example.{kind}",
                "record": {"subject": subject},
            }
        )
    )


def make_message(value: bytes | None, appended_at: datetime = START, **fields) -> dict:
    return {
        "partition_id": 900,
        "msg_offset": next(_numbers),
        "appended_at": appended_at,
        "msg_value": value,
    } | fields


def post_message(delivery: dict, **replaced) -> dict:
    """Serialize ``delivery`` as a JSON message, overriding the fields given in ``replaced``."""
    return make_message(
        json.dumps(delivery | replaced, default=datetime.isoformat).encode(),
        delivery["ingested_at"],
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = DELIVERY_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def with_terms(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    return with_keyword_terms(make_dataframe(spark, posts), LEXICON)


class StreamingSource:
    """A file-based streaming source for tests. ``feed`` publishes rows and runs the service until it catches up."""

    def __init__(
        self, spark, base_dir, schema=DELIVERY_SCHEMA, arrived_at="ingested_at"
    ):
        self.topic = FolderTopic(spark, f"{base_dir}/input", schema, arrived_at)
        self.stream = self.topic.stream()

    def feed(self, service, rows):
        self.topic.publish(
            make_dataframe(self.topic.spark, rows, self.topic.schema), files=1
        )
        return service.catch_up()


def write_inputs(
    target_dir: Path, base: str | None = None, **rows_by_table: list[dict]
) -> str:
    """Write every input table to ``target_dir``, appending ``rows_by_table`` to the rows from ``base`` if given."""
    for name, schema in INPUT_SCHEMAS.items():
        base_rows = pq.read_table(input_path(base, name)).to_pylist() if base else []
        pq.write_table(
            _to_arrow_table(base_rows + rows_by_table.get(name, []), schema),
            input_path(str(target_dir), name),
        )
    return str(target_dir)


def _make_windowed_record(start: float, length: float) -> dict:
    timestamps = {
        "window_start": at(start),
        "window_end": at(start + length),
        "emitted_at": at(start + length),
    }
    return {"record_id": next(_numbers), "unique_authors": 4} | timestamps


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
