"""Parse the raw feed: JSON frames that create, update or delete posts and other records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, get, lit, nullif, when
from pyspark.sql.types import ArrayType

from groundswell.functions.text import primary_language
from groundswell.functions.times import parse_iso_time
from groundswell.functions.wire import JSON_WRITE_OPTIONS, parse_json_object
from groundswell.operators.validation import MALFORMED, MISSING_REQUIRED, OK, any_null
from groundswell.schemas import (
    DELIVERY_SCHEMA,
    FRAME_SCHEMA,
    STRING,
    STRING_ARRAY,
    record,
)
from groundswell.sources.topics import FolderTopic, Reader

POST_COLLECTION = "example.feed.post"
REACTION_COLLECTIONS = {
    "like": "example.feed.like",
    "repost": "example.feed.repost",
    "follow": "example.graph.follow",
}
SKIPPED = "skipped"

REJECTED_FRAME_SCHEMA = record(FRAME_SCHEMA, status=STRING)

_PAYLOAD_SCHEMA = record(
    did=STRING,
    op=STRING,
    collection=STRING,
    rkey=STRING,
    record=record(
        text=STRING,
        createdAt=STRING,
        langs=STRING_ARRAY,
        reply=record(parent=STRING),
        facets=ArrayType(record(type=STRING, value=STRING)),
    ),
)
_REACTION_SCHEMA = record(
    did=STRING, op=STRING, collection=STRING, record=record(subject=STRING)
)


class FrameLandingZone(FolderTopic):
    """The landing directory for raw frames in JSON Lines format.

    A corrupt line becomes the payload of a frame with a null ``frame_seq``, which routes it to quarantine.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, FRAME_SCHEMA, "relayed_at")

    def _load(self, reader: Reader, path: str) -> DataFrame:
        json_reader = reader.schema(record(FRAME_SCHEMA, unreadable=STRING)).option(
            "timeZone", "UTC"
        )
        return json_reader.json(path, columnNameOfCorruptRecord="unreadable").select(
            when(col("unreadable").isNull(), col("frame_seq")).alias("frame_seq"),
            "relayed_at",
            coalesce("unreadable", "payload").alias("payload"),
        )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**JSON_WRITE_OPTIONS).json(path)


def parse_frames(
    frames: DataFrame,
    operations: Sequence[str] = ("create",),
    collection: str = POST_COLLECTION,
) -> DataFrame:
    """Parse each payload into ``status``, plus ``op`` and the post fields, which are null unless the status is 'ok'.

    The status is 'skipped' unless the frame applies one of ``operations`` to ``collection``; 'missing_required'
    if it lacks an author, record key, text or timestamp; and 'malformed' if the frame or its timestamp cannot
    be parsed. Deletes require only an author and a record key.
    """
    frame = col("_frame")
    body = col("_frame.record")
    has_body = frame["op"] != "delete"
    matches_filter = frame["op"].isin(*operations) & (frame["collection"] == collection)
    status = (
        when(any_null(frame, col("frame_seq"), col("relayed_at")), MALFORMED)
        .when(~matches_filter.eqNullSafe(True), SKIPPED)
        .when(any_null(frame["did"], frame["rkey"]), MISSING_REQUIRED)
        .when(has_body & any_null(body["text"], body["createdAt"]), MISSING_REQUIRED)
        .when(has_body & col("_created_at").isNull(), MALFORMED)
        .otherwise(OK)
    )
    fields = {
        "op": frame["op"],
        "uri": concat(
            lit("at://"), frame["did"], lit(f"/{collection}/"), frame["rkey"]
        ),
        "author_did": frame["did"],
        "text": body["text"],
        "created_at": col("_created_at"),
        "language": nullif(primary_language(get(body["langs"], 0)), lit("")),
        "reply_to": body["reply"]["parent"],
        "mentions": _extract_facet_values(body["facets"], "mention"),
        "hashtags": _extract_facet_values(body["facets"], "tag"),
    }
    return (
        frames.withColumn("_frame", parse_json_object(col("payload"), _PAYLOAD_SCHEMA))
        .withColumn("_created_at", parse_iso_time(body["createdAt"]))
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == OK, value) for name, value in fields.items()}
        )
        .drop("_frame", "_created_at")
    )


def extract_created_posts(frames: DataFrame) -> DataFrame:
    """Return the valid posts created by ``frames`` as deliveries, with each frame's sequence number and relay time."""
    posts = parse_frames(frames).filter(col("status") == OK)
    return posts.withColumnsRenamed(
        {"frame_seq": "seq", "relayed_at": "ingested_at"}
    ).select(*DELIVERY_SCHEMA.names)


def parse_reactions(
    frames: DataFrame, collections: Mapping[str, str] = REACTION_COLLECTIONS
) -> DataFrame:
    """Return the ``did``, ``kind`` and ``subject`` of every frame that creates a record in one of ``collections``."""
    reaction_kind = coalesce(
        *(
            when(col("frame.collection") == name, kind)
            for kind, name in collections.items()
        )
    )
    return (
        frames.select(
            parse_json_object(col("payload"), _REACTION_SCHEMA).alias("frame")
        )
        .filter(col("frame.op") == "create")
        .select("frame.did", reaction_kind.alias("kind"), "frame.record.subject")
        .dropna()
    )


def is_rejected_frame() -> Column:
    """Return a predicate for parsed frames to quarantine. Skipped frames are filtered out rather than invalid."""
    return col("status").isin(MALFORMED, MISSING_REQUIRED)


def _extract_facet_values(facets: Column, facet_type: str) -> Column:
    matching_facets = F.filter(facets, lambda facet: facet["type"] == facet_type)
    return coalesce(matching_facets["value"], array().cast(STRING_ARRAY))
