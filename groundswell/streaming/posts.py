"""Streaming services that deduplicate and archive posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from groundswell.operators.posts import with_delivery_status
from groundswell.operators.validation import OK, OUT_OF_ORDER
from groundswell.plans.ranking import first_per_key
from groundswell.schemas import DELIVERY_SCHEMA, POST_SCHEMA, STRING, record
from groundswell.session import run_concurrently
from groundswell.settings import Lateness
from groundswell.sources.keyed import DedupWriter
from groundswell.sources.messages import CONSUMED_POST_SCHEMA, TOPIC_ORDER, decode_posts
from groundswell.sources.table import LoadId, Table
from groundswell.streaming.service import Flow, Service, SideOutput
from groundswell.streaming.state import new_posts

REJECTED_DELIVERY_SCHEMA = record(DELIVERY_SCHEMA, status=STRING)


def build_dedupe_service(
    deliveries: DataFrame,
    posts: Table,
    quarantine: Table,
    checkpoint: str,
    lateness: Lateness = Lateness(),
) -> Service:
    """Build a service that appends each post's first on-time delivery to ``posts`` and rejected rows to ``quarantine``."""
    rejected_output = SideOutput(
        with_delivery_status(deliveries, lateness),
        when(col("status") == OK, col("created_at")),
        lambda df, load: quarantine.append(
            df.replace(OK, OUT_OF_ORDER, "status"), load
        ),
    )
    deduped = new_posts(deliveries, lateness, *POST_SCHEMA.names)
    return Service(
        checkpoint, Flow("posts", deduped, posts.append, aside=rejected_output)
    )


def build_archive_service(
    messages: DataFrame, lake: Table, quarantine: Table, checkpoint: str
) -> Service:
    """Build a service that stores the first valid message per URI in ``lake``, however late it or its duplicates arrive.

    No watermark could safely evict a URI, so deduplication uses the lake's URI index instead of streaming state.
    """
    dedup_writer = DedupWriter(lake, "uri")

    def write_posts(decoded: DataFrame, load: LoadId) -> None:
        valid_posts = decoded.filter(col("status") == OK).select(
            *CONSUMED_POST_SCHEMA.names
        )
        dedup_writer.insert(first_per_key(valid_posts, ["uri"], TOPIC_ORDER), load)

    def write_rejected(decoded: DataFrame, load: LoadId) -> None:
        quarantine.append_unseen(decoded.filter(col("status") != OK), load)

    def write_batch(decoded: DataFrame, load: LoadId) -> None:
        run_concurrently(
            decoded.sparkSession,
            lambda: write_posts(decoded, load),
            lambda: write_rejected(decoded, load),
        )

    return Service(checkpoint, Flow("posts", decode_posts(messages), write_batch))
