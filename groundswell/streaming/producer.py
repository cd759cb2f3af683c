"""Feed producer: consumes raw feed frames and publishes validated, enriched posts to the post topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from groundswell.functions.text import Lexicon
from groundswell.operators.posts import enrich_posts
from groundswell.operators.validation import (
    MALFORMED,
    MISSING_REQUIRED,
    OK,
    conform_posts,
)
from groundswell.plans.reuse import materialize
from groundswell.session import run_concurrently
from groundswell.settings import HOUR
from groundswell.sources.feed import (
    POST_COLLECTION,
    SKIPPED,
    is_rejected_frame,
    parse_frames,
)
from groundswell.sources.messages import encode_posts
from groundswell.sources.table import LoadId, Table
from groundswell.sources.topics import Topic
from groundswell.streaming.metrics import ServiceMetrics
from groundswell.streaming.service import (
    END_OF_TIME,
    Flow,
    Service,
    late_record_side_output,
)
from groundswell.streaming.state import dedupe_within_watermark

_COUNTER_BY_STATUS = {OK: "posts_processed"} | {
    status: f"frames_{status}" for status in (SKIPPED, MALFORMED, MISSING_REQUIRED)
}


def build_producer_service(
    frames: DataFrame,
    topic: Topic,
    quarantine: Table,
    checkpoint: str,
    lexicon: Lexicon,
    collection: str = POST_COLLECTION,
    max_out_of_order: timedelta = HOUR,
    metrics: ServiceMetrics | None = None,
) -> Service:
    """Build a service that publishes a message for each frame that creates a valid post, and quarantines bad frames.

    Frames are deduplicated. They may arrive out of order by ``max_out_of_order`` or one hour, whichever is
    greater; older frames go to the late-record side output. Post timestamps are not checked here: late and
    future-dated posts are published like any other.
    """

    def publish_batch(parsed: DataFrame, load: LoadId) -> None:
        posts = enrich_posts(
            conform_posts(parsed.filter(col("status") == OK), "raise"), lexicon
        )
        # Publishing may read its input twice. With a cache, each task would report the whole streaming plan's metrics.
        run_concurrently(
            parsed.sparkSession,
            lambda: topic.publish(
                materialize(encode_posts(posts, "frame_seq", "relayed_at")), load
            ),
            lambda: quarantine.append(parsed.filter(is_rejected_frame()), load),
        )

    # Unparseable lines have no sequence number, so deduplicate them by payload.
    frames = frames.withColumn(
        "unnumbered", when(col("frame_seq").isNull(), col("payload"))
    )
    deduped = dedupe_within_watermark(
        frames, ["frame_seq", "unnumbered"], "relayed_at", max(max_out_of_order, HOUR)
    )
    deadline = coalesce("relayed_at", lit(END_OF_TIME))
    late_output = late_record_side_output(
        frames.drop("unnumbered"), deadline, checkpoint
    )
    counter_conditions = {
        name: col("status") == status for status, name in _COUNTER_BY_STATUS.items()
    }
    flow = Flow(
        "posts",
        parse_frames(deduped, collection=collection),
        publish_batch,
        aside=late_output,
        counted=counter_conditions,
    )
    return Service(checkpoint, flow, metrics=metrics)
