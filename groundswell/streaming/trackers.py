"""Registry of the smaller streaming services, each with its own tables under one directory."""

from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from groundswell.functions.text import Lexicon
from groundswell.schemas import (
    ALERT_RECORD_SCHEMA,
    COUNT_SCHEMA,
    DELIVERY_SCHEMA,
    quarantine_schema,
)
from groundswell.settings import Lateness
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import Table
from groundswell.streaming import (
    cache,
    hashtags,
    heavy_keywords,
    notifications,
    outages,
    posts,
    replies,
    trends,
)
from groundswell.streaming.service import Service

T = TypeVar("T")


class Setup(NamedTuple):
    """A tracker's input ``stream``, its base ``folder``, and optional settings used by some trackers."""

    stream: DataFrame
    folder: str
    lexicon: Lexicon = Lexicon()
    lateness: Lateness = Lateness()

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def store(
        self, factory: Callable[..., T], *args: object, name: str = "output"
    ) -> T:
        """Create a table or table wrapper under the tracker's directory."""
        return factory(self.stream.sparkSession, f"{self.folder}/{name}", *args)


class Tracker(NamedTuple):
    """A service and a ``read`` function that returns its current output."""

    service: Service
    read: Callable[[], DataFrame]


def unique_posts(setup: Setup) -> Tracker:
    table = setup.store(Table, DELIVERY_SCHEMA)
    rejected = setup.store(Table, posts.REJECTED_DELIVERY_SCHEMA, name="set-aside")
    return Tracker(
        posts.build_dedupe_service(
            setup.stream, table, rejected, setup.checkpoint, setup.lateness
        ),
        table.read,
    )


def keyword_counts(setup: Setup) -> Tracker:
    table = setup.store(LakeTable, COUNT_SCHEMA, "window_start")
    service = trends.build_count_service(
        setup.stream, table, setup.checkpoint, setup.lexicon, lateness=setup.lateness
    )
    return Tracker(service, lambda: table.read().select(*COUNT_SCHEMA.names))


def top_keywords(setup: Setup) -> Tracker:
    summary = setup.store(heavy_keywords.HeavyHitterSummary)
    settings = (setup.lexicon, setup.lateness)
    service = heavy_keywords.build_heavy_keyword_service(
        setup.stream, summary, setup.checkpoint, *settings
    )
    return Tracker(service, summary.read)


def hashtag_totals(setup: Setup) -> Tracker:
    table = setup.store(hashtags.totals_table)
    return Tracker(
        hashtags.build_totals_service(
            setup.stream, table, setup.checkpoint, setup.lateness
        ),
        table.read,
    )


def hashtag_sessions(setup: Setup) -> Tracker:
    table = setup.store(Table, hashtags.SESSION_SCHEMA)
    return Tracker(
        hashtags.build_session_service(
            setup.stream, table, setup.checkpoint, lateness=setup.lateness
        ),
        table.read,
    )


def reply_matches(setup: Setup) -> Tracker:
    table = setup.store(Table, replies.REPLY_MATCH_SCHEMA)
    return Tracker(
        replies.build_reply_service(
            setup.stream, table, setup.checkpoint, lateness=setup.lateness
        ),
        table.read,
    )


def trend_cache(setup: Setup) -> Tracker:
    cache_store = setup.store(cache.TrendCache)
    quarantine = setup.store(
        LakeTable,
        quarantine_schema(ALERT_RECORD_SCHEMA),
        "emitted_at",
        name="quarantine",
    )
    return Tracker(
        cache.build_cache_service(
            setup.stream, cache_store, quarantine, setup.checkpoint
        ),
        cache_store.read,
    )


def alert_notifications(setup: Setup) -> Tracker:
    table = setup.store(Table, notifications.NOTIFICATION_SCHEMA)
    disorder = setup.lateness.disorder
    service = notifications.build_notification_service(
        setup.stream, table, setup.checkpoint, disorder=disorder
    )
    return Tracker(service, table.read)


def service_outages(setup: Setup) -> Tracker:
    outage_store = setup.store(outages.OutageStore)
    return Tracker(
        outages.build_outage_service(setup.stream, outage_store, setup.checkpoint),
        outage_store.read,
    )


# Maps each tracker factory to the name of its input dataset.
TRACKERS: dict[Callable[[Setup], Tracker], str] = {
    unique_posts: "posts",
    keyword_counts: "posts",
    top_keywords: "posts",
    hashtag_totals: "posts",
    hashtag_sessions: "posts",
    reply_matches: "posts",
    trend_cache: "alert_records",
    alert_notifications: "alert_records",
    service_outages: "metric_samples",
}
