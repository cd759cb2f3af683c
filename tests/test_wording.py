"""Tests for word segmentation and spelling correction in the streaming services. The words are synthetic, and some are deliberately misspelt."""

import pytest

from groundswell import TrendRules
from groundswell.jobs.alerts import backfill_alerts
from groundswell.models.segmentation import VOCABULARY_SCHEMA
from groundswell.models.wording import CORRECTION_SCHEMA, Wording
from groundswell.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA
from groundswell.settings import MINUTE, Period, Windows
from groundswell.sources.topics import FolderTopic
from groundswell.streaming.early import AlertLog, build_early_alert_service
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from tests.builders import (
    LEXICON,
    StreamingSource,
    at,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    post_message,
)
from tests.compare import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_state_partitions")

RULES = TrendRules(Windows(10 * MINUTE, 10 * MINUTE))
CLAUSE_POSTS = [
    make_post(f"{prefix}ひまわり{suffix}", at(1), prefix)
    for prefix, suffix in zip("あいうえお", "かきくけこ", strict=True)
]
MISSPELT_POST = make_post("Eclipze", at(2), "z")
# The last two posts are redeliveries with different text and must be dropped as duplicates.
POSTS = [*CLAUSE_POSTS, *make_posts_by_authors("eclipse", at(1), 4), MISSPELT_POST]
POSTS += [
    row | {"text": "ひまわりひまわり eclipze eclipze"}
    for row in (CLAUSE_POSTS[0], MISSPELT_POST)
]
EXPECTED_TRENDS = [("eclipse", 5, 5), ("ひまわり", 5, 5)]


@pytest.fixture
def wording(spark):
    correction = {
        "normalized_keyword": "eclipze",
        "correction": "eclipse",
        "canonical_keyword": "eclipse",
    }
    return Wording(
        make_dataframe(spark, [{"word": "ひまわり", "cost": 1.0}], VOCABULARY_SCHEMA),
        make_dataframe(spark, [correction], CORRECTION_SCHEMA),
    )


def collect_trends(alerts):
    return collect_sorted_tuples(alerts, "keyword", "frequency", "unique_authors")


def test_posts_with_same_uri_are_normalized_independently(spark, wording):
    texts = ["あひまわり eclipze", "eclipze ひまわりひまわり eclipce", ""]
    posts = make_dataframe(
        spark,
        [make_post(text, at(minute), uri="same") for minute, text in enumerate(texts)],
    )
    assert collect_sorted_tuples(
        wording.with_terms(posts, LEXICON), "created_at", "uri", "terms"
    ) == [
        (at(0), "same", ["ひまわり", "eclipse"]),
        (at(1), "same", ["eclipse", "ひまわり", "ひまわり", "eclipce"]),
        (at(2), "same", []),
    ]


def test_processor_matches_backfill_and_stores_original_text(spark, tmp_path, wording):
    source = StreamingSource(spark, tmp_path, MESSAGE_SCHEMA, "appended_at")
    tables = ProcessorTables.under(spark, f"{tmp_path}/lake")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    checkpoint = f"{tmp_path}/checkpoint"
    service = build_processor_service(
        source.stream, topic, tables, checkpoint, LEXICON, RULES, wording=wording
    )
    source.feed(service, map(post_message, POSTS))
    service.drain()
    streaming_alerts = collect_sorted_tuples(tables.alerts.read(), *ALERT_SCHEMA.names)
    assert collect_trends(tables.alerts.read()) == EXPECTED_TRENDS
    assert collect_sorted_tuples(tables.counts.read(), "keyword", "count") == [
        ("Eclipze", 1),
        ("eclipse", 4),
        ("ひまわり", 5),
    ]
    assert collect_sorted_tuples(tables.posts.read(), "text") == sorted(
        (row["text"],) for row in POSTS[:-2]
    )

    backfill_alerts(
        tables.posts, tables.alerts, Period(at(0), at(10)), LEXICON, RULES, wording
    )
    assert collect_sorted_tuples(
        tables.alerts.read(), "origin", *ALERT_SCHEMA.names
    ) == [("backfill", *alert) for alert in streaming_alerts]


def test_early_alerts_apply_same_text_normalization(spark, tmp_path, wording):
    source = StreamingSource(spark, tmp_path, MESSAGE_SCHEMA, "appended_at")
    alert_log = AlertLog(spark, f"{tmp_path}/log")
    quarantine = ProcessorTables.under(spark, f"{tmp_path}/lake").quarantine
    checkpoint = f"{tmp_path}/checkpoint"
    service = build_early_alert_service(
        source.stream,
        alert_log,
        quarantine,
        checkpoint,
        LEXICON,
        RULES,
        wording=wording,
    )
    source.feed(service, map(post_message, [*POSTS, make_post("later", at(20))]))
    assert collect_trends(alert_log.standing()) == EXPECTED_TRENDS
