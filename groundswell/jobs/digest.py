"""Maintain the daily story digest table."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.functions.text import Lexicon
from groundswell.functions.times import utc_date
from groundswell.operators.summaries import STORY, story_digest
from groundswell.operators.terms import TERM_COLUMNS, with_keyword_terms
from groundswell.operators.trends import detect_trends
from groundswell.plans.reuse import cached, materialize, short_lived_steps
from groundswell.settings import TrendRules
from groundswell.sources.table import Partitioning, Table


def digest_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, STORY, Partitioning("digest_date", utc_date("story_start"))
    )


def publish_digest(
    posts: DataFrame, digest: Table, lexicon: Lexicon, rules: TrendRules
) -> None:
    """Build stories from the deduplicated ``posts`` and overwrite their date partitions in ``digest``.

    Other partitions are left unchanged, and rerunning does not create duplicates.
    """
    terms = with_keyword_terms(posts, lexicon, rules.longest_phrase).select(
        *TERM_COLUMNS, "reply_to"
    )
    with short_lived_steps(posts.sparkSession), cached(terms):
        alerts = materialize(detect_trends(terms, rules).drop("sample_posts"))
        stories = materialize(story_digest(alerts, terms, rules))
        digest.replace(stories, digest.partitions_of(stories))
