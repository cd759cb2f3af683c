"""Models trained on the stored posts. Predictive models hold out the last two days of the week."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.models import (
    automation,
    forecast,
    languages,
    persistence,
    shapes,
    similarity,
    topics,
)
from groundswell.operators.terms import TERM_COLUMNS
from groundswell.operators.trends import detect_trends
from groundswell.plans.reuse import cached, materialize, use_small_tasks
from groundswell.queries.common import (
    RULES,
    WEEK,
    load_keyword_posts,
    load_stored_posts,
)
from groundswell.session import new_work_dir
from groundswell.settings import DAY

HOLDOUT_START = WEEK.end - 2 * DAY


def language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on labeled posts before the holdout, and predict the language of all other posts."""
    return languages.classify_languages(
        load_stored_posts(spark, data_dir),
        HOLDOUT_START,
        new_work_dir(spark, "languages"),
    )


def trend_persistence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on alerts before the holdout, and predict the probability that each later alert persists."""
    with cached(load_keyword_posts(spark, data_dir).select(*TERM_COLUMNS)) as posts:
        alerts = materialize(detect_trends(posts, RULES).drop("sample_posts"))
        examples = materialize(
            persistence.build_alert_examples(alerts, posts, RULES.windows)
        )
    return persistence.predict_persistence(
        examples, RULES.windows, HOLDOUT_START, new_work_dir(spark, "persistence")
    )


def keyword_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of established keywords for each holdout hour from the preceding hours."""
    work_dir = new_work_dir(spark, "forecast")
    return forecast.forecast_keyword_volumes(
        load_keyword_posts(spark, data_dir), WEEK, HOLDOUT_START, work_dir
    )


def keyword_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each keyword and date to one of four clusters by the shape of its daily usage curve."""
    return shapes.cluster_shapes(
        shapes.compute_daily_shapes(load_keyword_posts(spark, data_dir)),
        new_work_dir(spark, "shapes"),
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on post text, and compute each topic's hourly volume and growth."""
    return topics.track_topics(
        load_keyword_posts(spark, data_dir), new_work_dir(spark, "topics")
    )


def similar_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords with similar co-occurring words and hourly usage, as merge candidates."""
    return similarity.similar_keywords(
        similarity.build_keyword_profiles(load_keyword_posts(spark, data_dir))
    )


def automated_author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's timing and text features, and the predicted probability that the account is automated."""
    return automation.score_automation(
        load_stored_posts(spark, data_dir), new_work_dir(spark, "automation")
    )


def trends_without_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keyword trends, excluding posts from accounts classified as automated."""
    automated_authors = materialize(
        automated_author_scores(spark, data_dir)
        .filter("is_automated")
        .select("author_did")
    )
    with cached(
        load_keyword_posts(spark, data_dir)
        .join(automated_authors, "author_did", "anti")
        .select(*TERM_COLUMNS)
    ) as posts:
        with use_small_tasks(spark):
            return materialize(detect_trends(posts, RULES))
