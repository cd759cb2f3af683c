"""Test that stages holding per-word state process only a small number of posts per task."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from groundswell.models.automation import score_automation
from groundswell.operators import trends
from groundswell.operators.vocabulary import find_stop_word_candidates
from groundswell.queries import models
from groundswell.session import session_settings
from tests.builders import (
    at,
    make_posts_by_authors,
    make_post,
    with_terms,
    write_inputs,
)


@pytest.fixture
def watched(spark, monkeypatch):
    """Yield shuffled posts that exceed the target task size, and an Observation of how many ``tasks`` read them."""
    monkeypatch.setattr("groundswell.plans.reuse._SMALL_TASK_BYTES", 2000)
    posts = with_terms(
        spark,
        [
            make_post("rain again", at(n), f"a{n % 50}", language="en")
            for n in range(600)
        ],
    )
    observation = Observation()
    task_count = (F.max("task") + 1).alias("tasks")
    posts = (
        posts.repartition("uri")
        .withColumn("task", spark_partition_id())
        .observe(observation, task_count)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        yield posts, observation


def test_stop_word_candidates_task_count_scales_with_input_size(spark, watched):
    posts, observation = watched
    assert len(find_stop_word_candidates(posts).collect()) == 2
    assert observation.get["tasks"] > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_automation_scoring_task_count_scales_with_input_size(spark, watched, tmp_path):
    posts, observation = watched
    assert score_automation(posts, str(tmp_path)).count() == 50
    assert observation.get["tasks"] > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_trends_without_automation_task_count_scales_with_term_count(
    spark, tmp_path, monkeypatch
):
    original_term_growth = trends.term_growth
    partition_counts = []

    def term_growth_spy(*args):
        growth = original_term_growth(*args)
        partition_counts.append(growth.rdd.getNumPartitions())
        return growth

    monkeypatch.setattr("groundswell.plans.reuse._SMALL_TASK_BYTES", 2000)
    monkeypatch.setattr(trends, "term_growth", term_growth_spy)
    input_dir = write_inputs(
        tmp_path,
        posts=make_posts_by_authors(" ".join(f"word{i}" for i in range(600)), at(30)),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
        ):
            assert models.trends_without_automation(spark, input_dir).count() == 20
    assert partition_counts[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))
