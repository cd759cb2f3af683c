"""Tests that skew-safe operations match their naive equivalents and produce the expected query plans."""

import contextlib
import io
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, md5, sha1, shiftright

from groundswell.operators.conversations import build_interaction_edges
from groundswell.operators.trends import detect_trends
from groundswell.plans.joins import join_summary
from groundswell.plans.ordered import (
    exact_percentiles,
    with_position,
    with_previous,
    with_running_max,
    with_running_total,
)
from groundswell.plans.ranking import collect_smallest_values, top_k
from groundswell.plans.reuse import materialize
from groundswell.queries import counts, monitoring, text
from groundswell.queries.common import RULES, load_keyword_posts
from groundswell.schemas import LONG, STRING, record
from groundswell.session import session_settings
from groundswell.sources.feed import parse_frames
from groundswell.sources.inputs import read_input
from groundswell.sources.keyed import DedupWriter
from groundswell.sources.table import Table
from tests.builders import make_dataframe, make_post
from tests.compare import assert_same_rows, collect_sorted_tuples

ROW_SCHEMA = record(key=LONG, place=LONG, amount=LONG)


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture(scope="module")
def numbers():
    rng = random.Random(2)
    magnitudes = [3, 2**10, 2**22, 2**43, 2**55]
    return [
        {
            "key": key,
            "place": position,
            "amount": rng.randrange(-(limit := rng.choice(magnitudes)), limit),
        }
        for key, size in enumerate([1, 2, 100, 301])
        for position in rng.sample(range(-500, 500), size)
    ]


def test_lag_and_running_aggregates_carry_across_blocks(spark, numbers):
    df = make_dataframe(spark, numbers, ROW_SCHEMA)
    block = shiftright("place", 4)
    key_window = Window.partitionBy("key").orderBy("place")
    expected_lag = df.withColumns(
        {f"previous_{name}": lag(name).over(key_window) for name in ("place", "amount")}
    )
    assert_same_rows(
        with_previous(df, ["key"], "place", block, ["amount"]), expected_lag
    )
    expected_total = df.withColumn("total", F.sum("amount").over(key_window))
    assert_same_rows(
        with_running_total(df, ["key"], "place", block, "amount", "total"),
        expected_total,
    )
    expected_max = df.withColumn("highest", F.max("amount").over(key_window))
    assert_same_rows(
        with_running_max(df, ["key"], "place", block, "amount", "highest"), expected_max
    )


def test_exact_percentiles_match_sort_based_reference(spark, numbers):
    percents = [1, 37, 50, 99, 100]
    expected = []
    for key in range(4):
        amounts = sorted(row["amount"] for row in numbers if row["key"] == key)
        expected.append(
            (
                key,
                *(
                    amounts[math.ceil(len(amounts) * percent / 100) - 1]
                    for percent in percents
                ),
            )
        )
    assert (
        collect_sorted_tuples(
            exact_percentiles(
                make_dataframe(spark, numbers, ROW_SCHEMA), ["key"], "amount", percents
            )
        )
        == expected
    )


def test_group_limit_is_applied_before_shuffle(spark, numbers):
    df = materialize(make_dataframe(spark, numbers, ROW_SCHEMA))
    assert ", 1000, Partial" in get_query_plan(top_k(df, ["key"], ["place"], 1000))
    assert ", 3, Partial" in get_query_plan(
        collect_smallest_values(df, ["key"], "amount", 3, "smallest")
    )


def test_top_k_is_sharded_above_window_group_limit_threshold(spark):
    top_df = top_k(
        spark.range(5000).withColumn("key", col("id") % 2), ["key"], ["id"], 1001
    )
    assert "_shard" in get_query_plan(top_df)
    assert collect_sorted_tuples(top_df) == [
        (i, i % 2, i // 2 + 1) for i in range(2002)
    ]


def test_filters_and_projections_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(metric,redis_memory_used_bytes)" in get_query_plan(
        monitoring.gauge_history(spark, sample_dir)
    )
    (read_schema,) = [
        line
        for line in get_query_plan(text.post_hashtags(spark, sample_dir)).splitlines()
        if "ReadSchema" in line
    ]
    assert not any(
        column in read_schema for column in ("language", "reply_to", "mentions")
    )


def test_filter_on_parsed_fields_does_not_reparse_json(spark, sample_dir):
    posts = parse_frames(read_input(spark, sample_dir, "feed_frames")).filter(
        "status = 'ok' AND language = 'en'"
    )
    assert get_query_plan(posts).count("from_json(") == 1


def test_occurrences_are_hash_aggregated_by_pane_before_window_expansion(
    spark, sample_dir
):
    plan_nodes = get_query_plan(counts.keyword_window_counts(spark, sample_dir)).split(
        "\n\n"
    )[1:]
    first_aggregate = next(node for node in plan_nodes if "Aggregate" in node)
    assert "HashAggregate" in first_aggregate and "window_start" not in first_aggregate


def test_window_counts_shuffle_author_keyword_pairs_once(spark, sample_dir):
    plan_nodes = get_query_plan(counts.keyword_window_counts(spark, sample_dir)).split(
        "\n\n"
    )[1:]
    assert (
        sum(
            all(
                part in node
                for part in ("Exchange", "normalized_keyword", "author_did")
            )
            for node in plan_nodes
        )
        == 1
    )


def test_keyword_dictionary_and_trend_detection_tokenize_once(spark, sample_dir):
    assert (
        get_query_plan(text.keyword_dictionary(spark, sample_dir)).count(
            "regexp_extract_all("
        )
        == 1
    )
    assert (
        get_query_plan(
            detect_trends(load_keyword_posts(spark, sample_dir), RULES)
        ).count("regexp_extract_all(")
        == 1
    )


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and lower the AQE size thresholds so small inputs are planned like large ones."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, thresholds):
        yield


def make_skewed_replies(spark):
    id_str = col("id").cast("string")
    columns = {"uri": sha1(id_str), "author_did": md5(id_str), "reply_to": lit("viral")}
    return materialize(
        spark.range(0, 60_000, numPartitions=8).withColumns(columns).drop("id")
    )


def test_interaction_edges_use_skew_join_for_viral_post(spark, as_if_large):
    posts = make_dataframe(spark, [make_post(uri="viral")]).unionByName(
        make_skewed_replies(spark), allowMissingColumns=True
    )
    edges = build_interaction_edges(posts).agg(F.sum("replies"))
    assert edges.collect()[0][0] == 60_000
    assert "skew=true" in get_query_plan(edges)


def test_dedup_writer_shuffles_incoming_keys_but_not_stored_keys(
    spark, as_if_large, tmp_path
):
    writer = DedupWriter(Table(spark, str(tmp_path), record(uri=STRING)), "uri")
    uri_expr = "string(id) AS uri"
    for start in (0, 500):
        writer.insert(spark.range(start, start + 1000).selectExpr(uri_expr))
    unseen_df = writer.unseen(spark.range(1498, 1502).selectExpr(uri_expr))
    assert collect_sorted_tuples(unseen_df, "uri") == [("1500",), ("1501",)]

    def get_leaf_shuffle_flags(plan, is_shuffled=False):
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        is_shuffled |= "Exchange" in plan.nodeName()
        leaves = [
            leaf
            for child in children
            for leaf in get_leaf_shuffle_flags(child, is_shuffled)
        ]
        return leaves or [(plan.nodeName().split()[0], is_shuffled)]

    plan = unseen_df._jdf.queryExecution().executedPlan().initialPlan()
    assert set(get_leaf_shuffle_flags(plan)) == {("Range", True), ("Scan", False)}


def test_join_summary_uses_skew_join_for_hot_key(spark, as_if_large):
    replies = make_skewed_replies(spark)
    joined = join_summary(
        replies, replies.groupBy("reply_to").count(), ["reply_to"]
    ).agg(F.sum("count"), F.max("uri"))
    assert joined.collect()[0][0] == 60_000**2
    assert "skew=true" in get_query_plan(joined)


def test_positions_are_consecutive_across_blocks_and_unique_for_ties(spark):
    df = spark.range(60).selectExpr("id % 2 AS key", "id div 4 AS time").repartition(3)
    numbered = with_position(df, ["key"], ["time"], floor(col("time") / 4), "position")
    assert collect_sorted_tuples(numbered) == [
        (key, index // 2, index + 1) for key in (0, 1) for index in range(30)
    ]
