"""Tests for engagement under skew, where one author contributes to many alerts."""

from groundswell import Windows
from groundswell.operators import engagement
from groundswell.plans.reuse import materialize
from groundswell.schemas import ALERT_RECORD_SCHEMA, STRING, record
from tests.builders import alert_record, at, make_dataframe, make_post, with_terms
from tests.compare import collect_sorted_tuples


def test_skewed_author_alerts_are_joined_in_sets_with_exact_follower_counts(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        engagement,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    window_starts = range(0, 1500, 10)
    alerts = make_dataframe(
        spark,
        [alert_record("rain", start) for start in window_starts],
        ALERT_RECORD_SCHEMA,
    )
    posts = [make_post("rain", at(start), "busy") for start in window_starts] + [
        make_post("rain", at(n), "calm") for n in window_starts[::7]
    ]
    follows = [(f"fan{n}", "follow", "busy") for n in range(30)] + [
        (f"fan{n}", "follow", "calm") for n in (29, 30)
    ]
    reactions = spark.createDataFrame(
        follows, record(did=STRING, kind=STRING, subject=STRING)
    )
    result = engagement.trend_engagement(
        alerts, with_terms(spark, posts), reactions, Windows()
    )
    expected = [(at(start), 30 + (start % 70 == 0), 0) for start in window_starts]
    assert (
        collect_sorted_tuples(result, "window_start", "audience", "engaged_accounts")
        == expected
    )
    assert (
        min(
            df.filter("subject = 'busy'").count()
            for df in materialized_dfs
            if "subject" in df.columns
        )
        == 3
    )
