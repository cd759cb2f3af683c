from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from groundswell.operators.validation import (
    conform_posts,
    validate_alerts,
    validate_counts,
)
from groundswell.schemas import (
    ALERT_RECORD_SCHEMA,
    COUNT_RECORD_SCHEMA,
    REQUIRED_POST_FIELDS,
)
from tests.builders import alert_record, count_record, make_dataframe, make_post
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples

COUNT_CASES = [
    ({}, None),
    ({"count": 0, "unique_authors": 0}, None),
    ({"count": 1, "unique_authors": 5}, None),
    ({"keyword": None, "normalized_keyword": " "}, None),
    ({"count": -1}, "negative_count"),
    ({"count": None}, "negative_count"),
    ({"count": -1, "unique_authors": -1, "length": 0, "keyword": ""}, "negative_count"),
    ({"unique_authors": -1, "length": 0, "keyword": ""}, "negative_authors"),
    ({"length": 0, "keyword": ""}, "bad_window"),
    ({"length": -5}, "bad_window"),
    ({"window_end": None}, "bad_window"),
    ({"keyword": ""}, "empty_keyword"),
    ({"keyword": None}, "empty_keyword"),
]

ALERT_CASES = [
    ({"frequency": 0, "confidence_score": 0.0, "unique_authors": 0}, None),
    (
        {
            "confidence_score": 1.0,
            "growth_rate": nan,
            "sample_posts": None,
            "keyword": None,
        },
        None,
    ),
    ({"growth_rate": -inf, "sample_posts": [], "keyword": ""}, None),
    ({"frequency": -1, "confidence_score": 2.0, "rank": 0}, "negative_frequency"),
    *(
        ({"confidence_score": score, "unique_authors": -1}, "confidence_range")
        for score in (-0.01, 1.01, nan, None)
    ),
    ({"unique_authors": -1, "rank": 0}, "negative_authors"),
    ({"rank": 0, "length": 0}, "bad_rank"),
    ({"rank": None}, "bad_rank"),
    ({"length": 0}, "bad_window"),
]


@pytest.mark.parametrize(
    ("validate", "build", "schema", "cases"),
    [
        (validate_counts, count_record, COUNT_RECORD_SCHEMA, COUNT_CASES),
        (validate_alerts, alert_record, ALERT_RECORD_SCHEMA, ALERT_CASES),
    ],
    ids=["counts", "alerts"],
)
def test_flags_first_violation_and_drop_policy_keeps_only_valid_rows(
    spark, validate, build, schema, cases
):
    records = make_dataframe(spark, (build(**fields) for fields, _ in cases), schema)
    flagged = collect_sorted_tuples(validate(records), "record_id", "violation")
    assert [violation for _, violation in flagged] == [
        violation for _, violation in cases
    ]
    valid_ids = [(record_id,) for record_id, violation in flagged if violation is None]
    assert collect_sorted_tuples(validate(records, "drop"), "record_id") == valid_ids


def test_keyed_validation_rejects_alerts_with_null_keyword(spark):
    records = make_dataframe(
        spark, [alert_record(None), alert_record("")], ALERT_RECORD_SCHEMA
    )
    assert collect_sorted_tuples(validate_alerts(records, keyed=True), "violation") == [
        (None,),
        ("missing_keyword",),
    ]


def test_missing_optional_columns_get_default_values(spark):
    conformed = conform_posts(
        make_dataframe(spark, [make_post("")]).select(*REQUIRED_POST_FIELDS)
    )
    fields = ("language", "reply_to", "mentions", "hashtags", "violation")
    assert collect_sorted_tuples(conformed, *fields) == [(None, None, [], [], None)]


def test_conform_posts_flags_null_required_fields_and_is_idempotent(spark):
    posts = make_dataframe(
        spark,
        [
            make_post(hashtags=["B", None]) | {name: None}
            for name in REQUIRED_POST_FIELDS
        ],
    )
    conformed = conform_posts(posts)
    assert (
        collect_sorted_tuples(conformed, "violation", "mentions", "hashtags")
        == [("missing_required", [], ["B", None])] * 4
    )
    assert_same_rows(conform_posts(conformed), conformed)


def test_raise_policy_passes_valid_rows_and_fails_on_first_violation(spark):
    assert (
        len(collect_dicts(conform_posts(make_dataframe(spark, [make_post()]), "raise")))
        == 1
    )
    with pytest.raises(PySparkException, match="invalid record: bad_rank"):
        validate_alerts(
            make_dataframe(spark, [alert_record(rank=0)], ALERT_RECORD_SCHEMA), "raise"
        ).count()


def test_missing_required_column_or_unknown_policy_fails_fast(spark):
    posts = make_dataframe(spark, [make_post()])
    with pytest.raises(ValueError, match="absent: uri"):
        conform_posts(posts.drop("uri"))
    with pytest.raises(ValueError, match="absent: keyword, count"):
        validate_counts(posts)
    with pytest.raises(ValueError, match="on_error"):
        conform_posts(posts, "ignore")
