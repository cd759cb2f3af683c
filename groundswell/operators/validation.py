"""Validation rules for posts, window counts and alerts.

Every validator takes ``on_error``: 'flag' adds a ``violation`` column naming the first failed rule,
'drop' keeps only the valid rows, and 'raise' fails the job on an invalid row. A null fails any rule
that checks it. All validators also support streaming DataFrames.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, assert_true, coalesce, col, concat, lit, when

from groundswell.schemas import (
    ALERT_SCHEMA,
    COUNT_SCHEMA,
    POST_SCHEMA,
    REQUIRED_POST_FIELDS,
    STRING_ARRAY,
)

OnError = Literal["flag", "drop", "raise"]

OK = "ok"
MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
OUT_OF_ORDER = "out_of_order"


def conform_posts(posts: DataFrame, on_error: OnError = "flag") -> DataFrame:
    """Conform rows to the post schema: add missing optional columns and replace null arrays with empty ones."""
    require_columns(posts, REQUIRED_POST_FIELDS)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in POST_SCHEMA
        if field.name not in posts.columns
    }
    array_cols = {
        name: coalesce(name, array().cast(STRING_ARRAY))
        for name in ("mentions", "hashtags")
    }
    has_required_fields = ~any_null(*map(col, REQUIRED_POST_FIELDS))
    return _apply_rules(
        posts.withColumns(missing_cols).withColumns(array_cols),
        {MISSING_REQUIRED: has_required_fields},
        on_error,
    )


def validate_counts(counts: DataFrame, on_error: OnError = "flag") -> DataFrame:
    """Validate window counts: non-negative counts, a window of positive length and a non-empty normalized keyword."""
    require_columns(counts, COUNT_SCHEMA.names)
    rules = {
        "negative_count": col("count") >= 0,
        "negative_authors": col("unique_authors") >= 0,
        "bad_window": col("window_start") < col("window_end"),
        "empty_keyword": col("normalized_keyword") != "",
    }
    return _apply_rules(counts, rules, on_error)


def validate_alerts(
    alerts: DataFrame, on_error: OnError = "flag", *, keyed: bool = False
) -> DataFrame:
    """Validate alerts: non-negative counts, confidence in [0, 1], rank at least 1 and a window of positive length.

    The schema allows a null keyword. ``keyed`` rejects it, for tables that use the keyword as a key.
    """
    require_columns(alerts, ALERT_SCHEMA.names)
    rules = {
        "negative_frequency": col("frequency") >= 0,
        "confidence_range": col("confidence_score").between(0, 1),
        "negative_authors": col("unique_authors") >= 0,
        "bad_rank": col("rank") >= 1,
        "bad_window": col("window_start") < col("window_end"),
    }
    if keyed:
        rules["missing_keyword"] = col("keyword").isNotNull()
    return _apply_rules(alerts, rules, on_error)


def get_violations(flagged: DataFrame) -> DataFrame:
    """Return the rows that a validator flagged as invalid."""
    return flagged.filter(col("violation").isNotNull())


def any_null(*values: Column) -> Column:
    return reduce(operator.or_, (value.isNull() for value in values))


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    missing_cols = [name for name in required if name not in df.columns]
    if missing_cols:
        raise ValueError(f"required columns are absent: {', '.join(missing_cols)}")


def _apply_rules(
    df: DataFrame, rules: Mapping[str, Column], on_error: OnError
) -> DataFrame:
    """Apply ``rules``, which map each violation code to the condition that valid rows meet."""
    if on_error == "drop":
        return df.filter(reduce(operator.and_, rules.values()))
    violation = coalesce(
        *(when(~condition.eqNullSafe(True), code) for code, condition in rules.items())
    )
    if on_error == "flag":
        return df.withColumn("violation", violation)
    if on_error == "raise":
        assertion = assert_true(
            violation.isNull(), concat(lit("invalid record: "), violation)
        )
        return df.filter(assertion.isNull())
    raise ValueError(f"on_error is 'flag', 'drop' or 'raise', not {on_error!r}")
