"""Forecast next-hour volume for established keywords, as a baseline for anomaly detection.

A single linear model covers all keywords. To be robust to short bursts, it uses minima and medians
of recent hours as features and minimizes absolute rather than squared error.
"""

import itertools
import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from groundswell.functions.times import in_period, micros, micros_between
from groundswell.models.quality import write_quality_report
from groundswell.operators.counts import KEYWORD, hourly_counts
from groundswell.plans.reuse import cached, materialize_and_measure
from groundswell.settings import HOUR, Period

_HOURS_PER_DAY = 24

# Residuals below this many occurrences all get the same weight, which keeps the weights finite.
_RESIDUAL_FLOOR = 0.25


def forecast_keyword_volumes(
    posts: DataFrame,
    period: Period,
    predict_from: datetime,
    model_dir: str,
    min_occurrences: int = 60,
) -> DataFrame:
    """Train on the hours of ``period`` before ``predict_from``, and forecast each later hour one hour ahead.

    A keyword is established if it has at least ``min_occurrences`` in the training hours. The model, its error
    and the error of a previous-hour baseline are saved to ``model_dir``, which must be a new directory.
    """
    with cached(
        _build_hourly_examples(posts, period, predict_from, min_occurrences)
    ) as examples:
        train_df = examples.filter(col("hour_start") < predict_from)
        test_df = examples.filter(col("hour_start") >= predict_from)
        if train_df.count():
            model, fit_stats = _fit_least_absolute_error(train_df)
            model.save(f"{model_dir}/model")
            test_df = model.transform(_with_features(test_df))
        else:
            test_df, fit_stats = test_df.withColumn(
                "prediction", col("previous_hour")
            ), {"fits": 0}
        forecast = greatest("prediction", lit(0.0)).alias("forecast")
        forecasts, metrics = materialize_and_measure(
            test_df.select(KEYWORD, "hour_start", "actual", "previous_hour", forecast),
            mean_error=avg(F.abs(col("forecast") - col("actual"))),
            previous_hour_error=avg(F.abs(col("previous_hour") - col("actual"))),
        )
    write_quality_report(posts.sparkSession, model_dir, metrics | fit_stats)
    return forecasts


def _build_hourly_examples(
    posts: DataFrame, period: Period, predict_from: datetime, min_occurrences: int
) -> DataFrame:
    """Return one row per established keyword and hour, with ``inputs`` computed from the preceding 24 hours."""
    num_hours = (period.end - period.start) // HOUR
    hour = (micros_between(lit(period.start), "hour_start") / micros(HOUR)).cast("int")
    all_hours = sequence(lit(-_HOURS_PER_DAY), lit(num_hours - 1))
    history = col("day_before")
    last_hour = history[_HOURS_PER_DAY - 1]
    same_hour_yesterday = history[0]
    last_three_hours = F.slice(history, -3, 3)
    features = [
        last_hour,
        array_min(last_three_hours),
        "usual",
        _median(array(last_hour, same_hour_yesterday, "usual"), 3),
    ]
    return (
        hourly_counts(posts.filter(in_period("created_at", period)))
        .groupBy(KEYWORD)
        .agg(
            F.sum(when(col("hour_start") < predict_from, col("frequency"))).alias(
                "known"
            ),
            map_from_entries(collect_list(struct(hour, "frequency"))).alias("by_hour"),
        )
        .filter(col("known") >= min_occurrences)
        .select(
            KEYWORD,
            transform(all_hours, lambda h: coalesce(col("by_hour")[h], lit(0))).alias(
                "series"
            ),
        )
        .select(
            "*",
            posexplode(F.slice("series", _HOURS_PER_DAY + 1, num_hours)).alias(
                "hour", "actual"
            ),
        )
        .withColumn("day_before", F.slice("series", col("hour") + 1, _HOURS_PER_DAY))
        .withColumn("usual", _median(history, _HOURS_PER_DAY))
        .select(
            KEYWORD,
            timestamp_micros(
                unix_micros(lit(period.start)) + col("hour") * micros(HOUR)
            ).alias("hour_start"),
            "actual",
            last_hour.alias("previous_hour"),
            array(*features).alias("inputs"),
        )
    )


def _fit_least_absolute_error(
    train_df: DataFrame, tolerance: float = 0.002
) -> tuple[LinearRegressionModel, dict]:
    """Minimize absolute error by iteratively reweighted least squares (IRLS), with weights of 1/|error|.

    Stops when the relative improvement in mean absolute error falls below ``tolerance``.
    """
    # Light regularization keeps the normal equations solvable when features are collinear, as for steady keywords.
    regression = LinearRegression(
        labelCol="actual", weightCol="weight", solver="normal", regParam=1e-6
    )
    train_df = _with_features(train_df)
    abs_error = F.abs(col("prediction") - col("actual"))
    weighted_df = train_df.withColumn(
        "weight", 1 / (1 + array_max("inputs") + col("actual"))
    )
    mae = math.inf
    for iteration in itertools.count(1):
        model = regression.fit(weighted_df)
        predictions = model.transform(train_df)
        previous_mae = mae
        mae = predictions.agg(avg(abs_error)).first()[0]
        if mae >= previous_mae * (1 - tolerance):
            return model, {"fits": iteration, "training_error": mae}
        weighted_df = predictions.withColumn(
            "weight", 1 / greatest(abs_error, lit(_RESIDUAL_FLOOR))
        ).drop("prediction")


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("inputs")))


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
