"""Predict which new alerts will persist, so that transient spikes can be deprioritized."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, log, log1p, when

from groundswell.functions.times import floor_time, micros, micros_between, shift
from groundswell.models.quality import write_quality_report
from groundswell.operators.terms import explode_terms
from groundswell.plans.reuse import materialize_and_measure
from groundswell.plans.windows import explode_time_steps
from groundswell.settings import Windows

FEATURES = (
    "volume",
    "author_share",
    "late_half",
    "last_fifth",
    "mean_age",
    "previous",
    "background",
)

# Number of time buckets (ticks) per window, and number of preceding windows used as the baseline.
_TICKS_PER_WINDOW = 10
_LOOKBACK_WINDOWS = 6


def build_alert_examples(
    alerts: DataFrame, posts: DataFrame, windows: Windows
) -> DataFrame:
    """Return each alert with its ``FEATURES``, as of the end of its window, and the ``persisted`` label.

    An alert is labelled as persisted if the next window has at least half as many occurrences.
    """
    tick = windows.size / _TICKS_PER_WINDOW
    tick_counts = (
        explode_terms(posts)
        .join(alerts.select("keyword"), "keyword", "left_semi")
        .groupBy("keyword", floor_time("created_at", tick).alias("tick"))
        .count()
    )
    range_start = shift("window_start", -_LOOKBACK_WINDOWS * windows.size)
    range_end = shift("window_end", windows.size - tick)
    age = micros_between("tick", "window_end") / micros(windows.size)

    def relative_count(
        min_age: float, max_age: float, weight: Column | int = 1
    ) -> Column:
        """Sum the occurrences aged (min_age, max_age] window lengths, divided by the alert's frequency."""
        in_range = (age > min_age) & (age <= max_age)
        return F.sum(when(in_range, col("count") * weight).otherwise(0)) / col(
            "frequency"
        )

    return (
        explode_time_steps(
            alerts, "tick", floor_time(range_start, tick), range_end, tick
        )
        .join(tick_counts, ["keyword", "tick"])
        .groupBy("window_start", "keyword", "frequency", "unique_authors")
        .agg(
            (relative_count(-1, 0) >= 0.5).alias("persisted"),
            log("frequency").alias("volume"),
            (col("unique_authors") / col("frequency")).alias("author_share"),
            relative_count(0, 0.5).alias("late_half"),
            relative_count(0, 0.2).alias("last_fifth"),
            relative_count(0, 1, weight=age).alias("mean_age"),
            log1p(relative_count(1, 2)).alias("previous"),
            log1p(relative_count(2, _LOOKBACK_WINDOWS + 1)).alias("background"),
        )
    )


def predict_persistence(
    examples: DataFrame, windows: Windows, predict_from: datetime, model_dir: str
) -> DataFrame:
    """Predict the ``probability`` of persisting for each alert at or after ``predict_from``.

    Training uses only alerts whose label was known by then; unless both classes are present, every probability
    is 0.5. The model and its metrics on the later alerts are saved to ``model_dir``, which must be a new directory.
    """
    train_df = examples.filter(col("window_start") <= predict_from - 2 * windows.size)
    test_df = examples.filter(col("window_start") >= predict_from)
    if train_df.select("persisted").distinct().count() < 2:
        scored_df = test_df.withColumn("probability", lit(0.5))
    else:
        train_persistence_model(train_df).save(f"{model_dir}/model")
        scored_df = PipelineModel.load(f"{model_dir}/model").transform(test_df)
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    predictions, metrics = materialize_and_measure(
        scored_df.select("window_start", "keyword", "persisted", "probability"),
        held_out=count("*"),
        persisted=count_if("persisted"),
        brier_score=avg(F.pow(col("probability") - col("persisted").cast("double"), 2)),
    )
    if 0 < metrics["persisted"] < metrics["held_out"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["area_under_roc"] = evaluator.evaluate(_with_label(predictions))
    write_quality_report(examples.sparkSession, model_dir, metrics)
    return predictions


def train_persistence_model(examples: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.05, tol=1e-4)]
    ).fit(_with_label(examples))


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", col("persisted").cast("double"))
