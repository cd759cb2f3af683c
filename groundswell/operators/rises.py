"""Detect sustained increases in keyword usage over its historical baseline, however gradual.

This uses Page's CUSUM ("Continuous Inspection Schemes", 1954): each time step adds its log-likelihood ratio to a
score that is floored at zero. The definition is recursive, but the score also equals the cumulative sum of the
ratios minus the running minimum of that sum, and both are prefix scans.

The data is sparse: a keyword only has rows for the steps in which it occurs. Between them its score can only
decrease, by an amount derived from one shared table of all steps. Even the most frequent keyword therefore has at
most one row per step, and rare keywords have very few.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    min_by,
    struct,
    when,
)

from groundswell.functions.times import floor_time, shift, time_bucket_index
from groundswell.operators.terms import explode_terms
from groundswell.plans.ordered import with_running_total
from groundswell.plans.reuse import materialize
from groundswell.settings import MINUTE

_STEPS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class RiseRules:
    """CUSUM parameters for detecting slow rises.

    Starting at ``scored_from``, each ``step`` scores the evidence that a keyword is at ``factor`` times its historical
    share. A step adds at most ``most_per_step`` to the score, and a rise is reported once it reaches ``threshold``.
    """

    scored_from: datetime
    step: timedelta = 10 * MINUTE
    factor: float = 1.5
    most_per_step: float = 2.0
    threshold: float = 7.0

    def __post_init__(self) -> None:
        if self.scored_from.tzinfo is None:
            raise ValueError("scored_from needs a time zone")
        if (
            self.step <= timedelta(0)
            or self.factor <= 1
            or min(self.most_per_step, self.threshold) <= 0
        ):
            raise ValueError(
                "factor must be above 1, and step, most_per_step and threshold above 0"
            )


def detect_slow_rises(posts: DataFrame, rules: RiseRules) -> DataFrame:
    """Return one row for each run of steps in which a term's score stays positive and reaches the threshold.

    The run begins at ``rise_start``, reaches the threshold at ``detected_at`` and its ``peak_score`` at ``peak_at``.
    ``posts`` counts the keyword's posts up to the peak; ``expected_posts`` is the count its historical share predicts.
    """
    step_start = floor_time("created_at", rules.step).alias("step_start")
    exposures = _compute_exposures(posts.groupBy(step_start).count(), rules)
    term_counts = (
        explode_terms(posts, once_per_post=True)
        .groupBy("keyword", step_start)
        .agg(count("*").alias("uses"))
    )
    scored = _with_cusum_scores(
        _with_log_likelihood_ratios(term_counts.join(exposures, "step_start"), rules)
    )

    step_end = shift("step_start", rules.step)
    running_stats = struct(
        step_end.alias("peak_at"),
        col("score").alias("peak_score"),
        "posts",
        "expected_posts",
    )
    return (
        scored.filter(col("score") >= rules.threshold)
        .groupBy("keyword", "rise_start")
        .agg(
            F.min(step_end).alias("detected_at"),
            min_by(running_stats, struct(-col("score"), step_end)).alias("peak"),
        )
        .select("keyword", "rise_start", "detected_at", "peak.*")
    )


def _compute_exposures(volumes: DataFrame, rules: RiseRules) -> DataFrame:
    """Compute each step's ``exposure`` (expected occurrences per earlier occurrence) and its running total ``exposed``."""
    block = time_bucket_index("step_start", _STEPS_PER_BLOCK * rules.step)
    totals = with_running_total(
        materialize(volumes), [], "step_start", block, "count", "total"
    )
    exposure = when(
        _is_scored(rules), col("count") / (col("total") - col("count") + 1)
    ).otherwise(0.0)
    exposures = materialize(totals.select("step_start", exposure.alias("exposure")))
    return materialize(
        with_running_total(exposures, [], "step_start", block, "exposure", "exposed")
    )


def _with_log_likelihood_ratios(term_counts: DataFrame, rules: RiseRules) -> DataFrame:
    """Add each scored step's ``expected`` count and capped log-likelihood ratio, ``gain``.

    ``missed`` is the expected count over the empty steps since the keyword's previous row, and ``loss`` is the
    resulting decrease in score.
    """
    baseline_count = F.sum("uses").over(_cumulative_window()) - col("uses") + 1
    prev_cumulative_exposure = lag("exposed", default=0.0).over(
        Window.partitionBy("keyword").orderBy("step_start")
    )
    gap_exposure = greatest(
        col("exposed") - col("exposure") - prev_cumulative_exposure, lit(0.0)
    )
    log_likelihood_ratio = col("uses") * math.log(rules.factor) - col("expected") * (
        rules.factor - 1
    )
    return (
        term_counts.withColumns(
            {
                "expected": baseline_count * col("exposure"),
                "missed": baseline_count * gap_exposure,
            }
        )
        .filter(_is_scored(rules))
        .withColumn("gain", least(log_likelihood_ratio, lit(rules.most_per_step)))
        .withColumn("loss", col("missed") * (rules.factor - 1))
    )


def _with_cusum_scores(log_ratios: DataFrame) -> DataFrame:
    """Add each step's ``rise_start`` and the running totals ``score``, ``posts`` and ``expected_posts`` since then.

    A rise starts where the cumulative log-likelihood ratio is at its running minimum. Restarting the sums there
    avoids losing floating-point precision over a long history.
    """
    is_rise_start = col("before") <= F.min("before").over(_cumulative_window())

    def zero_at_rise_start(column: str) -> Column:
        return when(col("step_start") > col("rise_start"), col(column)).otherwise(0.0)

    increments = {
        "score": col("gain") - zero_at_rise_start("loss"),
        "posts": col("uses"),
        "expected_posts": col("expected") + zero_at_rise_start("missed"),
    }
    return (
        log_ratios.withColumn(
            "before",
            F.sum(col("gain") - col("loss")).over(_cumulative_window()) - col("gain"),
        )
        .withColumn("opened_at", when(is_rise_start, col("step_start")))
        .withColumn("rise_start", F.max("opened_at").over(_cumulative_window()))
        .withColumns(
            {
                name: F.sum(increment).over(_cumulative_window("rise_start"))
                for name, increment in increments.items()
            }
        )
    )


def _cumulative_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy("keyword", *keys)
        .orderBy("step_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _is_scored(rules: RiseRules) -> Column:
    return col("step_start") >= rules.scored_from
