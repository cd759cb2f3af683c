"""Find statistically significant increases in keyword usage while controlling the false discovery rate.

An alert's ``confidence_score`` only ranks increases. This module tests a keyword's post count in a window against
its count in the preceding baseline period. Under the null hypothesis, the share of its posts in the window matches
that of all posts, so higher overall volume is not flagged. Word counts are overdispersed, so the model is
beta-binomial rather than binomial. P-values are then corrected for multiple testing within each window
(Benjamini and Hochberg, 1995).
"""

import math
import sys
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    when,
)

from groundswell.functions.times import micros, shift, time_bucket_index
from groundswell.operators.terms import explode_terms
from groundswell.plans.reuse import materialize
from groundswell.settings import HOUR, Windows

# Pickle this module's NumPy code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_P_VALUE = 1e-300

_MAX_TERMS_PER_BATCH = 1 << 20
# Stop summing once the remaining terms total less than exp(-this value) times the sum, which is below double precision.
_NEGLIGIBLE_LOG_RATIO = 40
_TEST_KEY = ["window", "posts", "baseline_posts"]


@dataclass(frozen=True)
class SignificanceRules:
    """Parameters for the keyword significance test.

    A keyword is tested if it has at least ``min_posts`` posts across a window and the preceding ``baseline``. A lower
    ``concentration`` allows more overdispersion. A window is skipped if its baseline starts before ``observed_from``.
    """

    windows: Windows = Windows()
    baseline: timedelta = HOUR
    min_posts: int = 5
    concentration: float = 100.0
    false_discovery_rate: float = 0.05
    observed_from: datetime | None = None

    def __post_init__(self) -> None:
        if self.baseline <= timedelta(0) or self.baseline % self.windows.slide:
            raise ValueError(
                f"the baseline {self.baseline} is not a positive multiple of the slide"
            )
        if (
            self.min_posts < 1
            or self.concentration <= 0
            or not 0 < self.false_discovery_rate < 1
        ):
            raise ValueError(
                "min_posts and concentration must be positive, and false_discovery_rate inside (0, 1)"
            )


def find_significant_keywords(
    posts: DataFrame, rules: SignificanceRules = SignificanceRules()
) -> DataFrame:
    """Return the terms in each window whose ``q_value`` is at most the false discovery rate.

    Tests with equal counts share a p-value, so each window's tests are deduplicated by their pair of counts before
    p-values are computed or sorted. There are few distinct pairs regardless of the number of keywords.
    """
    pane = time_bucket_index("created_at", rules.windows.slide).alias("pane")
    volumes = _sum_window_and_baseline(posts.groupBy(pane).count(), rules).toDF(
        "window", "volume", "baseline_volume"
    )
    volumes = volumes.withColumn(
        "window_start", timestamp_micros(col("window") * micros(rules.windows.slide))
    )
    if rules.observed_from is not None:
        volumes = volumes.filter(
            col("window_start") >= rules.observed_from + rules.baseline
        )

    pane_counts = _prune_isolated_panes(
        explode_terms(posts, once_per_post=True).groupBy("keyword", pane).count(), rules
    )
    trials = col("posts") + col("baseline_posts")
    tests = materialize(
        _sum_window_and_baseline(pane_counts, rules, "keyword").filter(
            trials >= rules.min_posts
        )
    )

    expected_share = (col("volume") + 1) / (col("volume") + col("baseline_volume") + 2)
    p_value = _tail_probability(
        col("posts"),
        trials,
        rules.concentration * expected_share,
        rules.concentration * (1 - expected_share),
    )
    distinct_tests = (
        tests.groupBy(*_TEST_KEY)
        .count()
        .join(materialize(volumes.filter(col("volume") > 0)), "window")
    )
    adjusted_tests = _with_q_values(
        distinct_tests.withColumn("p_value", greatest(p_value, lit(MIN_P_VALUE)))
    )
    significant_tests = materialize(
        adjusted_tests.filter(col("q_value") <= rules.false_discovery_rate)
    )
    return (
        tests.filter(col("posts") > 0)
        .join(significant_tests, _TEST_KEY)
        .select(
            "window_start",
            shift("window_start", rules.windows.size).alias("window_end"),
            "keyword",
            "posts",
            "baseline_posts",
            "p_value",
            "q_value",
            (1 - col("q_value")).alias("confidence_score"),
        )
    )


def beta_binomial_tails(
    min_successes: np.ndarray, trials: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return the element-wise beta-binomial upper tail probability, P(X >= ``min_successes``).

    Each term is derived from the previous one, and terms are summed in log space in batches of bounded size.
    """
    k = min_successes.astype(np.float64)
    remaining = (trials - min_successes).astype(np.float64)
    log_binomial_coef = -np.log1p(trials) - _log_beta(k + 1, remaining + 1)
    log_term = (
        log_binomial_coef
        + _log_beta(k + alpha, remaining + beta)
        - _log_beta(alpha, beta)
    )
    log_tail = np.where(min_successes > 0, log_term, 0.0)
    active = np.flatnonzero((min_successes > 0) & (remaining > 0))
    batch_width = 8
    while len(active):
        batch_width = max(min(2 * batch_width, _MAX_TERMS_PER_BATCH // len(active)), 1)
        successes = k[active, None] + np.arange(batch_width)
        failures = remaining[active, None] - np.arange(batch_width)
        numerator = np.maximum(failures, 0) * (successes + alpha[active, None])
        denominator = (successes + 1) * (
            np.maximum(failures, 1) - 1 + beta[active, None]
        )
        with np.errstate(divide="ignore"):
            log_terms = log_term[active, None] + np.log(numerator / denominator).cumsum(
                axis=1
            )
        log_tail[active] = np.logaddexp(
            log_tail[active], np.logaddexp.reduce(log_terms, axis=1)
        )
        log_term[active] = log_terms[:, -1]
        k[active] += batch_width
        remaining[active] -= batch_width
        active = active[remaining[active] > 0]
        # Do not stop early when beta < 1, because the terms may increase again towards the end.
        active = active[
            (beta[active] < 1)
            | (
                log_term[active] + np.log(remaining[active])
                > log_tail[active] - _NEGLIGIBLE_LOG_RATIO
            )
        ]
    return np.minimum(np.exp(log_tail), 1.0)


def _sum_window_and_baseline(
    pane_counts: DataFrame, rules: SignificanceRules, *keys: str
) -> DataFrame:
    """Sum the per-pane ``count`` over each ``window`` (identified by its first pane) and over that window's baseline."""
    offset, count = col("ahead"), col("count")
    offsets = sequence(
        lit(1 - rules.windows.panes), lit(rules.baseline // rules.windows.slide)
    )
    return (
        pane_counts.withColumn("ahead", explode(offsets))
        .groupBy(*keys, (col("pane") + offset).alias("window"))
        .agg(
            F.sum(when(offset <= 0, count).otherwise(0)).alias("posts"),
            F.sum(when(offset > 0, count).otherwise(0)).alias("baseline_posts"),
        )
    )


def _prune_isolated_panes(
    pane_counts: DataFrame, rules: SignificanceRules
) -> DataFrame:
    """Drop the many panes whose keyword has too few nearby posts to reach ``min_posts`` in any test."""
    max_offset = rules.windows.panes + rules.baseline // rules.windows.slide - 1
    nearby_count = F.sum("count").over(
        Window.partitionBy("keyword")
        .orderBy("pane")
        .rangeBetween(-max_offset, max_offset)
    )
    return pane_counts.withColumn("nearby", nearby_count).filter(
        col("nearby") >= rules.min_posts
    )


def _with_q_values(tests: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``. Each row represents ``count`` tests with the same ``p_value``."""
    window = Window.partitionBy("window")
    scaled_p_value = (
        col("p_value")
        * F.sum("count").over(window)
        / F.sum("count").over(window.orderBy("p_value"))
    )
    running_min = F.min("scaled").over(window.orderBy(desc("p_value")))
    return tests.withColumn("scaled", scaled_p_value).withColumn("q_value", running_min)


def _tail_probability(*parameters: Column) -> Column:
    def compute_tails(*columns: pa.Array) -> pa.Array:
        return pa.array(beta_binomial_tails(*(column.to_numpy() for column in columns)))

    return arrow_udf(compute_tails, "double")(*parameters)


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[np.float64])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)
