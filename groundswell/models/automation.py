"""Unsupervised detection of automated accounts.

Each account is described by a few behavioral features, all ratios between 0 and 1. A three-component
mixture model, with separate feature means per component, is fitted by expectation maximization (EM). An
account's score is its posterior probability of not being a person, so a few posts never yield a high score.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    least,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
    zip_with,
)

from groundswell.functions.text import tokenize
from groundswell.functions.times import time_bucket_index
from groundswell.models.quality import write_quality_report
from groundswell.plans.reuse import materialize_in_small_tasks
from groundswell.settings import DAY, HOUR, MINUTE
from groundswell.sources.files import HadoopFileSystem

BEHAVIOR_FEATURES = ("rapid_share", "awake_share", "repeat_share", "template_share")


class MixtureComponent(NamedTuple):
    """An account type, with its mixing weight (``prevalence``) and ``BEHAVIOR_FEATURES`` means (``habits``)."""

    prevalence: float
    habits: tuple[float, ...]


Mixture = dict[str, MixtureComponent]

# Initial parameters for EM. A "flood" account rapidly repeats one message; a "feed" posts templated text 24/7.
PRIORS: Mixture = {
    "person": MixtureComponent(0.98, (0.05, 0.1, 0.02, 0.05)),
    "flood": MixtureComponent(0.01, (0.7, 0.1, 0.7, 0.7)),
    "feed": MixtureComponent(0.01, (0.4, 0.7, 0.1, 0.5)),
}

# Weight of the priors, as a fraction of all accounts. This stops the automated components from drifting
# toward highly active people when the data contains little automation.
_PRIOR_WEIGHT = 0.02

# Correlation between an account's posts: each additional post adds less evidence (Kish's design effect).
_POST_CORRELATION = 0.06


def compute_account_features(posts: DataFrame) -> DataFrame:
    """Compute each author's post count (``posts``) and timing and text features.

    - ``rapid_share``: fraction of posts that are not the author's first in their five-minute bucket.
    - ``awake_share``: fraction of hours with a post, over the author's active days.
    - ``repeat_share``: fraction of posts that duplicate one of the author's messages.
    - ``template_share``: fraction of bigrams that repeat a bigram from another of the author's posts.
    """
    next_tokens = F.slice("tokens", 2, size("tokens"))
    bigrams = array_distinct(
        zip_with("tokens", next_tokens, lambda first, second: xxhash64(first, second))
    )
    post_keys = {
        "slot": time_bucket_index("created_at", 5 * MINUTE),
        "hour": time_bucket_index("created_at", HOUR),
        "day": time_bucket_index("created_at", DAY),
        "message": when(size("tokens") > 0, xxhash64("tokens")).otherwise(
            xxhash64("uri")
        ),
    }
    key_types = [*post_keys, "word_pair"]

    def count_distinct(key_type: str) -> Column:
        return count_if(col("kind") == key_types.index(key_type))

    def count_total(key_type: str) -> Column:
        return F.sum(when(col("kind") == key_types.index(key_type), col("count")))

    return (
        posts.withColumn("tokens", tokenize("text"))
        .select(
            "author_did",
            posexplode(concat(array(*post_keys.values()), bigrams)).alias(
                "place", "mark"
            ),
        )
        .groupBy(
            "author_did", least("place", lit(len(post_keys))).alias("kind"), "mark"
        )
        .count()
        .groupBy("author_did")
        .agg(
            count_total("message").alias("posts"),
            (1 - count_distinct("slot") / count_total("slot")).alias("rapid_share"),
            (count_distinct("hour") / (24 * count_distinct("day"))).alias(
                "awake_share"
            ),
            (1 - count_distinct("message") / count_total("message")).alias(
                "repeat_share"
            ),
            coalesce(
                1 - count_distinct("word_pair") / count_total("word_pair"), lit(0.0)
            ).alias("template_share"),
        )
    )


def score_automation(posts: DataFrame, model_dir: str) -> DataFrame:
    """Return each author's features, ``automation_score`` and ``is_automated``.

    The model is saved to ``model_dir``, which must be a new directory.
    """
    accounts = materialize_in_small_tasks(compute_account_features(posts))
    mixture, fit_stats = fit_mixture(accounts)
    write_quality_report(posts.sparkSession, model_dir, fit_stats)
    model_params = {name: component._asdict() for name, component in mixture.items()}
    HadoopFileSystem(posts.sparkSession, model_dir).create_text(
        "model.json", json.dumps(model_params)
    )
    return (
        _compute_responsibilities(accounts, mixture)
        .filter(col("kind") == "person")
        .select(*accounts.columns, (1 - col("membership")).alias("automation_score"))
        .withColumn("is_automated", col("automation_score") > 0.5)
    )


def fit_mixture(
    accounts: DataFrame, tolerance: float = 5e-3, max_steps: int = 1000
) -> tuple[Mixture, dict]:
    """Run EM from ``PRIORS`` until every component's means move by less than ``tolerance`` in one step.

    Each step is one aggregation over ``accounts``. Returns the mixture along with the step count and the
    last step's change. Raises ``RuntimeError`` if the fit does not converge within ``max_steps``.
    """
    responsibility = col("membership")
    weight = responsibility * _effective_sample_size() * _POST_CORRELATION
    aggregates = [
        avg(responsibility),
        avg(weight),
        array(*(avg(weight * col(feature)) for feature in BEHAVIOR_FEATURES)),
    ]
    mixture = PRIORS
    for step in range(1, max_steps + 1):
        component_stats = (
            _compute_responsibilities(accounts, mixture)
            .groupBy("kind")
            .agg(*aggregates)
            .collect()
        )
        previous, mixture = mixture, PRIORS | {
            name: _update_component(PRIORS[name], *stats)
            for name, *stats in component_stats
        }
        max_change = max(
            math.dist(component.habits, previous[name].habits)
            for name, component in mixture.items()
        )
        if max_change < tolerance:
            return mixture, {"steps": step, "last_change": max_change}
    raise RuntimeError(f"the kinds of account did not settle in {max_steps} steps")


def _compute_responsibilities(accounts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per account and component (``kind``), with its posterior probability in ``membership``."""
    likelihoods = {}
    for name, component in mixture.items():
        log_likelihood_per_post = sum(
            col(feature) * math.log(mean / (1 - mean)) + math.log(1 - mean)
            for feature, mean in zip(BEHAVIOR_FEATURES, component.habits, strict=True)
        )
        likelihoods[name] = component.prevalence * exp(
            _effective_sample_size() * log_likelihood_per_post
        )
    return (
        accounts.withColumns(likelihoods)
        .withColumn("any_kind", sum(map(col, mixture)))
        .unpivot([*accounts.columns, "any_kind"], list(mixture), "kind", "likelihood")
        .withColumn("membership", col("likelihood") / col("any_kind"))
    )


def _update_component(
    prior: MixtureComponent,
    prevalence: float,
    weight: float,
    weighted_features: list[float],
) -> MixtureComponent:
    means = tuple(
        (observed + _PRIOR_WEIGHT * prior_mean) / (weight + _PRIOR_WEIGHT)
        for observed, prior_mean in zip(weighted_features, prior.habits, strict=True)
    )
    return MixtureComponent(
        (prevalence + _PRIOR_WEIGHT * prior.prevalence) / (1 + _PRIOR_WEIGHT), means
    )


def _effective_sample_size() -> Column:
    """Discount the post count for correlation. The first post is excluded, as it cannot be rapid or a repeat."""
    sample_size = col("posts") - 1
    return sample_size / (1 + (sample_size - 1) * _POST_CORRELATION)
