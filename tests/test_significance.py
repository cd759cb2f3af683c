"""Tests for calibrated trend significance and for detecting rises too gradual to show in a single window."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundswell import TrendRules
from groundswell.operators.rises import RiseRules, detect_slow_rises
from groundswell.operators.significance import (
    SignificanceRules,
    beta_binomial_tails,
    find_significant_keywords,
)
from groundswell.operators.trends import calibrated_trends, detect_trends
from groundswell.operators.validation import validate_alerts
from groundswell.queries.common import load_keyword_posts
from groundswell.settings import MINUTE, Windows
from tests.builders import (
    at,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    with_terms,
)
from tests.compare import collect_dicts, collect_sorted_tuples


def exact_tail_probability(min_successes, trials, alpha, beta):
    def rising_factorial(start, count):
        return math.prod(start + step for step in range(count))

    terms = (
        math.comb(trials, k)
        * rising_factorial(alpha, k)
        * rising_factorial(beta, trials - k)
        for k in range(min_successes, trials + 1)
    )
    return float(sum(terms) / rising_factorial(alpha + beta, trials))


def compute_expected_discoveries(posts, start):
    current = [words for minute, words in posts if start <= minute < start + 10]
    baseline = [words for minute, words in posts if start - 60 <= minute < start]
    current_counts = Counter(word for words in current for word in words)
    total_counts = Counter(word for words in current + baseline for word in words)
    alpha = Fraction(100 * (len(current) + 1), len(current) + len(baseline) + 2)
    p_values = sorted(
        (
            exact_tail_probability(
                current_counts[word], total_counts[word], alpha, 100 - alpha
            ),
            word,
        )
        for word in total_counts
        if total_counts[word] >= 5
    )
    adjusted_p_values = [
        p_value * len(p_values) / rank for rank, (p_value, _) in enumerate(p_values, 1)
    ]
    for index, (p_value, word) in enumerate(p_values):
        if (q_value := min(adjusted_p_values[index:])) <= 0.05:
            yield at(start), word, current_counts[word], total_counts[
                word
            ] - current_counts[word], pytest.approx(p_value), pytest.approx(q_value)


def compute_expected_rises(posts, scored_from):
    posts_by_step = defaultdict(list)
    for minute, words in posts:
        posts_by_step[minute // 10 * 10].append(words)
    for word in sorted({word for _, words in posts for word in words}):
        total_volume = total_observed = score = 0
        runs = []
        for step in sorted(posts_by_step):
            volume = len(posts_by_step[step])
            observed = sum(word in words for words in posts_by_step[step])
            expected = volume * (total_observed + 1) / (total_volume + 1)
            total_volume = total_volume + volume
            total_observed = total_observed + observed
            if step >= scored_from:
                runs += [] if score else [[]]
                score = max(0, score + min(2, observed * math.log(1.5) - expected / 2))
                runs[-1].append((score, step, observed, expected))
        for run in runs:
            scores, starts, observed, expected = zip(
                *run[: run.index(max(run, key=lambda entry: entry[0])) + 1]
            )
            if scores[-1] >= 7:
                times = (
                    starts[0],
                    starts[[value >= 7 for value in scores].index(True)] + 10,
                    starts[-1] + 10,
                )
                yield word, *map(at, times), pytest.approx(scores[-1]), sum(
                    observed
                ), pytest.approx(sum(expected))


def make_posts_with_terms(spark, posts):
    rows = [
        make_post(" ".join(sorted(words)), at(minute), f"a{i}")
        for i, (minute, words) in enumerate(posts)
    ]
    return with_terms(spark, rows)


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40), st.integers(1, 999)),
        min_size=1,
        max_size=3,
    )
)
def test_beta_binomial_tails_match_exact_fractions(cases):
    param_sets = [
        (
            successes,
            successes + failures,
            Fraction(tenths, 10),
            Fraction(1000 - tenths, 10),
        )
        for successes, failures, tenths in cases
    ]
    tails = beta_binomial_tails(
        *(np.array(column, dtype=float) for column in zip(*param_sets, strict=True))
    )
    assert tails == pytest.approx(
        [exact_tail_probability(*params) for params in param_sets], rel=1e-10, abs=0
    )


def test_tail_converges_to_beta_distribution_for_large_counts():
    (tail,) = beta_binomial_tails(
        np.array([600_000]), np.array([3_000_000]), np.array([15.0]), np.array([85.0])
    )
    assert tail == pytest.approx(
        sum(math.comb(99, k) * 0.2**k * 0.8 ** (99 - k) for k in range(15)), rel=1e-3
    )


def test_q_values_match_python_reference_and_ignore_overall_traffic_increase(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(60)]
    posts = [(rng.uniform(0, 150), set(rng.sample(words, 2))) for _ in range(400)]
    posts += [(rng.uniform(90, 100), set(rng.sample(words, 2))) for _ in range(150)]
    posts += [
        (
            rng.uniform(130, 137),
            {"burst", *rng.sample(["echo", "faint", *words[:3]], 2)},
        )
        for _ in range(14)
    ]
    expected = sorted(
        row
        for start in range(60, 150, 5)
        for row in compute_expected_discoveries(posts, start)
    )
    assert "burst" in {word for _, word, *_ in expected} and min(expected)[0] >= at(125)
    discoveries = find_significant_keywords(
        make_posts_with_terms(spark, posts), SignificanceRules(observed_from=at(0))
    )
    assert (
        collect_sorted_tuples(discoveries.drop("window_end", "confidence_score"))
        == expected
    )


def test_false_discovery_rate_is_controlled_under_permuted_timestamps(
    spark, sample_dir
):
    posts = load_keyword_posts(spark, sample_dir).select("created_at", "terms")
    rows = sorted(collect_dicts(posts), key=repr)
    times = random.Random(4).sample([row["created_at"] for row in rows], len(rows))
    permuted_posts = make_dataframe(
        spark,
        [row | {"created_at": time} for row, time in zip(rows, times, strict=True)],
        posts.schema,
    )
    num_flagged_windows = (
        find_significant_keywords(permuted_posts)
        .select("window_start")
        .distinct()
        .count()
    )
    assert num_flagged_windows <= 0.05 * len(
        {(time - at(0)) // (5 * MINUTE) for time in times}
    )


def test_slow_rises_match_sequential_reference_and_detect_ramp_missed_by_windowed_trends(
    spark,
):
    rng = random.Random(6)
    posts = [(-5_000_000, {"ramp"}), (9_000_000, {"fits"})]
    for step in (step for step in range(120) if step % 17 < 16):
        ramp_count = 2 + max(step - 50, 0) // 6
        bursty_count = rng.choice([0, 0, 1]) + (
            step // 8 in (5, 7, 14)
        ) * rng.randrange(13)
        counts = {
            "ramp": min(ramp_count, 4 + step % 17),
            "steady": 4,
            "fits": bursty_count,
            "spike": 20 * (step == 70),
        }
        posts += [
            (10 * step + 1, {word for word in counts if i < counts[word]})
            for i in range(20)
        ]
    expected = list(compute_expected_rises(posts, 300))
    assert {word for word, *_ in expected} == {"ramp", "fits"}
    assert (
        collect_sorted_tuples(
            detect_slow_rises(make_posts_with_terms(spark, posts), RiseRules(at(300)))
        )
        == expected
    )
    assert ("ramp",) not in collect_sorted_tuples(
        detect_trends(make_posts_with_terms(spark, posts), TrendRules()), "keyword"
    )


def test_invalid_rules_are_rejected():
    with pytest.raises(ValueError, match="baseline"):
        SignificanceRules(baseline=7 * MINUTE)
    with pytest.raises(ValueError, match="factor"):
        RiseRules(at(0), factor=1)


def test_calibrated_alerts_ignore_overall_traffic_increase_and_single_author_spam(
    spark,
):
    rows = [
        row
        for minute in range(0, 60, 5)
        for row in make_posts_by_authors("weather", at(minute), 20)
    ]
    rows += [
        *make_posts_by_authors("weather", at(61), 120),
        *make_posts_by_authors("weather comet", at(61), 12),
    ]
    rows += [make_post("weather bargain", at(61), "flooder") for _ in range(20)]
    posts = with_terms(spark, rows)
    windows = Windows(10 * MINUTE, 10 * MINUTE)
    rules = TrendRules(windows, observed_from=at(0))
    assert collect_sorted_tuples(detect_trends(posts, rules), "keyword") == [
        ("comet",),
        ("weather",),
    ]

    discoveries = find_significant_keywords(
        posts, SignificanceRules(windows, observed_from=at(0))
    )
    q_values = dict(collect_sorted_tuples(discoveries, "keyword", "q_value"))
    assert sorted(q_values) == ["bargain", "comet"]
    alerts = validate_alerts(calibrated_trends(posts, discoveries, rules), "raise")
    columns = (
        "keyword",
        "frequency",
        "growth_rate",
        "unique_authors",
        "rank",
        "confidence_score",
    )
    assert collect_sorted_tuples(alerts, *columns) == [
        ("comet", 12, 1200, 12, 1, 1 - q_values["comet"])
    ]
