import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from groundswell import Period
from groundswell.operators.bursts import detect_bursts
from groundswell.queries import social, sql
from groundswell.settings import HOUR
from tests.builders import START, at, make_dataframe, make_post
from tests.compare import query_rows, collect_sorted_tuples


def compute_hourly_costs(
    tag_counts: list[int], totals: list[int]
) -> list[tuple[float, ...]]:
    """Return each hour's negative log-likelihood under the baseline and burst states."""
    base_rate = sum(tag_counts) / sum(totals)
    return [
        tuple(
            -(r * math.log(p) + (d - r) * math.log(1 - p))
            for p in (base_rate, min(3 * base_rate, 0.9999))
        )
        for r, d in zip(tag_counts, totals, strict=True)
    ]


def labels_by_trying_all(costs):
    def score_labels(labels):
        burst_starts = sum(
            current > previous for previous, current in itertools.pairwise((0, *labels))
        )
        emission_cost = sum(
            cost[label] for cost, label in zip(costs, labels, strict=True)
        )
        return round(emission_cost + burst_starts * math.log(len(costs)), 9), sum(
            labels
        )

    return min(itertools.product((0, 1), repeat=len(costs)), key=score_labels)


def labels_by_best_paths(costs):
    best_paths = [(0.0, 0, (0,))]
    for cost in costs:
        best_paths = [
            min(
                (
                    path_cost + cost[label] + (label > path[-1]) * math.log(len(costs)),
                    burst_hours + label,
                    (*path, label),
                )
                for path_cost, burst_hours, path in best_paths
            )
            for label in (0, 1)
        ]
    return min(best_paths)[2][1:]


def expected_bursts(counts_by_tag, totals, label_fn):
    for tag, tag_counts in sorted(counts_by_tag.items()):
        costs = compute_hourly_costs(tag_counts, totals)
        for is_burst, run in itertools.groupby(
            range(len(totals)), label_fn(costs).__getitem__
        ):
            hours = list(run)
            if is_burst:
                strength = pytest.approx(
                    sum(costs[hour][0] - costs[hour][1] for hour in hours)
                )
                yield tag, at(hours=hours[0]), at(hours=hours[-1] + 1), sum(
                    tag_counts[hour] for hour in hours
                ), strength


def test_bursts_match_brute_force_minimum_cost_labels(spark):
    rng = random.Random(5)
    totals = [0, 30, 30, 0, 30, 30, 30, 30, 30, 0]
    counts_by_tag = {
        f"t{n}": [rng.choice([0, 0, 0, 1, 6, 25]) if total else 0 for total in totals]
        for n in range(25)
    }
    counts_by_tag = {
        tag: counts for tag, counts in counts_by_tag.items() if any(counts)
    }
    posts = [
        make_post(
            "",
            at(hours=hour),
            hashtags=[
                "always",
                *(tag for tag, counts in counts_by_tag.items() if counts[hour] > index),
            ],
        )
        for hour, total in enumerate(totals)
        for index in range(total)
    ]
    expected = list(expected_bursts(counts_by_tag, totals, labels_by_trying_all))
    assert len(expected) > 15
    assert (
        collect_sorted_tuples(
            detect_bursts(make_dataframe(spark, posts), Period(START, at(hours=10)))
        )
        == expected
    )


def test_full_week_bursts_match_viterbi_reference(spark, awkward_dir):
    def get_hour_index(row):
        return (row["created_at"] - START) // HOUR

    totals = Counter(map(get_hour_index, query_rows(awkward_dir, sql.DEDUPED_POSTS)))
    counts_by_tag = defaultdict(lambda: [0] * 168)
    for row in query_rows(awkward_dir, sql.hashtag_occurrences()):
        if 0 <= get_hour_index(row) < 168:
            counts_by_tag[row["term"]][get_hour_index(row)] += 1
    expected = list(
        expected_bursts(
            counts_by_tag, [totals[hour] for hour in range(168)], labels_by_best_paths
        )
    )
    assert (
        expected
        and collect_sorted_tuples(social.hashtag_burst_periods(spark, awkward_dir))
        == expected
    )
