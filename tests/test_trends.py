import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from groundswell import TrendRules, Windows
from groundswell.functions.times import EPOCH
from groundswell.operators.context import community_spread
from groundswell.operators.counts import keyword_counts
from groundswell.operators.terms import keyword_occurrences
from groundswell.operators.trends import (
    detect_trends,
    pane_counts,
    term_growth,
    detect_trends_by_authors,
)
from groundswell.schemas import STRING, record
from groundswell.settings import MINUTE
from tests.builders import (
    LEXICON,
    MICROSECOND,
    at,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    with_terms,
)
from tests.compare import collect_sorted_tuples

SAMPLE_POSTS = [
    make_post("Spark tips", at(1), "a", uri="p1"),
    make_post("spark SPARK #Spark", at(10), "a", uri="p2"),
    make_post("the spark https://example.org/x#frag", at(12), "b", uri="p3"),
    make_post("spark café @did:example:a", at(20) - MICROSECOND, "c", uri="p4"),
    make_post("CAFÉ", at(20), "c", uri="p5"),
]


def test_windowed_keyword_counts_for_sample_posts(spark):
    counts = keyword_counts(
        keyword_occurrences(make_dataframe(spark, SAMPLE_POSTS), LEXICON), Windows()
    )
    rows = collect_sorted_tuples(
        counts,
        "normalized_keyword",
        "window_start",
        "keyword",
        "count",
        "unique_authors",
    )
    assert len(rows) == 10
    assert [row[1:] for row in rows if row[0] == "spark"] == [
        (at(-5), "Spark", 1, 1),
        (at(0), "Spark", 1, 1),
        (at(5), "SPARK", 4, 2),
        (at(10), "SPARK", 5, 3),
        (at(15), "spark", 1, 1),
    ]


def test_term_growth_for_sample_posts(spark):
    growth = term_growth(
        pane_counts(with_terms(spark, SAMPLE_POSTS), 5 * MINUTE), Windows()
    )
    columns = ("window_start", "previous_frequency", "growth_rate", "confidence_score")
    assert collect_sorted_tuples(growth.filter("keyword = 'spark'"), *columns) == [
        (at(-5), 0, 100, 1 / 2),
        (at(0), 0, 100, 1 / 2),
        (at(5), 1, 300, 9 / 14),
        (at(10), 1, 400, 16 / 22),
        (at(15), 4, -75, 0),
    ]


def test_sample_posts_alert_only_at_lower_confidence_threshold(spark):
    posts = with_terms(spark, SAMPLE_POSTS)
    assert collect_sorted_tuples(detect_trends(posts, TrendRules())) == []
    assert collect_sorted_tuples(
        detect_trends(posts, TrendRules(min_confidence=0.7))
    ) == [("spark", 5, 400, 16 / 22, at(10), at(20), ["p2", "p3", "p4"], 3, 1)]


def test_authors_with_hash_collisions_are_counted_and_spam_is_not_ranked(spark):
    names = spark.range(1000).select(col("id").cast("string").alias("name"))
    colliding_authors = [
        name for (name,) in names.filter(pmod(F.hash("name"), lit(64)) == 0).take(3)
    ]
    posts = [
        *(make_post("flood " * 50, at(0), author) for author in "xy"),
        *(make_post("hidden " * 5, at(0), author) for author in colliding_authors),
        *make_posts_by_authors("plain", at(0), 9),
        *make_posts_by_authors("weaker", at(0), 8),
        *(
            make_post("faint " * 2, at(minute), author)
            for author in colliding_authors
            for minute in (0, 9)
        ),
    ]
    alerts = detect_trends(
        with_terms(spark, posts), TrendRules(Windows(MINUTE, MINUTE), top=2)
    )
    assert collect_sorted_tuples(
        alerts, "window_start", "rank", "keyword", "unique_authors"
    ) == [
        (at(0), 1, "hidden", 3),
        (at(0), 2, "plain", 9),
        (at(9), 1, "faint", 3),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        TrendRules(
            Windows(6 * MINUTE, 2 * MINUTE), 4, 4, 20, 0.5, top=3, observed_from=at(0)
        ),
        TrendRules(Windows(3 * MINUTE, 3 * MINUTE), 2, 1, -50, 0, top=5, samples=4),
    ],
    ids=["sliding", "tumbling"],
)
def test_alerts_match_brute_force_reference(spark, rules):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(30)]
    posts = [
        make_post(
            " ".join(rng.choices(words, range(30, 0, -1), k=4)),
            at(rng.uniform(-5, 60)),
            f"a{rng.randrange(7)}",
        )
        for _ in range(200)
    ]
    size = rules.windows.size
    slide = rules.windows.slide
    occurrences = defaultdict(list)
    for row in posts:
        pane_start = row["created_at"] - (row["created_at"] - EPOCH) % slide
        for word in row["text"].split():
            for offset in range(rules.windows.panes):
                occurrences[pane_start - offset * slide, word].append(row)
    candidates_by_window = defaultdict(list)
    for (start, word), rows in occurrences.items():
        frequency = len(rows)
        prev_frequency = len(occurrences.get((start - size, word), []))
        confidence = (
            (frequency - prev_frequency) ** 2
            / ((frequency - prev_frequency) ** 2 + frequency + prev_frequency)
            if frequency > prev_frequency
            else 0
        )
        author_count = len({row["author_did"] for row in rows})
        if (
            frequency >= rules.min_frequency
            and author_count >= rules.min_authors
            and 100 * (frequency - prev_frequency) / max(prev_frequency, 1)
            >= rules.min_growth
            and confidence >= rules.min_confidence
            and (rules.observed_from is None or start - size >= rules.observed_from)
        ):
            samples = sorted({row["uri"] for row in rows})[: rules.samples]
            candidates_by_window[start].append(
                (-confidence, -frequency, word, author_count, samples)
            )
    expected = sorted(
        (start, rank, word, -neg_frequency, author_count, samples)
        for start, candidates in candidates_by_window.items()
        for rank, (_, neg_frequency, word, author_count, samples) in enumerate(
            sorted(candidates)[: rules.top], start=1
        )
    )

    alerts = detect_trends(with_terms(spark, posts).repartition(5), rules)
    assert len(expected) > 30
    columns = (
        "window_start",
        "rank",
        "keyword",
        "frequency",
        "unique_authors",
        "sample_posts",
    )
    assert collect_sorted_tuples(alerts, *columns) == expected


def test_trends_by_authors_ignore_word_repetition(spark):
    posts = with_terms(
        spark,
        [
            *make_posts_by_authors("pushed " * 20, at(0), 3),
            *make_posts_by_authors("genuine", at(0), 6),
        ],
    )
    rules = replace(TrendRules(), windows=Windows(MINUTE, MINUTE))
    assert collect_sorted_tuples(
        detect_trends_by_authors(posts, rules), "keyword", "unique_authors", "rank"
    ) == [("genuine", 6, 1)]


def test_community_spread_distinguishes_single_and_multi_community_trends(spark):
    posts = with_terms(
        spark,
        [
            *make_posts_by_authors("broad", at(0), 6),
            *make_posts_by_authors("inside inside", at(0), 3),
        ],
    )
    members = [{"did": f"a{i}", "community": name} for i, name in enumerate("xxxyz")]
    communities = make_dataframe(spark, members, record(did=STRING, community=STRING))
    windows = Windows(MINUTE, MINUTE)
    spread = community_spread(
        detect_trends(posts, TrendRules(windows)), posts, communities, windows
    )
    assert collect_sorted_tuples(spread) == [
        (at(0), "broad", 6, 3, "x", 0.5),
        (at(0), "inside", 3, 1, "x", 1.0),
    ]
