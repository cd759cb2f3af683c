"""Tests for phrase mining and canonical spellings. All words are synthetic, and some are deliberately misspelled."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from groundswell import TrendRules
from groundswell.operators import phrases
from groundswell.operators.phrases import mine_phrases, whole_phrases
from groundswell.operators.slogans import (
    group_alerts_by_slogan,
    find_slogan_links,
    with_slogans,
)
from groundswell.operators.spellings import build_canonical_forms, with_canonical_terms
from groundswell.operators.trends import detect_trends
from groundswell.plans.reuse import materialize
from tests.builders import (
    LEXICON,
    at,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    with_terms,
)
from tests.compare import collect_sorted_tuples

KEYWORDS = ["red", "green", "blue"]


def brute_force_phrases(rows):
    posts_by_phrase = defaultdict(set)
    for row in rows:
        tokens = row["text"].split()
        for first, last in combinations(
            [index for index, token in enumerate(tokens) if token in KEYWORDS], 2
        ):
            posts_by_phrase[" ".join(tokens[first : last + 1])].add(
                (row["uri"], row["author_did"], row["created_at"])
            )
    frequent = {
        phrase: posts for phrase, posts in posts_by_phrase.items() if len(posts) >= 5
    }
    for phrase, posts in sorted(frequent.items()):
        _, authors, times = zip(*posts, strict=True)
        is_subsumed = any(
            f" {phrase} " in f" {other} "
            and other != phrase
            and frequent[other] == posts
            for other in frequent
        )
        if len(set(authors)) >= 3 and not is_subsumed:
            yield phrase, len(phrase.split()), len(posts), len(set(authors)), min(
                times
            ), max(times)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < 5 or len(longer) > len(shorter) + 1 or left == right:
        return False
    prefix_length = next(
        (index for index in range(len(shorter)) if shorter[index] != longer[index]),
        len(shorter),
    )
    return (
        shorter[prefix_length + (len(shorter) == len(longer)) :]
        == longer[prefix_length + 1 :]
    )


def test_phrase_of_any_length_yields_one_row_without_subsumed_fragments(spark):
    slogan = "Save the river and its fish"
    long_phrase = " ".join(f"word{i}" for i in range(70))
    rows = [
        make_post(f"own{n} {slogan.upper()}! https://x.example end{n}", at(n), f"a{n}")
        for n in range(5)
    ]
    rows += [make_post("its, fish", at(9)), *make_posts_by_authors(long_phrase, at(20))]
    rows += [make_post("two voices", author=f"a{n % 2}") for n in range(9)]
    assert collect_sorted_tuples(
        whole_phrases(make_dataframe(spark, rows), LEXICON)
    ) == [
        ("its fish", 2, 6, 6, at(0), at(9)),
        (slogan.lower(), 6, 5, 5, at(0), at(4)),
        (long_phrase, 70, 5, 5, at(20), at(20)),
    ]


def test_overlapping_and_repeating_phrases_match_brute_force(spark):
    rng = random.Random(8)
    base_sequences = [
        rng.choices([*KEYWORDS, "the", "7"], [5, 3, 1, 1, 1], k=30),
        ["red"] * 30,
        ["red", "the", "blue"] * 10,
    ]
    texts = [
        rng.choice(base_sequences)[rng.randrange(9) : rng.randrange(12, 40)]
        for _ in range(70)
    ]
    texts += [rng.choices([*KEYWORDS, "the"], k=rng.randrange(12)) for _ in range(120)]
    rows = [
        make_post(" ".join(tokens), at(n), f"a{rng.randrange(4)}")
        for n, tokens in enumerate(texts)
    ]
    assert collect_sorted_tuples(
        whole_phrases(make_dataframe(spark, rows), LEXICON)
    ) == list(brute_force_phrases(rows))


def test_texts_with_only_rare_keyword_links_are_pruned_before_candidate_generation(
    spark, monkeypatch
):
    original_candidates = phrases._candidates
    text_counts = []
    monkeypatch.setattr(
        phrases,
        "_candidates",
        lambda texts, n: text_counts.append(texts.count())
        or original_candidates(texts, n),
    )
    rows = [make_post(f"own{n} more{n} own{n} more{n}") for n in range(200)]
    rows += [
        make_post(f"lead{n} red green gap{n} green the blue", at(n), f"a{n}")
        for n in range(5)
    ]
    actual = collect_sorted_tuples(
        whole_phrases(make_dataframe(spark, rows), LEXICON), "phrase", "posts"
    )
    assert actual == [("green the blue", 5), ("red green", 5)] and text_counts == [5]


def test_canonical_forms_of_short_and_very_long_keywords_match_brute_force(spark):
    rng = random.Random(9)
    post_counts = {
        "".join(rng.choices("aé𝐛", [5, 2, 1], k=rng.randint(4, 7))): 10
        ** rng.randrange(4)
        for _ in range(500)
    }
    for length in (31, 32, 33, 70, 2000):
        word = "".join(rng.choices("ab漢", k=length))
        positions, edit_ops = {0, length, *rng.sample(range(length), 9)}, [
            ("", 1),
            ("x", 0),
            ("x", 1),
        ]
        variants = [
            word[:pos] + inserted + word[pos + num_deleted :]
            for pos in positions
            for inserted, num_deleted in edit_ops
        ]
        post_counts |= dict.fromkeys([*variants, word[:-2] + "xy"], 1) | {word: 10}
    best_neighbors = {
        word: min(
            (
                (-post_counts[other], other)
                for other in post_counts
                if is_one_edit_apart(word, other)
            ),
            default=(0, None),
        )
        for word in post_counts
    }
    corrections = {
        word: other
        for word, (negated_count, other) in best_neighbors.items()
        if -negated_count >= 10 * post_counts[word]
    }

    def canonicalize(word):
        return canonicalize(corrections[word]) if word in corrections else word

    totals = Counter()
    for word, count in post_counts.items():
        totals[canonicalize(word)] += 2 * count
    rows = [(word, count, 2 * count) for word, count in post_counts.items()]
    forms = build_canonical_forms(
        spark.createDataFrame(
            rows, "normalized_keyword string, posts long, occurrences long"
        )
    )
    assert collect_sorted_tuples(forms) == [
        (
            word,
            post_counts[word],
            corrections.get(word),
            canonicalize(word),
            totals[canonicalize(word)],
        )
        for word in sorted(post_counts)
    ]

    typo = next(word for word in corrections if corrections[word] in corrections)
    corrected = with_canonical_terms(
        with_terms(spark, [make_post(f"{typo} unknown {typo}"), make_post("")]), forms
    )
    assert collect_sorted_tuples(corrected, "terms") == [
        ([],),
        ([canonicalize(typo), "unknown", canonicalize(typo)],),
    ]


def test_slogan_keywords_are_grouped_into_one_trend_unless_mostly_used_outside_it(
    spark,
):
    slogan = "clean water and fresh bread"
    rows = [
        *make_posts_by_authors(f"{slogan.title()}!", at(1), 6),
        *make_posts_by_authors("water", at(1), 7),
        *make_posts_by_authors("bread", at(1), 6),
    ]
    posts = with_terms(spark, [*rows, *make_posts_by_authors("comet", at(1))])
    rules = TrendRules()
    alerts = with_slogans(
        detect_trends(posts, rules),
        posts,
        mine_phrases(posts, LEXICON),
        rules.windows.slide,
    )
    actual = collect_sorted_tuples(
        group_alerts_by_slogan(alerts),
        "window_start",
        "rank",
        "headline",
        "keywords",
        "frequency",
    )
    expected = [
        (1, "water", ["water"], 13),
        (2, slogan, ["bread", "clean", "fresh"], 12),
        (3, "comet", ["comet"], 5),
    ]
    assert actual == [(start, *row) for start in (at(-5), at(0)) for row in expected]


def test_mining_restricted_to_alert_links_skips_non_trending_phrases_and_finds_same_slogans(
    spark, monkeypatch
):
    monkeypatch.setattr("groundswell.operators.slogans._POSTS_PER_SHARD", 4)
    texts = (
        ["comet over town"] * 3
        + ["comet"] * 3
        + ["clean the water now"] * 4
        + ["clean the water"] * 5
    )
    rows = [make_post(text, at(1), f"a{n}") for n, text in enumerate(texts)]
    rows += [
        make_post(text, at(60 * n), f"b{n}")
        for n in range(1, 7)
        for text in ("good morning", "comet over town")
    ]
    posts = materialize(with_terms(spark, rows))
    pane = TrendRules().windows.slide
    alerts = materialize(detect_trends(posts, TrendRules()))
    mined = mine_phrases(
        posts, LEXICON, along=find_slogan_links(alerts, posts, LEXICON, pane)
    )
    assert collect_sorted_tuples(mined.phrases, "phrase", "posts") == [
        ("clean the water", 9),
        ("comet over town", 9),
    ]
    expected = [
        ("clean", "clean the water"),
        ("comet", "comet over town"),
        ("water", "clean the water"),
    ]
    assert collect_sorted_tuples(
        with_slogans(alerts, posts, mined, pane), "keyword", "slogan"
    ) == sorted(2 * expected)
