import random

import regex

from groundswell.functions.text import Lexicon
from groundswell.operators.posts import with_hashtags, with_language, with_mentions
from groundswell.operators.terms import (
    keyword_occurrences,
    phrase_occurrences,
    with_keyword_terms,
)
from groundswell.schemas import STOP_WORD_SCHEMA
from groundswell.sources.inputs import load_lexicon
from tests.builders import LEXICON, make_dataframe, make_post, with_terms
from tests.compare import collect_sorted_tuples


def collect_ordered_by_uri(posts, *columns):
    return [row[1:] for row in collect_sorted_tuples(posts, "uri", *columns)]


def test_keywords_preserve_original_spelling_and_token_position(spark):
    posts = make_dataframe(
        spark,
        [
            make_post(
                "The #Rain, ab 2024 r2d2 https://x.example/path @who.example İZMİR ΟΔΟΣ rain"
            )
        ],
    )
    assert collect_sorted_tuples(
        keyword_occurrences(posts, LEXICON),
        "token_position",
        "keyword",
        "normalized_keyword",
    ) == [
        (2, "Rain", "rain"),
        (5, "r2d2", "r2d2"),
        (6, "İZMİR", "izmir"),
        (7, "ΟΔΟΣ", "οδοσ"),
        (8, "rain", "rain"),
    ]


def test_lowercasing_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    posts = make_dataframe(spark, [make_post("RAIN é ÉCLAIR")])
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert collect_sorted_tuples(
            keyword_occurrences(posts, LEXICON), "normalized_keyword"
        ) == [("rain",), ("éclair",)]
        assert collect_sorted_tuples(with_keyword_terms(posts, LEXICON), "terms") == [
            (["rain", "éclair"],)
        ]
    finally:
        locale.setDefault(original_locale)


def test_tokenization_matches_reference_implementation_on_random_text(spark):
    fragments = [
        *"aAbİIıΣςσßǅé1٣Ⅷ_ \t\n\u00a0\u0301#@.-𝐁🙂字",
        "http://",
        "https://",
        "THE",
        "und",
    ]
    rng = random.Random(0)
    posts = [
        make_post("".join(rng.choices(fragments, k=rng.randrange(40))))
        for _ in range(500)
    ]
    expected = []
    for row in posts:
        tokens = regex.findall(
            r"[\p{L}\p{M}\p{N}_]+",
            regex.sub(r"(https?://|@)[^ \t\r\n]+", " ", row["text"]),
        )
        for position, token in enumerate(tokens, start=1):
            normalized = token.replace("İ", "i").lower().replace("ς", "σ")
            if (
                len(token) >= 3
                and regex.search(r"\p{L}", token)
                and normalized not in LEXICON.all_stop_words
            ):
                expected.append((row["uri"], position, token, normalized))

    occurrences = keyword_occurrences(make_dataframe(spark, posts), LEXICON)
    assert (
        collect_sorted_tuples(
            occurrences, "uri", "token_position", "keyword", "normalized_keyword"
        )
        == expected
    )
    actual_terms = [
        (uri, term)
        for uri, terms in collect_sorted_tuples(
            with_terms(spark, posts), "uri", "terms"
        )
        for term in terms
    ]
    assert actual_terms == [(uri, normalized) for uri, _, _, normalized in expected]


def test_phrases_break_at_non_keyword_tokens_but_not_at_punctuation_or_links(spark):
    posts = make_dataframe(
        spark,
        [
            make_post("Solar,\neclipse https://x.example today the big 12 sky"),
            make_post(""),
            make_post("alone"),
        ],
    )
    assert collect_sorted_tuples(
        phrase_occurrences(posts, LEXICON), "token_position", "words", "phrase"
    ) == [
        (1, 2, "solar eclipse"),
        (1, 3, "solar eclipse today"),
        (2, 2, "eclipse today"),
    ]


def test_supplied_hashtags_take_precedence_over_text_hashtags(spark):
    posts = [
        make_post("#ignored", hashtags=["b", None, "", "B", "b"]),
        make_post("a#b #z#y ##Two #z https://x.example/#part", hashtags=[None, ""]),
        make_post("none"),
    ]
    assert collect_ordered_by_uri(
        with_hashtags(make_dataframe(spark, posts)), "hashtags", "hashtags_origin"
    ) == [
        (["b", "B", "b"], "supplied"),
        (["Two", "z"], "text"),
        ([], "text"),
    ]


def test_mentions_match_only_dids_after_whitespace(spark):
    posts = make_dataframe(
        spark,
        [
            make_post(
                "@did:example:b. x@did:example:no @name.example\n@did:example:A, @did:example:b"
            )
        ],
    )
    assert collect_ordered_by_uri(with_mentions(posts), "mentions") == [
        (["did:example:A", "did:example:b"],)
    ]


def test_language_is_detected_only_without_valid_language_code(spark):
    posts = [
        make_post("der und", language="PT-br"),
        make_post("der der der the AND", language="eng"),
        make_post("was", language=""),
        make_post("nothing known"),
    ]
    assert collect_ordered_by_uri(
        with_language(make_dataframe(spark, posts), LEXICON),
        "language",
        "language_origin",
    ) == [
        ("pt", "supplied"),
        ("en", "detected"),
        ("de", "detected"),
        (None, "unknown"),
    ]


def test_stop_words_are_normalized_and_may_be_empty(spark):
    stop_words = make_dataframe(
        spark,
        [{"word": word, "language": "tr"} for word in ("İÇİN", "için")],
        STOP_WORD_SCHEMA,
    )
    assert load_lexicon(stop_words) == Lexicon({"tr": frozenset({"için"})})
    posts = make_dataframe(spark, [make_post("the")])
    empty_lexicon = load_lexicon(stop_words.limit(0))
    assert collect_sorted_tuples(
        with_language(posts, empty_lexicon, "und"), "language"
    ) == [("und",)]
    assert collect_sorted_tuples(
        keyword_occurrences(posts, empty_lexicon), "keyword"
    ) == [("the",)]
