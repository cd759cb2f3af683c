"""All credentials in this module are synthetic test data."""

import base64
import random
import re
import string
import textwrap
from itertools import groupby

import pytest
import zstandard

from groundswell.llm.secrets import (
    COMMON_IDENTIFIERS,
    NOVEL_KIND,
    build_compression_dictionary,
    find_secrets,
    learn_identifier_dictionary,
)
from tests.compare import collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def forms_by_brute_force(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts, dictionary):
    rows = collect_dicts(
        find_secrets(make_documents(spark, enumerate(texts)), dictionary)
        .drop("text")
        .orderBy("doc_id")
    )
    return [
        [
            (finding["kind"], finding["start"], finding["end"])
            for finding in row["secrets"]
        ]
        for row in rows
    ]


def random_token(rng, length):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


@pytest.fixture(scope="module")
def dictionary(spark):
    return learn_identifier_dictionary(make_documents(spark, []))


def test_pattern_findings_match_reference_regexes(spark, dictionary):
    rng = random.Random(15)
    fragments = 'Token|APIKEY|api_key|passwd|ſecret|=|: |"| |\n|🙂|AKIA|A1B2C3D4|0123abcd'.split(
        "|"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, [1] * 12 + [4, 6], k=40)) for _ in range(300)),
    ]
    texts += [
        "token=12345",
        "token=123456",
        "a" * 23,
        "a" * 24,
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
    ]
    actual = [
        [span for span in spans if span[0] != NOVEL_KIND]
        for spans in scan_secret_spans(spark, texts, dictionary)
    ]
    assert actual == list(map(forms_by_brute_force, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_whole_match_includes_key_name_and_enforces_min_value_length(spark, dictionary):
    docs_df = make_documents(spark, [(1, f"🙂 Token = '{'ab' * 12}' secret=12345")])
    (row,) = collect_dicts(find_secrets(docs_df, dictionary, whole_matches=True))
    spans = [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["secrets"]
    ]
    assert spans == [("assign", 2, 35), ("hex", 11, 35)]


def test_random_strings_are_reported_only_after_sensitive_keyword(spark, dictionary):
    rng = random.Random(16)
    tokens = [random_token(rng, rng.randrange(20, 60)) for _ in range(100)]
    bearer_spans = scan_secret_spans(
        spark, [f"Authorization: Bearer {token}" for token in tokens], dictionary
    )
    assert bearer_spans == [[(NOVEL_KIND, 22, 22 + len(token))] for token in tokens]
    assert not any(
        scan_secret_spans(
            spark, [f"The key is lost.\nBuild {token}" for token in tokens], dictionary
        )
    )


def test_detects_token_by_prefix_or_key_name_on_previous_line(spark, dictionary):
    rng = random.Random(23)
    jwt = "eyJ" + ".".join(random_token(rng, length) for length in (33, 70, 43))
    cases = [
        ("clone with ", "ghp_" + random_token(rng, 36)),
        ("sent ", jwt),
        ("passphrase: >-\r\n    ", random_token(rng, 32)),
        ('SIGNATURE = (\n    "', random_token(rng, 32)),
    ]
    actual = scan_secret_spans(
        spark, [f"{context}{token}. Done" for context, token in cases], dictionary
    )
    assert actual == [
        [(NOVEL_KIND, len(context), len(context + token))] for context, token in cases
    ]
    assert not any(
        scan_secret_spans(
            spark, ["ghp_" + "x" * 36, "npm_config_cache_directory"], dictionary
        )
    )


def test_private_key_body_is_single_finding_unless_placeholder(spark, dictionary):
    def format_pem(body, line_break, kind="PRIVATE"):
        return line_break.join(
            [f"-----BEGIN {kind} KEY-----", body, f"-----END {kind} KEY-----"]
        )

    rng = random.Random(24)
    texts, expected = [], []
    for size in (48, 121, 1192, 2350):
        for line_break in ("\n", "\r\n    ", "\\n"):
            body = line_break.join(
                textwrap.wrap(base64.b64encode(rng.randbytes(size)).decode(), 64)
            )
            texts.append(format_pem(body, line_break))
            expected.append(
                [(NOVEL_KIND, texts[-1].index(body), texts[-1].index(body) + len(body))]
            )
    assert scan_secret_spans(spark, texts, dictionary) == expected
    non_secret_texts = [
        format_pem("\n".join(["X" * 64] * 5), "\n"),
        format_pem(random_token(rng, 64), "\n", "PUBLIC"),
    ]
    assert not any(scan_secret_spans(spark, non_secret_texts, dictionary))


def test_compressible_identifiers_and_placeholders_are_not_reported(spark, dictionary):
    texts = [
        "auth uses DefaultCredentialsProviderFactory",
        "Bearer YOUR_ACCESS_TOKEN_HERE",
        "session xxxxxxxxxxxxxxxxxxxxxxxx",
        "def zqxjvk_wmbrtp_fghyld(): pass\nkey from zqxjvk_wmbrtp_fghyld_2",
    ]
    rng = random.Random(22)
    for parts in (
        rng.sample(COMMON_IDENTIFIERS, rng.randrange(3, 6)) for _ in range(100)
    ):
        texts += [
            f"key {name}"
            for name in (
                "_".join(parts).upper(),
                "-".join(parts),
                "".join(map(str.title, parts)),
            )
        ]
    assert not any(scan_secret_spans(spark, texts, dictionary))


def test_dictionary_learns_corpus_words_but_not_leaked_secrets(spark, dictionary):
    leaked_secret = random_token(random.Random(17), 32)
    learned_dictionary = learn_identifier_dictionary(
        make_documents(spark, [(1, f"quixotry jumbozek vexilpah {leaked_secret}")] * 50)
    )
    texts = ["key vexilpah_quixotry_jumbozek", f"key {leaked_secret}"]
    assert list(map(len, scan_secret_spans(spark, texts, dictionary))) == [1, 1]
    assert list(map(len, scan_secret_spans(spark, texts, learned_dictionary))) == [0, 1]


def test_reports_code_point_offsets_at_end_of_long_text(spark, dictionary):
    assert scan_secret_spans(
        spark, ["🙂 " * 500_000 + "secret=made-up"], dictionary
    ) == [[("assign", 1_000_007, 1_000_014)]]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, dictionary
):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, "token=made-up")] * 2 + [(1, None)]),
        "secrets",
        "word",
        "uses",
    )
    assert [
        len(row["secrets"])
        for row in collect_dicts(
            find_secrets(docs_df, learn_identifier_dictionary(docs_df))
        )
    ] == [1, 1, 0]
    assert find_secrets(make_documents(spark, []), dictionary).count() == 0


def brute_force_novel_spans(text, dictionary):
    """Yield the novel spans of a short text by checking every token run, using a fresh compressor per measurement."""
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        9,
        source_size=1024,
        dict_size=len(dictionary),
        min_match=4,
        write_content_size=False,
    )

    def compressed_size(sample):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=compression_params)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=compression_params
        )
        return len(compressor.compress((sample + "\n" * 16).encode()))

    end = 0
    for is_token, run in groupby(text, lambda char: char.isalnum() or char in "+/_-"):
        run = "".join(run)
        start, end = end, end + len(run)
        line_prefix = text[:start].split("\n")[-1][-48:].lower()
        if (
            is_token
            and len(run) >= 16
            and any(keyword in line_prefix for keyword in ("bearer", "cookie", "salt"))
        ):
            context = text[end:].replace(run, "") + text[:start].replace(run, "")
            if (
                novelty := (compressed_size(context + run) - compressed_size(context))
                / len(run)
            ) >= 0.75:
                yield {
                    "kind": NOVEL_KIND,
                    "start": start,
                    "end": end,
                    "novelty": novelty,
                }


def test_novel_findings_match_brute_force_compression(spark):
    rng = random.Random(21)
    dictionary = build_compression_dictionary()

    def random_line():
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(12, 40))
        )
        value = rng.choice(
            [token, token[:4] * 8, "_".join(rng.sample(COMMON_IDENTIFIERS, 3))]
        )
        return (
            f"{rng.choice(['Bearer', 'cookie', 'SALT', 'colour', 'title'])} '{value}';"
        )

    texts = ["\n".join(random_line() for _ in range(4)) for _ in range(120)]
    expected = [list(brute_force_novel_spans(text, dictionary)) for text in texts]
    result = (
        find_secrets(make_documents(spark, enumerate(texts)), dictionary)
        .orderBy("doc_id")
        .toArrow()
    )
    novel_findings = [
        [finding for finding in row if finding["kind"] == NOVEL_KIND]
        for row in result["secrets"].to_pylist()
    ]
    assert novel_findings == expected and 40 < sum(map(len, expected)) < 150
