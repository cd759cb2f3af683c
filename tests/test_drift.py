"""Tests for schema drift detection. All documents are synthetic, and some are intentionally malformed."""

import json
import random
from collections import Counter

from groundswell.operators.drift import detect_schema_drift
from groundswell.schemas import LONG, STRING, TIMESTAMP, record
from tests.builders import at, make_dataframe
from tests.compare import collect_sorted_tuples

DOCUMENT_SCHEMA = record(
    source=STRING, position=LONG, arrived_at=TIMESTAMP, json=STRING
)
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
SAMPLE_STRINGS = ["a", "A", "a.a", "", "x-1", 'say "7":', "back\\", "é\n🙂", "[]"]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    '"text"',
    '{"cut": ',
    "{} {}",
    '{"a": NaN}',
    '{"a": "\\x"}',
    '{"a": 01}',
]


def value(rng, depth):
    kind = rng.randrange(4) if depth else 3
    if kind == 0:
        return [value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return (
        members(rng, depth - 1)
        if kind == 1
        else rng.choice([*SAMPLE_STRINGS, None, True, False, -7, 2.5e-30, 10**50])
    )


def members(rng, depth):
    return {
        name: value(rng, depth) for name in rng.sample(SAMPLE_STRINGS, rng.randrange(4))
    }


def fields(node, path="$"):
    object_fields = (
        [(f".{name}", node[name]) for name in node] if isinstance(node, dict) else []
    )
    for segment, child in (
        [("[]", element) for element in node]
        if isinstance(node, list)
        else object_fields
    ):
        yield path + segment, JSON_TYPE_NAMES.get(type(child), "null")
        yield from fields(child, path + segment)


def test_drift_report_matches_recursive_traversal(spark):
    rng = random.Random(10)
    texts = [
        json.dumps(members(rng, 3), ensure_ascii=n % 2, indent=rng.choice([None, 1]))
        for n in range(150)
    ]
    texts += [
        '{"deep" :' * 13 + "1E+999" + "}" * 13,
        json.dumps({"long": '"\\' * 100_000}),
        '{"a": 1, "a": "last"}',
    ]
    rows = [
        (rng.choice(["feed", "topic"]), n, at(hours=rng.uniform(0, 72)), text)
        for n, text in enumerate(texts)
    ]

    document_counts = Counter()
    field_counts = Counter()
    first_seen = {}
    for source, _, arrived_at, text in sorted(rows, key=lambda row: row[2]):
        document_counts[source, arrived_at.date()] += 1
        for field in set(fields(json.loads(text))):
            field_counts[source, arrived_at.date(), *field] += 1
            first_seen.setdefault((source, *field), arrived_at)
    expected = [
        (
            source,
            day,
            *field,
            n,
            n / document_counts[source, day],
            first_seen[source, *field],
        )
        for (source, day, *field), n in sorted(field_counts.items())
    ]

    rows += [
        ("feed", -1 - n, at(0), text) for n, text in enumerate(INVALID_JSON_OBJECTS)
    ]
    report = detect_schema_drift(
        make_dataframe(
            spark,
            [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in rows * 2],
            DOCUMENT_SCHEMA,
        )
    )
    assert collect_sorted_tuples(report) == [
        (*row, row[-1].date() == row[1]) for row in expected
    ]
