"""Edge-case rows for the jobs' boundary conditions. All data is synthetic, and some is intentionally malformed."""

from datetime import UTC, datetime
from math import inf, nan

from groundswell.operators.monitoring import CACHE_MEMORY_METRIC, MESSAGES_IN_METRIC
from tests.builders import (
    MICROSECOND,
    alert_record,
    at,
    make_post_frame,
    count_record,
    make_posts_by_authors,
    frame,
    make_message,
    make_post,
    post_message,
    sample,
)

_NOON = at(days=1, hours=12)
_WEEK_END = at(days=7)

_TEXTS = [
    "İSTANBUL istanbul ΟΔΟΣ οδος Straße café café 𝐁𝐨𝐥𝐝 𝐚𝐛",
    "a#b #a#b ##two #1 #_ https://x.example/#fragment HTTP://LOUD.example mail@host.example",
    "@did:example:one. @did:example:two:,x (@did:example:no) @name.example\t@did:example:one",
    '123 4x5 ___ 1_2 ab abc def ghi "quoted" back\\slash \x00nul',
    "9" * 3000 + " " + "echo " * 3000 + "tail",
    "",
    " \n ",
]

_POSTS = [
    *(row for text in _TEXTS for row in make_posts_by_authors(text, _NOON, 3)),
    *(
        make_post("the and", _NOON, language=tag)
        for tag in ("EN", "pt-BR", "", "-x", "eng", "e1", "en\n", None)
    ),
    *(
        make_post("#Text", _NOON, hashtags=tags, mentions=tags)
        for tags in ([None], [""], ["B", "b", None, "B"], [])
    ),
    *make_posts_by_authors("warmup #warmup", at(10) - MICROSECOND),
    *make_posts_by_authors("midnight #midnight", at(days=1) - MICROSECOND),
    *make_posts_by_authors("midnight #midnight", at(days=1)),
    *make_posts_by_authors("rangeend", at(days=3)),
    *make_posts_by_authors(
        "ancient #ancient",
        datetime(1969, 12, 31, 23, 57, tzinfo=UTC),
        ingested_at=_NOON,
    ),
    *make_posts_by_authors(
        "distant #distant", datetime(2999, 1, 1, tzinfo=UTC), ingested_at=_NOON
    ),
    *make_posts_by_authors("justintime #edge", at(-60, days=4), ingested_at=at(days=4)),
    *make_posts_by_authors(
        "justlate #edge", at(-60, days=4) - MICROSECOND, ingested_at=at(days=4)
    ),
    *make_posts_by_authors(
        "justahead #edge",
        at(5, days=4) - MICROSECOND,
        ingested_at=at(days=4) - MICROSECOND,
    ),
    *make_posts_by_authors(
        "tooahead #edge", at(5, days=4) + MICROSECOND, ingested_at=at(days=4)
    ),
    *(make_post("flood flood flood", _NOON, f"flooder{n % 2}") for n in range(40)),
    make_post(None, _NOON, uri="again"),
    make_post(
        "second delivery", _NOON, uri="again", ingested_at=at(1, days=1, hours=12)
    ),
    make_post(
        "third delivery", _NOON, uri="again", ingested_at=at(1, days=1, hours=12)
    ),
    make_post("another day", at(days=5), uri="again"),
    make_post("#spell", at(days=2), uri="parent"),
    make_post("#spell", at(30, days=2), "b", reply_to="parent"),
    make_post("#spell", at(60, days=2) + MICROSECOND, "c", reply_to="parent"),
    make_post("at the limit", at(60, days=2), "d", reply_to="parent"),
    make_post("#spell", at(days=2), "e", reply_to="parent", ingested_at=at(-1, days=2)),
    make_post("selfish", _NOON, uri="self", reply_to="self"),
    make_post("into the loop", _NOON, reply_to="self"),
    *(
        make_post(
            "#chain",
            at(n, days=6),
            f"link{n}",
            uri=f"chain{n}",
            reply_to=f"chain{n - 1}",
        )
        for n in range(70)
    ),
]

_INVALID_TIMESTAMPS = [
    "2024-02-30T00:00:00Z",
    "2024-03-04",
    "2024-03-04T25:00:00Z",
    "now",
    "",
]
_INVALID_JSON_OBJECTS = [
    "null",
    "7",
    '"text"',
    "[{}]",
    "{} {}",
    "{} trailing",
    "{'did': 'a'}",
    " ",
    "{",
]

_FRAMES = [
    *(make_post_frame(text, _NOON, did=f"a{n}") for text in _TEXTS for n in range(3)),
    *(
        make_post_frame(time=_NOON, createdAt=ts)
        for ts in [*_INVALID_TIMESTAMPS, None, "2024-03-05T17:30:00.000001+05:30"]
    ),
    *(
        make_post_frame(time=_NOON, langs=langs)
        for langs in ([], [None], [""], ["-x"], ["PT-br", "en"], ["und"])
    ),
    make_post_frame(
        time=_NOON,
        facets=[
            {"type": "tag", "value": "b"},
            {"type": "tag"},
            None,
            {"type": "tag", "value": "b"},
        ],
    ),
    *(frame(payload, _NOON) for payload in _INVALID_JSON_OBJECTS),
    make_post_frame("old number, late load", _NOON, rkey="gone"),
    make_post_frame(time=at(60), op="delete", rkey="gone"),
    make_post_frame(time=at(60), op="delete", rkey="back"),
    make_post_frame("revived", _NOON, "update", rkey="back"),
    make_post_frame(None, _NOON, "update", rkey="back"),
]

_MESSAGES = [
    *(post_message(row) for row in _POSTS if row["ingested_at"] < at(days=2)),
    *(
        post_message(make_post("x", _NOON), created_at=ts, uri=None)
        for ts in _INVALID_TIMESTAMPS
    ),
    *(
        post_message(make_post("x", _NOON), mentions=invalid_value)
        for invalid_value in ("text", "", 7, {"a": 1})
    ),
    *(make_message(value.encode(), _NOON) for value in _INVALID_JSON_OBJECTS),
    make_message(
        post_message(make_post("caf?", _NOON))["msg_value"].replace(b"?", b"\xe9"),
        _NOON,
    ),
    *(
        make_message(b"", _NOON, partition_id=901, msg_offset=offset)
        for offset in (-1, 2**18 - 1, 2**18, 2**40)
    ),
]

_COUNTS = [
    count_record("huge", count=4_000_000_000),
    count_record("huge", 10, count=9_000_000_000),
    count_record("huge", 20, 60),
    count_record("Huge"),
    count_record(" "),
    count_record("revised", count=50, emitted_at=at(days=1)),
    count_record("revised", count=7),
    count_record("revised", count=-1),
]

_ALERTS = [
    *(
        alert_record("spans", start, length)
        for start, length in [(0, 600), (5, 10), (300, 10), (600, 10), (611, 10)]
    ),
    *(
        alert_record("odd", n * 5, growth_rate=growth)
        for n, growth in enumerate([nan, inf, -inf, None, -0.0, 1e-320])
    ),
    *(
        alert_record("", n * 5, sample_posts=posts)
        for n, posts in enumerate([None, [], ["b", None, "a"]])
    ),
    *(
        alert_record("pause", emitted_at=ts)
        for ts in (at(0), at(0), at(30) - MICROSECOND, at(30), at(59))
    ),
    alert_record(None),
]

_SAMPLES = [
    *(sample(float(n % 5 > 2), at(n * 4)) for n in range(60)),
    *(sample(float(n % 3 == 0), at(days=1, seconds=n)) for n in range(21)),
    *(
        sample(0.5, _WEEK_END - n * MICROSECOND, instance=f"edge{n}")
        for n in (-1, 0, 299_999_999, 300_000_000)
    ),
    sample(1.0, _WEEK_END, job="kafka\n"),
    *(
        sample(value, at(-n, days=7), MESSAGES_IN_METRIC)
        for n, value in enumerate([9.0, nan, 2.0, 70.0, 70.0, 10.0, 5.0])
    ),
    *(
        sample(value, at(-2 - n, days=7), CACHE_MEMORY_METRIC)
        for n, value in enumerate([nan, 5.0])
    ),
    *(sample(n * 4.0, at(n), "only_inf_bucket", labels='le="+Inf"') for n in range(3)),
    *(
        sample(n * increment, at(n), "uneven_bucket", labels=f'le="{bound}"')
        for n in range(2)
        for bound, increment in [
            ("1e-1", 50.0),
            ("1", 20.0),
            ("1.0", 20.0),
            ("2", 95.0),
            ("+Inf", 100.0),
            ("x", 7.0),
        ]
    ),
]

_OBSERVATIONS = [
    {
        "observation_id": n,
        "service": "test",
        "instance": "test:1",
        "finished_at": _NOON,
        "duration_seconds": seconds,
    }
    for n, seconds in enumerate(
        [None, nan, inf, -inf, -1.0, 0.0, 0.005, 10.0, 10.000001]
    )
]

# Duplicate every row, since any input may contain duplicates.
EDGE_CASE_ROWS = {
    "posts": _POSTS * 2,
    "feed_frames": _FRAMES * 2,
    "post_messages": _MESSAGES * 2,
    "count_records": _COUNTS * 2,
    "alert_records": _ALERTS * 2,
    "metric_samples": _SAMPLES * 2,
    "processing_times": _OBSERVATIONS * 2,
}
