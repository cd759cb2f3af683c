"""Shared SQL fragments for the DuckDB reference queries that define each query's expected output.

The SQL favours readability over performance, and shares no code with the Spark jobs that it validates.
"""

POST_FIELDS = (
    "uri, author_did, text, created_at, language, reply_to, mentions, hashtags"
)
COUNT_FIELDS = (
    "keyword, count, window_start, window_end, unique_authors, normalized_keyword"
)
ALERT_FIELDS = "keyword, frequency, growth_rate, confidence_score, window_start, window_end, sample_posts, unique_authors, rank"

IS_COMPLETE = "(uri IS NOT NULL AND author_did IS NOT NULL AND text IS NOT NULL AND created_at IS NOT NULL)"
# Avoid isnan(value): DuckDB evaluates it against Parquet statistics, which exclude NaN.
IS_NAN = "contains(value::VARCHAR, 'nan')"
TOKENS = r"regexp_extract_all(regexp_replace(text, '(https?://|@)[^ \t\r\n]+', ' ', 'g'), '[\p{L}\p{M}\p{N}_]+')"
TREND_SCORE_COLUMNS = """
    100 * (c - p)::DOUBLE / greatest(p, 1) AS growth_rate,
    if(c > p, pow(c - p, 2) / (pow(c - p, 2) + c + p), 0) AS confidence_score"""
IS_TREND = (
    "c >= 5 AND unique_authors >= 3 AND growth_rate >= 50 AND confidence_score >= 0.8"
)

SERIES_KEY = "metric, job, instance, labels"
IS_CORE_JOB = (
    "regexp_full_match(job, 'kafka|flink.*|redis|minio|feed-producer|trend-processor')"
)
COUNTER_INCREASE = "if(value < before, value, value - before)"


def normalize_text(text: str) -> str:
    return f"replace(lower(replace({text}, 'İ', 'i')), 'ς', 'σ')"


def timestamp_literal(text: str) -> str:
    return f"TIMESTAMPTZ '{text}:00+00'"


def utc_date(time_col: str) -> str:
    return f"({time_col} AT TIME ZONE 'UTC')::DATE"


def floor_to(time_col: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {time_col})"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def dedupe_on_time_posts(posts: str, arrival_col: str, tiebreak_cols: str) -> str:
    """Drop late and future-dated posts, then deduplicate on (uri, created_at), keeping the first arrival."""
    return f"""
    SELECT * FROM ({posts})
    WHERE created_at BETWEEN {arrival_col} - INTERVAL 60 MINUTE AND {arrival_col} + INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY uri, created_at ORDER BY {arrival_col}, {tiebreak_cols}) = 1"""


def occurrences(posts: str, extra_cols: str = "language, reply_to") -> str:
    """Select one row per keyword occurrence, with its original (``spelling``) and normalized (``term``) forms."""
    return f"""
    SELECT *, {normalize_text("spelling")} AS term
    FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS spelling, generate_subscripts(tokens, 1) AS token_position
          FROM (SELECT uri, author_did, created_at, {extra_cols}, {TOKENS} AS tokens FROM ({posts})))
    WHERE length(spelling) >= 3 AND regexp_matches(spelling, '\\p{{L}}')
      AND {normalize_text("spelling")} NOT IN (SELECT {normalize_text("word")} FROM stop_words)"""


def explode_windows(
    rows: str, size: int = 10, slide: int = 5, time_col: str = "created_at"
) -> str:
    """Repeat each row once per sliding window that contains it. ``size`` and ``slide`` are in minutes."""
    return f"""
    SELECT *, {floor_to(time_col, slide)} - to_minutes(back * {slide}) AS window_start
    FROM ({rows}), range({size // slide}) AS steps(back)"""


def with_hashtags(posts: str) -> str:
    text_without_urls = r"regexp_replace(text, 'https?://[^ \t\r\n]+', ' ', 'g')"
    return _fill_from_text(
        posts,
        "hashtags",
        text_without_urls,
        r"(?:^|[^\p{L}\p{M}\p{N}_])#([\p{L}\p{M}\p{N}_]+)",
    )


def with_mentions(posts: str) -> str:
    return _fill_from_text(
        posts,
        "mentions",
        "text",
        r"(?:^|[ \t\r\n])@(did:[a-z0-9]+:[A-Za-z0-9._:%-]*[A-Za-z0-9])",
    )


def with_language(posts: str, default_language: str = "NULL") -> str:
    return f"""
    WITH coded AS (
        SELECT *, nullif(regexp_extract(lower(split_part(language, '-', 1)), '^[a-z][a-z]$'), '') AS supplied,
               {TOKENS} AS tokens
        FROM ({posts})),
    hits AS (
        SELECT text, stop_words.language AS detected, count(DISTINCT {normalize_text("word")}) AS score
        FROM (SELECT text, unnest(tokens) AS token FROM coded WHERE supplied IS NULL)
        JOIN stop_words ON {normalize_text("token")} = {normalize_text("word")}
        GROUP BY ALL),
    best AS (SELECT text, first(detected ORDER BY score DESC, detected) AS detected FROM hits GROUP BY text)
    SELECT coded.* EXCLUDE (supplied, tokens) REPLACE (coalesce(supplied, detected, {default_language}) AS language),
           CASE WHEN supplied IS NOT NULL THEN 'supplied' WHEN detected IS NOT NULL THEN 'detected'
                ELSE 'unknown' END AS language_origin
    FROM coded LEFT JOIN best USING (text)"""


def window_counts(posts: str) -> str:
    return f"""
    SELECT min(spelling) AS keyword, count(*) AS count, window_start,
           window_start + INTERVAL 10 MINUTE AS window_end,
           count(DISTINCT author_did) AS unique_authors, term AS normalized_keyword
    FROM ({explode_windows(occurrences(posts))}) GROUP BY window_start, term"""


def alerts(term_occurrences: str, size: int = 10, slide: int = 5, by: str = "") -> str:
    """Compute trend alerts from (uri, author_did, created_at, term) rows, optionally partitioned by ``by``."""
    by = f"{by}, " if by else ""
    return f"""
    WITH counted AS (
        SELECT {by}term, window_start, count(*) AS c, count(DISTINCT author_did) AS unique_authors,
               list_sort(list(DISTINCT uri))[1:3] AS sample_posts
        FROM ({explode_windows(term_occurrences, size, slide)}) GROUP BY ALL),
    earlier AS (SELECT {by}term, window_start + INTERVAL {size} MINUTE AS window_start, c AS before FROM counted),
    scored AS (
        SELECT *, coalesce(before, 0) AS p, {TREND_SCORE_COLUMNS}
        FROM counted LEFT JOIN earlier USING ({by}term, window_start))
    SELECT {by}term AS keyword, c AS frequency, growth_rate, confidence_score, window_start,
           window_start + INTERVAL {size} MINUTE AS window_end, sample_posts, unique_authors,
           row_number() OVER (PARTITION BY {by}window_start ORDER BY confidence_score DESC, c DESC, term) AS rank
    FROM scored
    WHERE {IS_TREND} AND window_start >= {timestamp_literal("2024-03-04 00:00")} + INTERVAL {size} MINUTE
    QUALIFY rank <= 10"""


def dashboard_panels(refresh_times: str) -> str:
    """Compute the data points of the four dashboard panels at each ``eval_at`` in ``refresh_times``."""
    return f"""
    WITH seen AS (
        SELECT * FROM (SELECT DISTINCT * FROM metric_samples)
        JOIN ({refresh_times}) ON ts <= eval_at AND ts > eval_at - INTERVAL 5 MINUTE),
    gauges AS (
        SELECT CASE WHEN metric = 'up' AND {IS_CORE_JOB} THEN 'health'
                    WHEN metric = 'redis_memory_used_bytes' THEN 'cache_memory'
                    WHEN metric = 'flink_jobmanager_numRunningJobs' THEN 'running_jobs' END AS panel,
               job, instance, labels, eval_at, arg_max(value, ts) AS value
        FROM seen GROUP BY ALL)
    SELECT * FROM gauges WHERE panel IS NOT NULL AND NOT {IS_NAN}
    UNION ALL
    SELECT 'message_rate', job, instance, labels, eval_at, sum({COUNTER_INCREASE}) / ({seconds_between("min(ts)", "max(ts)")})
    FROM (SELECT *, lag(value) OVER (PARTITION BY {SERIES_KEY}, eval_at ORDER BY ts) AS before FROM seen
          WHERE metric = 'kafka_server_brokertopicmetrics_messagesinpersec_total' AND NOT {IS_NAN})
    GROUP BY job, instance, labels, eval_at HAVING count(*) >= 2"""


def parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {text} END AS TIMESTAMPTZ)"""


def parsed_frames(operations: str = "'create'") -> str:
    """Parse each distinct frame into a status and post fields. Fields are extracted regardless of status."""
    return f"""
    SELECT frame_seq, relayed_at, (frame ->> 'op') AS op,
           'at://' || (frame ->> 'did') || '/example.feed.post/' || (frame ->> 'rkey') AS uri,
           (frame ->> 'did') AS author_did, (frame ->> '$.record.text') AS text,
           (frame ->> '$.record.createdAt') AS claimed, {parse_iso_timestamp("claimed")} AS created_at,
           nullif(lower(split_part(frame ->> '$.record.langs[0]', '-', 1)), '') AS language,
           (frame ->> '$.record.reply.parent') AS reply_to,
           [f ->> 'value' FOR f IN json_extract(frame, '$.record.facets[*]') IF (f ->> 'type') = 'mention'] AS mentions,
           [f ->> 'value' FOR f IN json_extract(frame, '$.record.facets[*]') IF (f ->> 'type') = 'tag'] AS hashtags,
           CASE WHEN json_type(frame) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (op IN ({operations}) AND (frame ->> 'collection') = 'example.feed.post') IS NOT TRUE
                    THEN 'skipped'
                WHEN uri IS NULL THEN 'missing_required'
                WHEN op = 'delete' THEN 'ok'
                WHEN text IS NULL OR claimed IS NULL THEN 'missing_required'
                WHEN created_at IS NULL THEN 'malformed' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT frame_seq, relayed_at, if(json_valid(payload), payload, NULL) AS frame FROM feed_frames)"""


def null_unless_ok(fields: str) -> str:
    return ", ".join(
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in fields.split(", ")
    )


def _fill_from_text(posts: str, column: str, text: str, pattern: str) -> str:
    return f"""
    SELECT * EXCLUDE (given) REPLACE (
               if(len(given) > 0, given, list_sort(list_distinct(regexp_extract_all({text}, '{pattern}', 1))))
               AS {column}),
           if(len(given) > 0, 'supplied', 'text') AS {column}_origin
    FROM (SELECT *, [element FOR element IN {column} IF element <> ''] AS given FROM ({posts}))"""


COMPLETE_POSTS = f"""
    SELECT * REPLACE (coalesce(mentions, []) AS mentions, coalesce(hashtags, []) AS hashtags)
    FROM posts WHERE {IS_COMPLETE}"""
DEDUPED_POSTS = f"{COMPLETE_POSTS} QUALIFY row_number() OVER (PARTITION BY uri ORDER BY ingested_at, seq) = 1"
LIVE_POSTS = dedupe_on_time_posts(COMPLETE_POSTS, "ingested_at", "seq")
OCCURRENCES = occurrences(DEDUPED_POSTS)
KEYWORD_ALERTS = alerts(OCCURRENCES)
LIVE_ALERTS = alerts(occurrences(LIVE_POSTS))
FEED_POSTS = f"SELECT * FROM ({parsed_frames()}) WHERE status = 'ok'"
FEED_OCCURRENCES = occurrences(
    dedupe_on_time_posts(FEED_POSTS, "relayed_at", "frame_seq")
)

PHRASES = f"""
    SELECT uri, author_did, created_at, token_position, words, array_to_string(terms[1:words], ' ') AS term
    FROM (SELECT *, list(term) OVER next AS terms, list(token_position) OVER next AS positions
          FROM ({OCCURRENCES})
          WINDOW next AS (PARTITION BY uri ORDER BY token_position ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
         range(2, 4) AS lengths(words)
    WHERE positions[words] = token_position + words - 1"""


def hashtag_occurrences(posts: str = DEDUPED_POSTS) -> str:
    """Select one row per post and distinct normalized hashtag (``term``)."""
    return f"""
    SELECT uri, author_did, created_at, reply_to,
           unnest(list_distinct([{normalize_text("tag")} FOR tag IN hashtags])) AS term
    FROM ({with_hashtags(posts)})"""


MENTION_OCCURRENCES = f"""
    SELECT uri, author_did, created_at, unnest(list_distinct(mentions)) AS term FROM ({with_mentions(DEDUPED_POSTS)})"""

DECODED_MESSAGES = f"""
    SELECT partition_id, msg_offset, appended_at,
           (post ->> 'uri') AS uri, (post ->> 'author_did') AS author_did, (post ->> 'text') AS text,
           (post ->> 'created_at') AS claimed, {parse_iso_timestamp("claimed")} AS created_at,
           (post ->> 'language') AS language, (post ->> 'reply_to') AS reply_to,
           (post ->> '$.mentions[*]') AS mentions, (post ->> '$.hashtags[*]') AS hashtags,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'missing_required'
                WHEN json_type(post) IS DISTINCT FROM 'OBJECT' OR (claimed IS NOT NULL AND created_at IS NULL)
                  OR json_type(post, 'mentions') NOT IN ('ARRAY', 'NULL')
                  OR json_type(post, 'hashtags') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
                WHEN {IS_COMPLETE} THEN 'ok' ELSE 'missing_required' END AS status
    FROM (SELECT *, if(json_valid(body), body, NULL) AS post
          FROM (SELECT DISTINCT *, try(decode(msg_value)) AS body FROM post_messages))"""

CHECKED_COUNTS = """
    SELECT *, CASE WHEN count IS NULL OR count < 0 THEN 'negative_count'
                   WHEN unique_authors IS NULL OR unique_authors < 0 THEN 'negative_authors'
                   WHEN (window_start < window_end) IS NOT TRUE THEN 'bad_window'
                   WHEN coalesce(normalized_keyword, '') = '' THEN 'empty_keyword' END AS violation
    FROM count_records"""
CHECKED_ALERTS = """
    SELECT *, CASE WHEN frequency IS NULL OR frequency < 0 THEN 'negative_frequency'
                   WHEN (confidence_score BETWEEN 0 AND 1) IS NOT TRUE THEN 'confidence_range'
                   WHEN unique_authors IS NULL OR unique_authors < 0 THEN 'negative_authors'
                   WHEN rank IS NULL OR rank < 1 THEN 'bad_rank'
                   WHEN (window_start < window_end) IS NOT TRUE THEN 'bad_window' END AS violation
    FROM alert_records"""
VALID_COUNTS = f"SELECT DISTINCT * EXCLUDE (violation) FROM ({CHECKED_COUNTS}) WHERE violation IS NULL"
VALID_ALERTS = f"SELECT DISTINCT * EXCLUDE (violation) FROM ({CHECKED_ALERTS}) WHERE violation IS NULL"
LATEST_COUNTS = f"""
    SELECT * FROM ({VALID_COUNTS})
    QUALIFY record_id = max(record_id) OVER (PARTITION BY window_start, window_end, normalized_keyword)"""
LATEST_ALERTS = f"""
    SELECT record_id, {ALERT_FIELDS}, min(emitted_at) OVER versions AS first_emitted_at
    FROM ({VALID_ALERTS}) WHERE keyword IS NOT NULL
    WINDOW versions AS (PARTITION BY window_start, window_end, keyword)
    QUALIFY record_id = max(record_id) OVER versions"""
