"""Trend detection and trend analysis queries over stored posts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from groundswell.jobs.alerts import rebuild_alerts
from groundswell.jobs.digest import digest_table, publish_digest
from groundswell.operators import (
    backtests,
    context,
    engagement,
    phrases,
    slogans,
    spellings,
    summaries,
    terms,
    trends,
)
from groundswell.operators.posts import (
    UNDETERMINED_LANGUAGE,
    dedupe_posts,
    get_live_posts,
    with_language,
)
from groundswell.operators.significance import (
    SignificanceRules,
    find_significant_keywords,
)
from groundswell.operators.terms import TERM_COLUMNS
from groundswell.plans.reuse import cached, materialize
from groundswell.queries import sql
from groundswell.queries.common import (
    HOURLY_RULES,
    RULES,
    load_keyword_posts,
    load_stored_lexicon,
    load_stored_posts,
)
from groundswell.queries.counts import SIGNIFICANT_KEYWORDS_SQL
from groundswell.queries.social import author_communities
from groundswell.queries.text import (
    CANONICAL_FORMS_SQL,
    WHOLE_PHRASES_SQL,
    keyword_canonical_forms,
)
from groundswell.schemas import ALERT_SCHEMA
from groundswell.session import new_work_dir
from groundswell.settings import TrendRules
from groundswell.sources.feed import extract_created_posts, parse_reactions
from groundswell.sources.inputs import read_input
from groundswell.sources.table import Table


def detect_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the top ten trending keywords per sliding window, validate them and write them to a table."""
    alerts_table = Table(spark, new_work_dir(spark, "alerts"), ALERT_SCHEMA)
    rebuild_alerts(
        load_stored_posts(spark, data_dir),
        alerts_table,
        load_stored_lexicon(spark, data_dir),
        RULES,
    )
    return alerts_table.read()


KEYWORD_TRENDS_SQL = sql.KEYWORD_ALERTS


def phrase_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trends, ranking single keywords and phrases of up to three words together."""
    posts = terms.with_keyword_terms(
        load_stored_posts(spark, data_dir),
        load_stored_lexicon(spark, data_dir),
        longest_phrase=3,
    )
    return _detect_alerts(posts, RULES)


PHRASE_TRENDS_SQL = sql.alerts(f"""
SELECT uri, author_did, created_at, term FROM ({sql.OCCURRENCES})
UNION ALL SELECT uri, author_did, created_at, term FROM ({sql.PHRASES})""")


def canonical_keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trends after mapping misspelled keywords to their canonical form."""
    canonical_forms = keyword_canonical_forms(spark, data_dir)
    with cached(load_keyword_posts(spark, data_dir).select(*TERM_COLUMNS)) as posts:
        return _detect_alerts(
            spellings.with_canonical_terms(posts, canonical_forms), RULES
        )


CANONICAL_TRENDS_SQL = sql.alerts(
    f"""
SELECT uri, author_did, created_at, canonical_keyword AS term
FROM ({sql.OCCURRENCES}) AS uses JOIN ({CANONICAL_FORMS_SQL}) ON normalized_keyword = uses.term"""
)


def calibrated_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rank alerts with a significance test. The confidence score is one minus the q-value."""
    with cached(load_keyword_posts(spark, data_dir).select(*TERM_COLUMNS)) as posts:
        significant_keywords = find_significant_keywords(
            posts, SignificanceRules(RULES.windows, observed_from=RULES.observed_from)
        )
        return materialize(trends.calibrated_trends(posts, significant_keywords, RULES))


CALIBRATED_TRENDS_SQL = f"""
WITH counted AS MATERIALIZED (
    SELECT term AS keyword, window_start, count(*) AS frequency, count(DISTINCT author_did) AS unique_authors,
           list_sort(list(DISTINCT uri))[1:3] AS sample_posts
    FROM ({sql.explode_windows(sql.OCCURRENCES)}) GROUP BY ALL),
earlier AS (SELECT keyword, window_start + INTERVAL 10 MINUTE AS window_start, frequency AS before FROM counted)
SELECT keyword, frequency, 100 * (frequency - coalesce(before, 0))::DOUBLE / coalesce(before, 1) AS growth_rate,
       confidence_score, window_start, window_end, sample_posts, unique_authors,
       row_number() OVER (PARTITION BY window_start ORDER BY p_value, frequency DESC, keyword) AS rank, p_value, q_value
FROM ({SIGNIFICANT_KEYWORDS_SQL}) JOIN counted USING (keyword, window_start)
LEFT JOIN earlier USING (keyword, window_start)
WHERE frequency >= 5 AND unique_authors >= 3 QUALIFY rank <= 10"""


def slogan_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trends, merging alerts whose keywords belong to the same recurring phrase under that phrase."""
    with cached(
        load_keyword_posts(spark, data_dir).select(*TERM_COLUMNS, "text")
    ) as posts:
        alerts = materialize(
            trends.detect_trends(posts.drop("text"), RULES).drop("sample_posts")
        )
        lexicon = load_stored_lexicon(spark, data_dir)
        pane_size = RULES.windows.slide
        mined_phrases = phrases.mine_phrases(
            posts,
            lexicon,
            along=slogans.find_slogan_links(alerts, posts, lexicon, pane_size),
        )
        return slogans.group_alerts_by_slogan(
            slogans.with_slogans(alerts, posts, mined_phrases, pane_size)
        )


SLOGAN_TRENDS_SQL = f"""
WITH alerts AS MATERIALIZED ({sql.KEYWORD_ALERTS}),
wordings AS (
    SELECT uri, ' ' || {sql.normalize_text(f"array_to_string({sql.TOKENS}, ' ')")} || ' ' AS wording
    FROM ({sql.DEDUPED_POSTS})),
behind AS MATERIALIZED (
    SELECT window_start, keyword, wording, count(*) OVER (PARTITION BY window_start, keyword) AS total
    FROM (SELECT DISTINCT window_start, term AS keyword, uri FROM ({sql.explode_windows(sql.OCCURRENCES)}))
    JOIN alerts USING (window_start, keyword) JOIN wordings USING (uri)),
members AS MATERIALIZED (
    SELECT phrase, words, unnest(list_distinct(string_split(phrase, ' '))) AS keyword FROM ({WHOLE_PHRASES_SQL})),
held AS (
    SELECT window_start, keyword, phrase, words, total, count(*) AS holders FROM behind JOIN members USING (keyword)
    WHERE contains(wording, ' ' || phrase || ' ') GROUP BY ALL),
slogans AS (
    SELECT window_start, keyword, first(phrase ORDER BY words DESC, holders DESC, phrase) AS slogan
    FROM held WHERE 2 * holders >= total GROUP BY ALL),
chart AS (
    SELECT window_start, window_end, coalesce(slogan, keyword) AS headline, list(keyword ORDER BY rank) AS keywords,
           arg_min(frequency, rank) AS frequency, arg_min(confidence_score, rank) AS confidence_score, min(rank) AS best
    FROM alerts LEFT JOIN slogans USING (window_start, keyword) GROUP BY ALL)
SELECT * EXCLUDE (best), row_number() OVER (PARTITION BY window_start ORDER BY best) AS rank FROM chart"""


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trending hashtags in one-hour sliding windows."""
    return _detect_alerts(
        terms.with_tag_terms(load_stored_posts(spark, data_dir)), HOURLY_RULES
    )


HASHTAG_TRENDS_SQL = sql.alerts(sql.hashtag_occurrences(), 60, 15)


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trends per language, so that high-volume languages do not dominate the ranking."""
    lexicon = load_stored_lexicon(spark, data_dir)
    posts = with_language(
        load_stored_posts(spark, data_dir), lexicon, UNDETERMINED_LANGUAGE
    )
    return _detect_alerts(
        terms.with_keyword_terms(posts, lexicon), HOURLY_RULES, by=["language"]
    )


LANGUAGE_TRENDS_SQL = sql.alerts(
    sql.occurrences(sql.with_language(sql.DEDUPED_POSTS, "'und'")),
    60,
    15,
    by="language",
)


def mention_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts with a spike in mentions."""
    alerts = _detect_alerts(
        terms.with_mention_terms(load_stored_posts(spark, data_dir)),
        HOURLY_RULES,
        without=["sample_posts"],
    )
    return alerts.withColumnRenamed("keyword", "mentioned_did")


MENTION_TRENDS_SQL = f"""
SELECT keyword AS mentioned_did, * EXCLUDE (keyword, sample_posts) FROM ({sql.alerts(sql.MENTION_OCCURRENCES, 60, 15)})"""


def spam_resistant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trends by distinct author count, which spam from a few accounts cannot inflate."""
    return trends.detect_trends_by_authors(load_keyword_posts(spark, data_dir), RULES)


AUTHOR_TRENDS_SQL = f"""
WITH counted AS (
    SELECT term, window_start, count(DISTINCT author_did) AS c FROM ({sql.explode_windows(sql.OCCURRENCES)}) GROUP BY ALL),
scored AS (
    SELECT *, c AS unique_authors, {sql.TREND_SCORE_COLUMNS}
    FROM (SELECT later.*, coalesce(earlier.c, 0) AS p
          FROM counted AS later LEFT JOIN counted AS earlier
            ON earlier.term = later.term AND earlier.window_start = later.window_start - INTERVAL 10 MINUTE))
SELECT term AS keyword, window_start, window_start + INTERVAL 10 MINUTE AS window_end, unique_authors,
       p AS previous_authors, growth_rate, confidence_score,
       row_number() OVER (PARTITION BY window_start ORDER BY confidence_score DESC, c DESC, term) AS rank
FROM scored WHERE {sql.IS_TREND} AND window_start >= {sql.timestamp_literal("2024-03-04 00:10")} QUALIFY rank <= 10"""


def trend_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of 27 combinations of window size and thresholds would have raised."""
    with cached(
        load_keyword_posts(spark, data_dir).select("author_did", "created_at", "terms")
    ) as posts:
        return backtests.sweep_thresholds(posts, RULES)


THRESHOLD_SWEEP_SQL = f"""
WITH lengths AS (SELECT unnest([10, 30, 60])::BIGINT AS window_minutes),
settings AS (
    SELECT * FROM lengths, (SELECT unnest([5, 10, 25])::BIGINT AS min_frequency),
                  (SELECT unnest([80, 90, 95])::BIGINT AS min_confidence_percent)),
counted AS (
    SELECT window_minutes, term, count(*) AS c, count(DISTINCT author_did) AS unique_authors,
           time_bucket(to_minutes(window_minutes // 2), created_at) - to_minutes(back * window_minutes // 2) AS start
    FROM ({sql.OCCURRENCES}), lengths, range(2) AS steps(back) GROUP BY ALL),
scored AS (
    SELECT *, {sql.TREND_SCORE_COLUMNS}
    FROM (SELECT later.*, coalesce(earlier.c, 0) AS p
          FROM counted AS later LEFT JOIN counted AS earlier
            ON earlier.window_minutes = later.window_minutes AND earlier.term = later.term
           AND earlier.start = later.start - to_minutes(later.window_minutes))),
passed AS (
    SELECT *, row_number() OVER (PARTITION BY window_minutes, min_frequency, min_confidence_percent, start
                                 ORDER BY confidence_score DESC, c DESC, term) <= 10 AS is_alert
    FROM scored JOIN settings USING (window_minutes)
    WHERE c >= min_frequency AND confidence_score >= min_confidence_percent / 100 AND unique_authors >= 3
      AND growth_rate >= 50 AND start >= {sql.timestamp_literal("2024-03-04 00:00")} + to_minutes(window_minutes))
SELECT window_minutes, min_frequency, min_confidence_percent, count(term) AS candidates,
       count(*) FILTER (is_alert) AS alerts, count(DISTINCT start) FILTER (is_alert) AS windows,
       count(DISTINCT term) FILTER (is_alert) AS keywords
FROM settings LEFT JOIN passed USING (window_minutes, min_frequency, min_confidence_percent) GROUP BY ALL"""


def late_post_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the live alerts against a full recomputation to show the effect of late-arriving posts."""
    deliveries = read_input(spark, data_dir, "posts")
    live_posts = get_live_posts(deliveries)
    all_posts = dedupe_posts(deliveries)
    combined_posts = live_posts.withColumn("is_live", lit(True)).unionByName(
        all_posts.withColumn("is_live", lit(False))
    )
    posts = terms.with_keyword_terms(
        combined_posts, load_stored_lexicon(spark, data_dir)
    )
    alerts = _detect_alerts(posts, RULES, by=["is_live"], without=["sample_posts"])
    return backtests.diff_alerts(
        alerts.filter("is_live"), alerts.filter(~col("is_live"))
    )


LATE_POST_CORRECTIONS_SQL = f"""
WITH live AS ({sql.LIVE_ALERTS}), whole AS ({sql.KEYWORD_ALERTS})
SELECT window_start, keyword,
       CASE WHEN live.rank IS NULL THEN 'missed' WHEN whole.rank IS NULL THEN 'spurious' ELSE 'changed' END
           AS difference,
       live.frequency AS live_frequency, live.unique_authors AS live_authors, live.rank AS live_rank,
       whole.frequency AS full_frequency, whole.unique_authors AS full_authors, whole.rank AS full_rank
FROM live FULL JOIN whole USING (window_start, keyword)
WHERE [live_frequency, live_authors, live_rank] IS DISTINCT FROM [full_frequency, full_authors, full_rank]"""


def early_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provisional alerts with final alerts for five grace periods, to choose how early to raise them."""
    posts = terms.with_keyword_terms(
        get_live_posts(read_input(spark, data_dir, "posts")),
        load_stored_lexicon(spark, data_dir),
    )
    with cached(posts.select(*TERM_COLUMNS, "ingested_at")) as cached_posts:
        return materialize(
            backtests.sweep_grace_periods(cached_posts, RULES, "ingested_at")
        )


_ARRIVED_WITHIN_GRACE = f"""
    SELECT *, {sql.floor_to("created_at", 5)} + to_minutes(5 * ahead) AS judged
    FROM uses, graces, range(-1, 3) AS later(ahead) WHERE ingested_at < judged + to_minutes(10 + grace_minutes)"""
GRACE_SWEEP_SQL = f"""
WITH uses AS MATERIALIZED ({sql.occurrences(sql.LIVE_POSTS, "ingested_at")}),
graces AS (SELECT unnest([0, 1, 5, 15, 30])::BIGINT AS grace_minutes),
lasting AS (SELECT grace_minutes, window_start, keyword, rank FROM ({sql.alerts("FROM uses")}), graces),
raised AS (
    SELECT grace_minutes, window_start, keyword, rank AS early
    FROM ({sql.alerts(_ARRIVED_WITHIN_GRACE, by="grace_minutes, judged")}) WHERE window_start = judged),
outcomes AS (FROM raised FULL JOIN lasting USING (grace_minutes, window_start, keyword))
SELECT grace_minutes, count(early + rank) AS confirmed, count(early) - confirmed AS withdrawn,
       count(rank) - confirmed AS added, count(*) FILTER (early <> rank) AS reranked,
       confirmed / nullif(count(early), 0) AS "precision", confirmed / nullif(count(rank), 0) AS recall
FROM graces LEFT JOIN outcomes USING (grace_minutes) GROUP BY grace_minutes"""


def trend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first post, top author and author concentration for each alert."""
    return _explain_alerts(
        spark, data_dir, partial(context.trend_drivers, windows=RULES.windows)
    )


_WINDOWED_KEYWORDS = (
    f"SELECT *, term AS keyword FROM ({sql.explode_windows(sql.OCCURRENCES)})"
)
TREND_DRIVERS_SQL = f"""
SELECT window_start, keyword, count(*) AS frequency, count(DISTINCT uri) AS posts,
       count(DISTINCT uri) FILTER (reply_to IS NOT NULL) AS reply_posts,
       first(uri ORDER BY created_at, uri) AS first_uri,
       first(author_did ORDER BY by_author DESC, author_did) AS top_author_did,
       max(by_author) / count(*) AS top_author_share, sum(by_author) / pow(count(*), 2) AS concentration
FROM (SELECT *, count(*) OVER (PARTITION BY window_start, keyword, author_did) AS by_author
      FROM ({_WINDOWED_KEYWORDS}) SEMI JOIN ({sql.KEYWORD_ALERTS}) USING (window_start, keyword))
GROUP BY window_start, keyword"""


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring keywords for each alert."""
    return _explain_alerts(
        spark, data_dir, partial(context.related_keywords, windows=RULES.windows)
    )


RELATED_KEYWORDS_SQL = f"""
WITH words AS (
    SELECT window_start, keyword, uri, count(*) OVER (PARTITION BY window_start, keyword) AS reach
    FROM (SELECT DISTINCT window_start, keyword, uri FROM ({_WINDOWED_KEYWORDS}))),
volumes AS (SELECT window_start, count(*) AS volume FROM ({sql.explode_windows(sql.DEDUPED_POSTS)}) GROUP BY ALL),
shared AS (
    SELECT window_start, own.keyword, other.keyword AS related_keyword, count(*) AS shared_posts,
           other.reach AS related_posts, own.reach AS alert_posts
    FROM (SELECT * FROM words SEMI JOIN ({sql.KEYWORD_ALERTS}) USING (window_start, keyword)) AS own
    JOIN words AS other USING (window_start, uri) WHERE other.keyword <> own.keyword GROUP BY ALL)
SELECT window_start, keyword, related_keyword, shared_posts, related_posts,
       shared_posts / (related_posts::DOUBLE * alert_posts / volume) AS lift,
       row_number() OVER (PARTITION BY window_start, keyword
                          ORDER BY shared_posts DESC, related_posts, related_keyword) AS related_rank
FROM shared JOIN volumes USING (window_start) WHERE shared_posts >= 2 QUALIFY related_rank <= 5"""


def trend_telling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three representative posts per alert, by distinct authors, that best cover its co-occurring keywords."""
    return _explain_alerts(
        spark, data_dir, partial(summaries.telling_examples, windows=RULES.windows)
    )


TELLING_EXAMPLES_SQL = f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT DISTINCT window_start, keyword, uri, author_did, created_at FROM ({_WINDOWED_KEYWORDS})),
weighed AS MATERIALIZED (
    SELECT own.*, other.keyword AS word, count(*) OVER (PARTITION BY window_start, own.keyword, other.keyword) AS reach,
           if(reach >= 2 AND word <> own.keyword, reach, 0) AS weight
    FROM (SELECT * FROM words SEMI JOIN ({sql.KEYWORD_ALERTS}) USING (window_start, keyword)) AS own
    JOIN words AS other USING (window_start, uri)),
picked AS (
    SELECT window_start, keyword, 0::BIGINT AS pick, '' AS uri, '' AS author_did, 0::BIGINT AS gain,
           0::BIGINT AS gained, sum(weight) AS total, []::VARCHAR[] AS covered, []::VARCHAR[] AS authors
    FROM (SELECT DISTINCT window_start, keyword, word, weight FROM weighed) GROUP BY window_start, keyword
    UNION ALL
    SELECT window_start, keyword, pick + 1, weighed.uri, weighed.author_did,
           sum(if(word IN covered, 0, weight)) AS more, gained + more, total, covered || list(word),
           authors || [weighed.author_did]
    FROM picked JOIN weighed USING (window_start, keyword) WHERE pick < 3 AND weighed.author_did NOT IN authors
    GROUP BY window_start, keyword, pick, weighed.uri, weighed.author_did, created_at, gained, total, covered, authors
    QUALIFY row_number() OVER (PARTITION BY window_start, keyword ORDER BY more DESC, created_at, weighed.uri) = 1)
SELECT window_start, keyword, pick, uri, author_did, gain, if(total > 0, gained / total, 1) AS coverage
FROM picked WHERE pick > 0"""


def trend_community_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the author communities for each alert, to distinguish single-community trends from broad ones."""
    compute_spread = partial(
        context.community_spread,
        communities=author_communities(spark, data_dir),
        windows=RULES.windows,
    )
    return _explain_alerts(spark, data_dir, compute_spread)


def trend_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts about the same event into stories, across keywords and windows."""
    return _explain_alerts(spark, data_dir, partial(context.trend_stories, rules=RULES))


TREND_STORIES_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY window_start, rank) AS id, * FROM ({sql.KEYWORD_ALERTS})),
behind AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, window_start, uri FROM numbered JOIN ({_WINDOWED_KEYWORDS}) USING (window_start, keyword))),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target FROM numbered AS a JOIN numbered AS b USING (keyword)
    WHERE a.window_start <= b.window_end AND b.window_start <= a.window_end
    UNION
    SELECT a.id, b.id FROM behind AS a JOIN behind AS b USING (window_start, uri)
    GROUP BY a.id, b.id, a.size, b.size HAVING 2 * count(*) >= least(a.size, b.size)),
reached(origin, id) AS (
    SELECT id, id FROM numbered WHERE id NOT IN (SELECT target FROM links WHERE source < target)
    UNION SELECT origin, target FROM reached JOIN links ON source = id WHERE target > origin),
stories AS (SELECT id, min(origin) AS story FROM reached GROUP BY id)
SELECT alert.window_start, alert.keyword, opener.window_start AS story_start, opener.keyword AS story_keyword,
       count(*) OVER (PARTITION BY story) AS story_alerts,
       count(DISTINCT alert.keyword) OVER (PARTITION BY story) AS story_keywords
FROM numbered AS alert JOIN stories USING (id) JOIN numbered AS opener ON opener.id = story"""


def daily_story_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's stories, ranked by distinct authors, with their headlines and most-replied-to posts."""
    digest = digest_table(spark, new_work_dir(spark, "digest"))
    publish_digest(
        load_stored_posts(spark, data_dir),
        digest,
        load_stored_lexicon(spark, data_dir),
        RULES,
    )
    return digest.read().select("digest_date", *summaries.STORY.names)


STORY_DIGEST_SQL = f"""
WITH members AS MATERIALIZED (FROM ({TREND_STORIES_SQL}) JOIN ({sql.KEYWORD_ALERTS}) USING (window_start, keyword)),
outlines AS (
    SELECT story_start, story_keyword, max(window_end) AS story_end,
           first(keyword ORDER BY frequency DESC, window_start, rank) AS headline,
           list_sort(list(DISTINCT keyword)) AS keywords
    FROM members GROUP BY ALL),
answers AS (SELECT reply_to AS answered, count(*) AS replies FROM ({sql.DEDUPED_POSTS}) WHERE reply_to <> uri GROUP BY 1),
reach AS (
    SELECT story_start, story_keyword, count(DISTINCT uri) AS posts, count(DISTINCT author_did) AS unique_authors,
           first(uri ORDER BY replies DESC NULLS LAST, created_at, uri) AS top_uri,
           coalesce(max(replies), 0) AS top_replies
    FROM members JOIN ({_WINDOWED_KEYWORDS}) USING (window_start, keyword) LEFT JOIN answers ON answered = uri GROUP BY ALL)
SELECT {sql.utc_date("story_start")} AS digest_date,
       row_number() OVER (PARTITION BY digest_date ORDER BY unique_authors DESC, story_start, story_keyword)
           AS digest_rank, *
FROM outlines JOIN reach USING (story_start, story_keyword)"""


def trend_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement metrics for each trend in the feed: likes, reposts and its authors' followers."""
    frames = read_input(spark, data_dir, "feed_frames")
    posts = terms.with_keyword_terms(
        get_live_posts(extract_created_posts(frames)),
        load_stored_lexicon(spark, data_dir),
    )
    with cached(posts.select(*TERM_COLUMNS)) as posts:
        alerts = materialize(trends.detect_trends(posts, RULES).drop("sample_posts"))
        return engagement.trend_engagement(
            alerts, posts, parse_reactions(frames), RULES.windows
        )


TREND_ENGAGEMENT_SQL = f"""
WITH uses AS MATERIALIZED ({sql.FEED_OCCURRENCES}),
behind AS (
    SELECT DISTINCT window_start, keyword, rank, uri, author_did
    FROM ({sql.alerts("FROM uses")}) JOIN ({sql.explode_windows("FROM uses")}) USING (window_start) WHERE term = keyword),
reactions AS (
    SELECT (frame ->> 'did') AS did, (frame ->> 'collection') AS kind, (frame ->> '$.record.subject') AS subject
    FROM (SELECT if(json_valid(payload), payload, NULL) AS frame FROM feed_frames)
    WHERE (frame ->> 'op') = 'create' AND did IS NOT NULL)
SELECT window_start, keyword, rank, count(DISTINCT uri) AS posts,
       count(DISTINCT (given.did, uri)) FILTER (given.kind = 'example.feed.like') AS likes,
       count(DISTINCT (given.did, uri)) FILTER (given.kind = 'example.feed.repost') AS reposts,
       count(DISTINCT given.did) AS engaged_accounts, count(DISTINCT follow.did) AS audience,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT given.did) DESC, rank) AS engagement_rank
FROM behind
LEFT JOIN reactions AS given ON given.subject = uri AND given.kind IN ('example.feed.like', 'example.feed.repost')
LEFT JOIN reactions AS follow ON follow.subject = author_did AND follow.kind = 'example.graph.follow'
GROUP BY window_start, keyword, rank"""


def _detect_alerts(
    posts: DataFrame,
    rules: TrendRules,
    by: Sequence[str] = (),
    without: Sequence[str] = (),
) -> DataFrame:
    with cached(posts.select(*by, *TERM_COLUMNS)) as cached_posts:
        return materialize(trends.detect_trends(cached_posts, rules, by).drop(*without))


def _explain_alerts(
    spark: SparkSession,
    data_dir: str,
    explain: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Detect keyword alerts and apply ``explain`` to them and their posts, tokenizing once for both steps."""
    with cached(
        load_keyword_posts(spark, data_dir).select(*TERM_COLUMNS, "reply_to")
    ) as posts:
        alerts = materialize(trends.detect_trends(posts, RULES).drop("sample_posts"))
        return materialize(explain(alerts, posts))
