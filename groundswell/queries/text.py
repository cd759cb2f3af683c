"""Text analysis queries over posts: hashtags, mentions, languages, keywords and phrases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell.jobs.alerts import rebuild_alerts
from groundswell.models import segmentation
from groundswell.operators import phrases, spellings, terms, vocabulary
from groundswell.operators.posts import (
    UNDETERMINED_LANGUAGE,
    with_hashtags,
    with_language,
    with_mentions,
)
from groundswell.plans.reuse import materialize
from groundswell.queries import sql
from groundswell.queries.common import RULES, load_stored_lexicon, load_stored_posts
from groundswell.schemas import ALERT_SCHEMA, REQUIRED_POST_FIELDS
from groundswell.session import new_work_dir
from groundswell.sources.table import Table


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's hashtags, extracted from its text when the client supplied none."""
    return _select_with_origin(
        with_hashtags(load_stored_posts(spark, data_dir)), "hashtags"
    )


POST_HASHTAGS_SQL = f"SELECT uri, hashtags, hashtags_origin AS origin FROM ({sql.with_hashtags(sql.DEDUPED_POSTS)})"


def post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts each post mentions, extracted from its text when the client supplied none."""
    return _select_with_origin(
        with_mentions(load_stored_posts(spark, data_dir)), "mentions"
    )


POST_MENTIONS_SQL = f"SELECT uri, mentions, mentions_origin AS origin FROM ({sql.with_mentions(sql.DEDUPED_POSTS)})"


def post_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's two-letter language code, detected from stop words when no valid code was supplied."""
    return _select_with_origin(
        with_language(
            load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
        ),
        "language",
    )


POST_LANGUAGES_SQL = f"SELECT uri, language, language_origin AS origin FROM ({sql.with_language(sql.DEDUPED_POSTS)})"


def keyword_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per keyword occurrence, with its original and normalized forms."""
    return terms.keyword_occurrences(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )


KEYWORD_OCCURRENCES_SQL = f"""
SELECT uri, token_position, author_did, created_at, spelling AS keyword, term AS normalized_keyword
FROM ({sql.OCCURRENCES})"""


def phrase_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bigram and trigram of adjacent keywords."""
    return terms.phrase_occurrences(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )


PHRASE_OCCURRENCES_SQL = (
    f"SELECT uri, token_position, words, term AS phrase FROM ({sql.PHRASES})"
)


def keyword_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's spelling statistics, usage counts, and first and last seen timestamps."""
    return vocabulary.build_keyword_dictionary(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )


KEYWORD_DICTIONARY_SQL = f"""
SELECT term AS normalized_keyword, count(*) AS occurrences, count(DISTINCT uri) AS posts,
       count(DISTINCT author_did) AS unique_authors, count(DISTINCT spelling) AS spellings,
       first(spelling ORDER BY uses DESC, spelling) AS commonest_spelling,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS uses FROM ({sql.OCCURRENCES}))
GROUP BY term"""


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams with their lift scores, as candidates to track as a single phrase."""
    return vocabulary.find_collocations(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )


COLLOCATIONS_SQL = f"""
SELECT term AS phrase, count(*) AS occurrences, count(DISTINCT author_did) AS unique_authors,
       (sum(count(*)) OVER (PARTITION BY split_part(term, ' ', 1)))::BIGINT AS first_word_total,
       (sum(count(*)) OVER (PARTITION BY split_part(term, ' ', 2)))::BIGINT AS second_word_total,
       count(*) / (first_word_total::DOUBLE * second_word_total / sum(count(*)) OVER ()) AS lift
FROM ({sql.PHRASES}) WHERE words = 2 GROUP BY term
QUALIFY occurrences >= 5 AND unique_authors >= 3"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate stop words per language, ranked by the number of distinct hours they appear in."""
    lexicon = load_stored_lexicon(spark, data_dir)
    posts = with_language(
        load_stored_posts(spark, data_dir), lexicon, UNDETERMINED_LANGUAGE
    )
    return vocabulary.find_stop_word_candidates(
        terms.with_keyword_terms(posts, lexicon)
    )


STOP_WORD_CANDIDATES_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY language ORDER BY active_hours DESC, unique_authors DESC, normalized_keyword) AS rank
FROM (SELECT language, term AS normalized_keyword, count(DISTINCT {sql.floor_to("created_at", 60)}) AS active_hours,
             count(DISTINCT author_did) AS unique_authors, count(DISTINCT uri) AS posts
      FROM ({sql.occurrences(sql.with_language(sql.DEDUPED_POSTS, "'und'"))}) GROUP BY ALL)
WHERE unique_authors >= 3 QUALIFY rank <= 50"""


def unspaced_text_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment unspaced clauses into words with a learned vocabulary. Also writes the vocabulary and alerts."""
    segmented_clauses, _ = _run_segmentation(spark, data_dir)
    return segmented_clauses


def unspaced_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword trend alerts computed after segmenting unspaced text into words."""
    _, alerts = _run_segmentation(spark, data_dir)
    return alerts


def whole_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring phrases of any length, excluding sub-phrases that only occur in the same posts as a longer one."""
    return phrases.whole_phrases(
        load_stored_posts(spark, data_dir), load_stored_lexicon(spark, data_dir)
    )


WHOLE_PHRASES_SQL = f"""
WITH RECURSIVE places AS MATERIALIZED (
    SELECT uri, token_position, written.author_did, written.created_at, {sql.normalize_text("token")} AS token,
           term IS NOT NULL AS is_keyword
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_position
          FROM (SELECT *, {sql.TOKENS} AS tokens FROM ({sql.DEDUPED_POSTS}))) AS written
    LEFT JOIN ({sql.OCCURRENCES}) USING (uri, token_position)),
grown AS (
    SELECT *, token AS phrase, 1::BIGINT AS words FROM places WHERE is_keyword
    UNION ALL
    SELECT places.*, grown.phrase || ' ' || places.token AS longer, words + 1
    FROM grown JOIN places ON places.uri = grown.uri AND places.token_position = grown.token_position + 1
    QUALIFY count(DISTINCT places.uri) OVER (PARTITION BY longer) >= 5),
recurring AS MATERIALIZED (
    SELECT phrase, words, count(DISTINCT uri) AS posts, count(DISTINCT author_did) AS unique_authors,
           min(created_at) AS first_seen, max(created_at) AS last_seen
    FROM grown WHERE is_keyword AND words >= 2 GROUP BY ALL)
SELECT part.* FROM recurring AS part ANTI JOIN recurring AS whole
  ON whole.posts = part.posts AND whole.first_seen = part.first_seen AND whole.words > part.words
 AND contains(' ' || whole.phrase || ' ', ' ' || part.phrase || ' ')
WHERE unique_authors >= 3"""


def keyword_canonical_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each keyword to its canonical form by correcting rare misspellings to a far more frequent keyword one edit away."""
    return spellings.build_canonical_forms(keyword_dictionary(spark, data_dir))


CANONICAL_FORMS_SQL = f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT normalized_keyword AS word, posts, occurrences FROM ({KEYWORD_DICTIONARY_SQL})),
deletions AS MATERIALIZED (
    SELECT word, posts, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(word) + 1)) AS place FROM words WHERE length(word) >= 5)),
pairs AS (
    SELECT one.word, one.posts, other.word AS other, other.posts AS other_posts
    FROM deletions AS one JOIN deletions AS other USING (place, rest)
    UNION SELECT deletions.word, deletions.posts, rest, words.posts
    FROM deletions JOIN words ON words.word = rest WHERE length(rest) >= 5),
corrections AS MATERIALIZED (
    SELECT word, first(other ORDER BY other_posts DESC, other) AS correction
    FROM (FROM pairs UNION SELECT other, other_posts, word, posts FROM pairs)
    WHERE other_posts >= 10 * posts GROUP BY word),
forms(word, canonical_keyword) AS (
    SELECT word, word FROM words ANTI JOIN corrections USING (word)
    UNION ALL SELECT corrections.word, canonical_keyword FROM corrections JOIN forms ON correction = forms.word)
SELECT word AS normalized_keyword, posts, correction, canonical_keyword,
       (sum(occurrences) OVER (PARTITION BY canonical_keyword))::BIGINT AS canonical_occurrences
FROM words JOIN forms USING (word) LEFT JOIN corrections USING (word)"""


def _run_segmentation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Learn and store the vocabulary, then return the segmented clauses and the alerts rebuilt from them."""
    work_dir = new_work_dir(spark, "segmentation")
    vocabulary_table = Table(spark, f"{work_dir}/words", segmentation.VOCABULARY_SCHEMA)
    alerts_table = Table(spark, f"{work_dir}/alerts", ALERT_SCHEMA)
    posts = materialize(
        load_stored_posts(spark, data_dir).select(*REQUIRED_POST_FIELDS)
    )
    clauses = materialize(segmentation.extract_clauses(posts))
    vocabulary_table.replace(segmentation.learn_vocabulary(clauses))
    segmented_clauses = segmentation.segment_clauses(clauses, vocabulary_table.read())
    rebuild_alerts(
        segmentation.with_segmented_text(posts, segmented_clauses),
        alerts_table,
        load_stored_lexicon(spark, data_dir),
        RULES,
    )
    return segmented_clauses, alerts_table.read()


def _select_with_origin(posts: DataFrame, column: str) -> DataFrame:
    return posts.select("uri", column, col(f"{column}_origin").alias("origin"))
