"""Extract terms from posts: keywords, phrases, hashtags or mentioned accounts.

The ``with_*_terms`` operators all add the array column ``terms``, which is the input of the counting and
trend operators. Keeping terms as one array per post stores the uri and author once, not per word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    concat,
    explode_outer,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from groundswell.functions import text
from groundswell.functions.text import Lexicon
from groundswell.operators.posts import with_hashtags, with_mentions

PHRASE_LENGTHS = (2, 3)

# The post columns required by the trend operators.
TERM_COLUMNS = ("uri", "author_did", "created_at", "terms")


def with_keyword_terms(
    posts: DataFrame, lexicon: Lexicon, longest_phrase: int = 1
) -> DataFrame:
    """Add ``terms``: normalized keywords and their n-grams of up to ``longest_phrase`` words, keeping duplicates."""
    if longest_phrase > 1:
        return with_phrase_terms(posts, lexicon, range(1, longest_phrase + 1))
    return posts.withColumn("terms", text.extract_keywords("text", lexicon))


def with_phrase_terms(
    posts: DataFrame, lexicon: Lexicon, lengths: Sequence[int]
) -> DataFrame:
    """Add ``terms``: n-grams of adjacent keywords of the given ``lengths``. Length 1 includes single keywords."""
    return (
        posts.withColumn("_keywords", text.keywords_by_position("text", lexicon))
        .withColumn("terms", _keyword_ngrams(col("_keywords"), lengths))
        .drop("_keywords")
    )


def with_spellings(
    posts: DataFrame, lexicon: Lexicon, longest_phrase: int = 1
) -> DataFrame:
    """Add the ``terms`` of ``with_keyword_terms`` and the columns ``explode_spellings`` needs, tokenizing only once.

    ``spellings`` holds each token as written. ``keywords`` holds its normalized form, or null if it is not a keyword.
    """
    normalized = transform("spellings", text.normalize)
    return (
        posts.withColumn(
            "spellings", lexicon.candidates(text.strip_links_and_mentions("text"))
        )
        .withColumn(
            "keywords",
            transform(normalized, lambda token: when(lexicon.accepts(token), token)),
        )
        .transform(with_spelled_terms, longest_phrase)
    )


def with_spelled_terms(posts: DataFrame, longest_phrase: int = 1) -> DataFrame:
    """Add ``terms`` to posts that already have the ``keywords`` column from ``with_spellings``."""
    return posts.withColumn(
        "terms", _keyword_ngrams(col("keywords"), range(1, longest_phrase + 1))
    )


def explode_spellings(posts: DataFrame) -> DataFrame:
    """Explode the output of ``with_spellings`` to one row per keyword occurrence, as written and normalized."""
    pairs = inline_outer(arrays_zip("spellings", "keywords")).alias(
        "keyword", "normalized_keyword"
    )
    return posts.select("author_did", "created_at", pairs).filter(
        col("normalized_keyword").isNotNull()
    )


def with_tag_terms(posts: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct normalized hashtags of each post."""
    return with_hashtags(posts).withColumn(
        "terms", array_distinct(transform("hashtags", text.normalize))
    )


def with_mention_terms(posts: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct accounts mentioned in each post."""
    return with_mentions(posts).withColumn("terms", array_distinct("mentions"))


def explode_terms(
    posts: DataFrame, name: str = "keyword", *, once_per_post: bool = False
) -> DataFrame:
    """Return one row per term of each post, with the term in the column ``name``."""
    terms = array_distinct("terms") if once_per_post else col("terms")
    # With a plain explode, Spark infers a filter on empty arrays that evaluates the terms a second time.
    return posts.withColumn(name, explode_outer(terms)).filter(col(name).isNotNull())


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct normalized ``hashtag``."""
    return explode_terms(with_tag_terms(posts), "hashtag")


def keyword_occurrences(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per keyword occurrence, as written and normalized, with its position among all tokens."""
    candidates = posexplode(
        lexicon.candidates(text.strip_links_and_mentions("text"))
    ).alias("index", "keyword")
    return (
        posts.select("uri", "author_did", "created_at", candidates)
        .select(
            "uri",
            (col("index") + 1).cast("long").alias("token_position"),
            "author_did",
            "created_at",
            "keyword",
            text.normalize("keyword").alias("normalized_keyword"),
        )
        .filter(lexicon.accepts(col("normalized_keyword")))
    )


def phrase_occurrences(
    posts: DataFrame, lexicon: Lexicon, lengths: Sequence[int] = PHRASE_LENGTHS
) -> DataFrame:
    """Return one row per n-gram of adjacent keywords of the given ``lengths``, including overlapping ones."""
    phrases_by_length = [
        struct(
            lit(length).cast("long").alias("words"),
            text.phrases_by_position(col("keywords"), length).alias("phrases"),
        )
        for length in lengths
    ]
    return (
        posts.select(
            "uri", text.keywords_by_position("text", lexicon).alias("keywords")
        )
        .select("uri", inline(array(*phrases_by_length)))
        .select("uri", "words", posexplode("phrases").alias("index", "phrase"))
        .filter(col("phrase").isNotNull())
        .select(
            "uri",
            (col("index") + 1).cast("long").alias("token_position"),
            "words",
            "phrase",
        )
    )


def _keyword_ngrams(keywords_by_position: Column, lengths: Sequence[int]) -> Column:
    return array_compact(
        concat(
            *(
                text.phrases_by_position(keywords_by_position, length)
                for length in lengths
            )
        )
    )
