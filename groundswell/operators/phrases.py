"""Mine frequent closed phrases of any length, reporting full phrases rather than their fragments.

Each text is represented as a sequence of links, where a link is the tokens from one keyword to the next. A phrase
is a contiguous subsequence of links. Candidate start positions are pruned level by level, based on the block of
links that begins at each one. The block length doubles at each level, so a 1,000-word phrase takes ten levels.
A position is pruned if its block is infrequent or is always preceded by the same link, in which case no phrase
starting there is closed (Wang and Han, "BIDE: Efficient Mining of Frequent Closed Sequences", 2004).

Links, blocks and phrases are identified by 64-bit hashes, and text is reconstructed only for the final phrases.
Most links are too infrequent to be part of any phrase, and are set to null before the first level.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    least,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from groundswell.functions.text import Lexicon, keywords_by_position, tokenize
from groundswell.plans.joins import bloom_prefilter
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import materialize, materialize_and_measure, union_all

# Sentinel ``neighbour`` value for the phrase itself, not extended by an adjacent link.
_NO_REPEATER = 0


@dataclass(frozen=True)
class MinedPhrases:
    """Mining result: ``phrases`` is keyed by ``phrase_id``, and ``uses`` maps each to every ``text_id`` containing it."""

    phrases: DataFrame
    uses: DataFrame


def whole_phrases(
    posts: DataFrame, lexicon: Lexicon, min_posts: int = 5, min_authors: int = 3
) -> DataFrame:
    """Return each closed ``phrase`` that occurs in at least ``min_posts`` posts by at least ``min_authors`` authors.

    A phrase is two or more consecutive normalized tokens that begin and end with a keyword. It is closed if no
    longer phrase containing it occurs in as many posts. Each row includes the ``words``, ``posts`` and
    ``unique_authors`` counts and the ``first_seen`` and ``last_seen`` timestamps. Posts with identical tokens are
    mined as one text, so duplicates only add the cost of counting them.
    """
    return mine_phrases(posts, lexicon, min_posts, min_authors).phrases.drop(
        "phrase_id"
    )


def mine_phrases(
    posts: DataFrame,
    lexicon: Lexicon,
    min_posts: int = 5,
    min_authors: int = 3,
    along: DataFrame | None = None,
) -> MinedPhrases:
    """Return the ``whole_phrases`` of ``posts`` together with the texts that contain them.

    ``along`` optionally holds a ``link`` column of IDs from ``with_link_ids``, and lets the search skip all other
    links. Every closed phrase made up of those links is still found, with statistics computed over all posts.
    Other phrases may be returned as fragments.
    """
    normalized_posts = materialize(
        posts.select(
            _normalize_text("text").alias("wording"), "author_did", "created_at"
        )
    )
    texts = _with_links(
        normalized_posts.groupBy("wording").agg(count("*").alias("posts")), lexicon
    )
    texts = materialize(
        texts.select(_digest("wording").alias("text_id"), "posts", _hash_links())
    )
    normalized_posts = normalized_posts.withColumn("text_id", _digest("wording"))
    candidates = _candidates(
        materialize(_prune_rare_links(texts, min_posts, along)), min_posts
    )
    closed_candidates = candidates.join(
        materialize(_filter_closed_phrases(candidates, min_posts)),
        "phrase_id",
        "left_semi",
    )
    occurrences = materialize(
        closed_candidates.groupBy("phrase_id", "length", "text_id").agg(
            F.min("start").alias("start")
        )
    )
    phrase_stats = (
        occurrences.join(normalized_posts, "text_id")
        .groupBy("phrase_id")
        .agg(
            count("*").alias("posts"),
            count_distinct("author_did").alias("unique_authors"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .filter(col("unique_authors") >= min_authors)
    )
    phrases = _reconstruct_phrase_text(occurrences, normalized_posts, lexicon).join(
        phrase_stats, "phrase_id"
    )
    return MinedPhrases(phrases, occurrences.select("phrase_id", "text_id"))


def text_id(text: str) -> Column:
    """Return an ID shared by all texts with the same normalized tokens."""
    return _digest(_normalize_text(text))


def with_link_ids(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``links`` column with the ID of each link in ``text``, in order."""
    return _with_links(
        posts.withColumn("wording", _normalize_text("text")), lexicon
    ).select(*posts.columns, _hash_links())


def _hash_links() -> Column:
    return transform("links", lambda link: xxhash64(link)).alias("links")


def _normalize_text(text: str) -> Column:
    return array_join(tokenize(text), " ")


def _with_links(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``links``: the token spans of ``wording`` from each keyword to the next, inclusive."""
    keyword_positions = transform(
        keywords_by_position("wording", lexicon),
        lambda word, i: when(word.isNotNull(), i + 1),
    )
    links = zip_with(
        "places",
        F.slice("places", 2, size("places")),
        lambda first, last: array_join(F.slice("tokens", first, last - first + 1), " "),
    )
    # Emit both arrays from a generator so the optimizer cannot inline them into the lambda that reads them.
    arrays = inline(
        array(struct(split("wording", " "), array_compact(keyword_positions)))
    ).alias("tokens", "places")
    return texts.select("*", arrays).select(
        *texts.columns, array_compact(links).alias("links")
    )


def _prune_rare_links(
    texts: DataFrame, min_posts: int, along: DataFrame | None
) -> DataFrame:
    """Null out ``links`` that occur in fewer than ``min_posts`` posts, and drop texts with no links left.

    If ``along`` is given, links missing from it are also treated as rare. Bloom filter false positives let a few
    rare links through. A text with a repeated link may contain a phrase twice, so its ``repeater`` is set to its ID.
    """
    text_links = texts.select("posts", explode(array_distinct("links")).alias("link"))
    text_links = (
        text_links if along is None else bloom_prefilter(text_links, along, "link")
    )
    frequent_links = (
        text_links.groupBy("link")
        .agg(F.sum("posts").alias("posts"))
        .filter(col("posts") >= min_posts)
    )

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        gap = entry["start"] - coalesce(get("kept", index - 1)["start"] + 1, lit(0))
        return array_append(array_repeat(lit(None).cast("long"), gap), entry["link"])

    repeating_text_id = when(
        size(array_distinct("kept.link")) < size("kept"), col("text_id")
    ).alias("repeater")
    # The explode generator stops the optimizer from inlining the sort into the lambda that reads the sorted links.
    return (
        bloom_prefilter(
            texts.select(
                "text_id", "posts", posexplode("links").alias("start", "link")
            ),
            frequent_links,
            "link",
        )
        .groupBy("text_id", "posts")
        .agg(sort_array(collect_list(struct("start", "link"))).alias("kept"))
        .select("text_id", "posts", explode(array("kept")).alias("kept"))
        .select(
            "text_id",
            "posts",
            repeating_text_id,
            flatten(transform("kept", pad_with_nulls)).alias("links"),
        )
    )


def _candidates(texts: DataFrame, min_posts: int) -> DataFrame:
    """Return every occurrence of each candidate phrase that survives pruning."""
    level = texts.withColumns(
        {"blocks": col("links"), "starts": transform("links", lambda _, index: index)}
    )
    block_size, candidates_by_level = 1, []
    while True:
        second_halves = F.slice("blocks", block_size + 1, size("blocks"))
        doubled_blocks = zip_with("blocks", second_halves, _combine_hashes)
        is_extendable = exists(
            "starts", lambda start: get("blocks", start + block_size).isNotNull()
        )
        level, metrics = materialize_and_measure(
            _prune_start_positions(level, min_posts).withColumn(
                "may_grow", is_extendable
            ),
            growing=count_if("may_grow"),
        )
        candidates_by_level.append(_generate_candidates(level, block_size))
        if not metrics["growing"]:
            return union_all(candidates_by_level)
        level, block_size = (
            level.filter("may_grow").withColumn("blocks", doubled_blocks),
            2 * block_size,
        )


def _prune_start_positions(level: DataFrame, min_posts: int) -> DataFrame:
    """Keep ``starts`` whose block is frequent and not always preceded by the same link, and drop texts with none."""
    starts = _explode_starts(level).withColumn("before", get("links", col("start") - 1))
    is_left_maximal = bool_or("opens") | (F.min("least") != F.max("greatest"))
    candidate_blocks = materialize(
        starts.groupBy("block", "repeater")
        .agg(
            _distinct_post_count(),
            bool_or(col("before").isNull()).alias("opens"),
            F.min("before").alias("least"),
            F.max("before").alias("greatest"),
        )
        .groupBy("block")
        .agg(((F.sum("posts") >= min_posts) & is_left_maximal).alias("is_promising"))
        .filter("is_promising")
    )
    valid_starts = (
        starts.join(candidate_blocks, "block", "left_semi")
        .groupBy("text_id")
        .agg(collect_list("start").alias("starts"))
    )
    return level.drop("starts").join(valid_starts, "text_id")


def _generate_candidates(level: DataFrame, block_size: int) -> DataFrame:
    """Return phrases of ``block_size`` to ``2 * block_size - 1`` links, identified by length and first and last block."""
    start, extra = col("start"), col("extra")
    max_extra = least(size("blocks") - 1 - start, lit(block_size - 1))
    last_block = get("blocks", start + extra)
    return (
        _explode_starts(level)
        .withColumn("extra", explode(sequence(lit(0), max_extra)))
        .filter(last_block.isNotNull())
        .select(
            xxhash64(block_size + extra, "block", last_block).alias("phrase_id"),
            (block_size + extra).alias("length"),
            "text_id",
            "repeater",
            "posts",
            "start",
            get("links", start - 1).alias("before"),
            get("links", start + block_size + extra).alias("after"),
        )
    )


def _filter_closed_phrases(candidates: DataFrame, min_posts: int) -> DataFrame:
    """Return the IDs of phrases in at least ``min_posts`` posts whose one-link extensions all occur in fewer posts."""
    extensions = [
        when(col(side).isNotNull(), xxhash64(lit(side), side))
        for side in ("before", "after")
    ]
    is_unextended = col("neighbour") == _NO_REPEATER
    posts = col("posts")
    return (
        candidates.withColumn(
            "neighbour", explode(array(lit(_NO_REPEATER), *extensions))
        )
        .dropna(subset="neighbour")
        .groupBy("phrase_id", "neighbour", "repeater")
        .agg(_distinct_post_count())
        .groupBy("phrase_id", "neighbour")
        .agg(F.sum("posts").alias("posts"))
        .filter(posts >= min_posts)
        .groupBy("phrase_id")
        .agg(
            F.max(when(is_unextended, posts)).alias("alone"),
            F.max(when(~is_unextended, posts)).alias("extended"),
        )
        .filter(col("alone") > coalesce("extended", lit(0)))
        .select("phrase_id")
    )


def _reconstruct_phrase_text(
    occurrences: DataFrame, normalized_posts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Rebuild each phrase's text from one of its ``occurrences``, deduplicating the keyword shared by adjacent links."""
    links = F.slice("links", col("start") + 1, col("length"))
    phrase = regexp_replace(array_join(links, "|"), r"\|[^ ]+", "")
    examples = materialize(first_per_key(occurrences, ["phrase_id"], ["text_id"]))
    texts = _with_links(
        bloom_prefilter(normalized_posts, examples, "text_id")
        .select("text_id", "wording")
        .distinct(),
        lexicon,
    )
    word_count = size(split("phrase", " ")).cast("long")
    return (
        examples.join(texts, "text_id")
        .select("phrase_id", phrase.alias("phrase"))
        .withColumn("words", word_count)
    )


def _explode_starts(level: DataFrame) -> DataFrame:
    starts = level.withColumn("start", explode_outer("starts"))
    return starts.withColumn("block", get("blocks", "start")).filter(
        col("block").isNotNull()
    )


def _distinct_post_count() -> Column:
    """Count each text's ``posts`` once per ``repeater`` group: rows are distinct texts if it is null, else one text."""
    return (
        when(col("repeater").isNull(), F.sum("posts"))
        .otherwise(F.max("posts"))
        .alias("posts")
    )


def _combine_hashes(one: Column, other: Column) -> Column:
    return when(one.isNotNull() & other.isNotNull(), xxhash64(one, other))


def _digest(*parts: Column | str) -> Column:
    return unhex(md5(concat_ws("|", *parts)))
