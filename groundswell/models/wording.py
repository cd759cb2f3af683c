"""Normalize new posts using the vocabulary and spelling corrections learned from earlier posts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from groundswell.functions.text import Lexicon
from groundswell.models import segmentation
from groundswell.operators.posts import LIVE_DEDUPE_KEY
from groundswell.operators.spellings import build_canonical_forms, with_canonical_terms
from groundswell.operators.terms import with_keyword_terms
from groundswell.operators.vocabulary import build_keyword_dictionary
from groundswell.schemas import STRING, record

CORRECTION_SCHEMA = record(
    normalized_keyword=STRING, correction=STRING, canonical_keyword=STRING
)


@dataclass(frozen=True)
class Wording:
    """Applies an optional word segmentation ``vocabulary`` and optional spelling ``corrections`` to posts.

    Both tables are applied with joins, so they can be any size. Each post is normalized independently, so a live
    service raises the same alerts regardless of batch boundaries. Posts must be unique by URI and timestamp.
    """

    vocabulary: DataFrame | None = None
    corrections: DataFrame | None = None

    @property
    def is_plain(self) -> bool:
        return self.vocabulary is None and self.corrections is None

    def with_terms(
        self, posts: DataFrame, lexicon: Lexicon, max_phrase_length: int = 1
    ) -> DataFrame:
        """Segment each post's text and add its keywords, in canonical form, as ``terms``."""
        return self.respelled(
            with_keyword_terms(self.spaced(posts), lexicon, max_phrase_length)
        )

    def spaced(self, posts: DataFrame) -> DataFrame:
        """Segment each post's ``text`` into space-separated words."""
        if self.vocabulary is None:
            return posts

        def segment_text(keyed_posts: DataFrame) -> DataFrame:
            segmented = segmentation.segment_clauses(
                segmentation.extract_clauses(keyed_posts), self.vocabulary
            )
            return segmentation.with_segmented_text(keyed_posts, segmented)

        return _apply_by_live_key(posts, segment_text)

    def respelled(self, posts: DataFrame) -> DataFrame:
        """Apply spelling corrections to ``terms``. Phrases and unseen misspellings are left unchanged."""
        if self.corrections is None:
            return posts
        return _apply_by_live_key(
            posts,
            lambda keyed_posts: with_canonical_terms(keyed_posts, self.corrections),
        )


def learn_corrections(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rare misspelled keywords in the deduplicated ``posts``, with their canonical forms."""
    return (
        build_canonical_forms(build_keyword_dictionary(posts, lexicon))
        .dropna(subset="correction")
        .select(*CORRECTION_SCHEMA.names)
    )


def _apply_by_live_key(
    posts: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` keyed on ``uri`` using the live deduplication key, as posts may differ only by timestamp."""
    return transform(posts.withColumn("uri", struct(*LIVE_DEDUPE_KEY))).withColumn(
        "uri", col("uri.uri")
    )
