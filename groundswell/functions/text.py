"""Column expressions for extracting tokens, keywords, hashtags, mentions and language codes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collate,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    substring_index,
    transform,
    when,
    zip_with,
)

# Regex patterns for parsing post text. Word characters are Unicode letters, marks, numbers and the underscore.
WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}_]"
LINK_PATTERN = r"https?://[^ \t\r\n]+"
LINK_OR_MENTION_PATTERN = r"(?:https?://|@)[^ \t\r\n]+"
HASHTAG_PATTERN = rf"(?:^|[^\p{{L}}\p{{M}}\p{{N}}_])#({WORD_CHAR_PATTERN}+)"
MENTION_PATTERN = r"(?:^|[ \t\r\n])@(did:[a-z0-9]+:[A-Za-z0-9._:%-]*[A-Za-z0-9])"


@dataclass(frozen=True)
class Lexicon:
    """Keyword filter. A keyword contains a letter, has at least ``min_length`` characters and is not a stop word.

    ``stop_words`` maps a language code to its normalized stop words.
    """

    stop_words: Mapping[str, frozenset[str]] = field(default_factory=dict)
    min_length: int = 3

    def candidates(self, text: Column) -> Column:
        """Return one element per token of ``text``: the token if it matches the keyword pattern, otherwise ''."""
        keyword_pattern = rf"(?={WORD_CHAR_PATTERN}{{{self.min_length}}})([\p{{M}}\p{{N}}_]*+\p{{L}}{WORD_CHAR_PATTERN}*)"
        return regexp_extract_all(
            text, lit(f"{keyword_pattern}|{WORD_CHAR_PATTERN}+"), 1
        )

    def accepts(self, normalized_candidate: Column) -> Column:
        return ~normalized_candidate.isin("", *self.all_stop_words)

    @property
    def all_stop_words(self) -> list[str]:
        return sorted(frozenset().union(*self.stop_words.values()))


def lower_case(text: Column | str) -> Column:
    """Lowercase ``text`` using Unicode rules. Plain ``lower`` uses the JVM locale, where I may become ı."""
    return lower(collate(text, "UNICODE")).cast("string")


def normalize(text: Column | str) -> Column:
    """Normalize ``text`` for matching: lowercase it and case-fold dotted İ and final ς, preserving accents.

    Folding makes lowercasing context-independent and length-preserving, so normalizing a whole text gives
    the same tokens as normalizing each token.
    """
    lowered = lower_case(replace(text, lit("İ"), lit("i")))
    return replace(lowered, lit("ς"), lit("σ"))


def strip_links_and_mentions(text: Column | str) -> Column:
    """Remove links and mentions from ``text``. Most posts have neither, so a substring check skips the costlier regex."""
    may_have_link_or_mention = contains(text, lit("@")) | contains(text, lit("://"))
    return coalesce(
        when(
            may_have_link_or_mention, regexp_replace(text, LINK_OR_MENTION_PATTERN, " ")
        ),
        text,
    )


def tokenize(text: Column | str) -> Column:
    """Return all normalized tokens of ``text``, in order and unfiltered."""
    return regexp_extract_all(
        normalize(strip_links_and_mentions(text)), lit(f"{WORD_CHAR_PATTERN}+"), 0
    )


def extract_keywords(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the normalized keywords of ``text`` in order, including duplicates."""
    return F.filter(
        lexicon.candidates(normalize(strip_links_and_mentions(text))), lexicon.accepts
    )


def keywords_by_position(text: Column | str, lexicon: Lexicon) -> Column:
    """Return one element per token of ``text``: its normalized form if it is a keyword, otherwise null."""
    candidates = lexicon.candidates(normalize(strip_links_and_mentions(text)))
    return transform(candidates, lambda token: when(lexicon.accepts(token), token))


def phrases_by_position(positional_keywords: Column, ngram_size: int) -> Column:
    """Return the keyword n-gram starting at each position, or null if it is incomplete or spans a non-keyword."""
    phrases = positional_keywords
    for offset in range(1, ngram_size):
        shifted_keywords = F.slice(
            positional_keywords, offset + 1, size(positional_keywords)
        )
        phrases = zip_with(
            phrases,
            shifted_keywords,
            lambda prefix, word: concat(prefix, lit(" "), word),
        )
    return phrases


def extract_hashtags(text: Column | str) -> Column:
    """Return the sorted, distinct hashtags in ``text``, ignoring URL fragments."""
    return _extract_distinct_matches(
        regexp_replace(text, LINK_PATTERN, " "), HASHTAG_PATTERN
    )


def extract_mentions(text: Column | str) -> Column:
    """Return the sorted, distinct account identifiers mentioned in ``text``. Handles are not resolved."""
    return _extract_distinct_matches(text, MENTION_PATTERN)


def primary_language(tag: Column | str) -> Column:
    """Return the lowercase primary subtag of a language tag, such as 'pt' for 'pt-BR'."""
    return lower_case(substring_index(tag, "-", 1))


def language_code(tag: Column | str) -> Column:
    """Return the primary subtag of ``tag`` if it is a two-letter code, otherwise null."""
    code = primary_language(tag)
    return when(code.rlike(r"\A[a-z]{2}\z"), code)


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    return sort_array(array_distinct(regexp_extract_all(text, lit(pattern), 1)))
