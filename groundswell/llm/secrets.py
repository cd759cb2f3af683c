"""Detect credentials by pattern matching and by how poorly they compress compared with ordinary code."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    lit,
    make_valid_utf8,
    overlay,
    repeat,
    when,
)

from groundswell.llm.tasks import (
    broadcast,
    batch_by_weight,
    limit_arrow_batch_size,
    rebatch_by_text_size,
    make_text_udf,
    sanitize_text,
)
from groundswell.llm.words import Words, make_translation_table
from groundswell.plans.reuse import materialize

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"

# Maps each kind to (pattern whose last group captures the secret, minimum length of that group).
_SECRET_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Keywords that indicate a credential, and the "://user:" prefix that precedes a password in a URL.
_SENSITIVE_CONTEXT_PATTERN = (
    r"(?i)passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|private|salt"
    r"|://[^ /:@]+:"
)
# Prefixes of JSON Web Tokens and of access tokens for well-known services.
_TOKEN_PREFIX_PATTERN = (
    r"\b(?:AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|[rs]k_live_|sk-|xox[abprs]-)"
)
# A candidate must not start at the letter of an escaped line break or tab.
_CANDIDATE_PATTERN = (
    r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9+/_-]{16,})*={0,2}"
)
# A line break after one of these characters means the value continues on the next line.
_LINE_CONTINUATION_PATTERN = r"(?<=[:=(|>\\])-?[ \t\r]*\n"
# The body of a PEM-encoded private key. Line breaks may be escaped, and only the last line can be short.
_BASE64 = "[A-Za-z0-9+/=]"
_BREAK = r"(?:\s|\\[rn])++"
_PRIVATE_KEY_BODY_PATTERN = (
    rf"PRIVATE KEY(?: BLOCK)?-----{_BREAK}"
    rf"({_BASE64}{{16,}}+(?:{_BREAK}(?:{_BASE64}{{16,}}+|{_BASE64}++(?={_BREAK}-----)))*+)"
)
_KEYWORD_LOOKBACK_CHARS = 48
_CONTEXT_CHARS = 256

# Words that commonly appear in identifiers in code and configuration.
COMMON_IDENTIFIERS = (
    "access account address admin application authentication authorization backend bucket buffer builder cache "
    "callback certificate change client cluster config configuration connection content context controller create "
    "credentials current customer database default delete description development directory document element "
    "enabled encryption endpoint environment error example exception expiration factory field file filter format "
    "from function generate handler header here identifier index instance interface internal length library "
    "listener local manager message method module name network number object options parameter password path "
    "placeholder prefix primary private process production profile project properties provider public query "
    "refresh region replace repository request resource response result secret security server service session "
    "settings signature source staging status storage store string system template timeout token type update user "
    "username validation value variable version your"
).split()

_LETTER_ALPHABET = make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalpha())
)
_IDENTIFIER_PATTERN = "^[A-Za-z]{4,15}$"
_MAX_BUFFERED_COUNTS = 1 << 20
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)


def learn_identifier_dictionary(
    docs: DataFrame, size: int = 4096, text_col: str = "text"
) -> bytes:
    """Build a compression dictionary from the ``size`` most frequent words in ``docs`` plus common identifiers.

    Only runs of 4 to 15 ASCII letters are counted, so a candidate secret cannot enter the dictionary no matter
    how often it has leaked.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            Words.split(batch["text"], _LETTER_ALPHABET).strings().value_counts()
            for batch in rebatch_by_text_size(batches)
        )
        for buffered_counts in batch_by_weight(batch_counts, len, _MAX_BUFFERED_COUNTS):
            table = pa.Table.from_struct_array(pa.concat_arrays(buffered_counts))
            totals = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            totals = pa.table(
                {
                    "word": totals["values"].cast(pa.string()),
                    "uses": totals["counts_sum"],
                }
            )
            yield from totals.filter(
                pc.match_substring_regex(totals["word"], _IDENTIFIER_PATTERN)
            ).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitize_text(text_col)).mapInArrow(
        count_words, "word string, uses long"
    )
    totals = (
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
    )
    has_regular_casing = col("word").rlike("^([A-Z]?[a-z]{3,})+$|^[A-Z]+$")
    # Materialize first: collecting directly would pull every partition's top-k rows to the driver.
    top_words = materialize(
        totals.filter(has_regular_casing).orderBy(desc("uses"), "word").limit(size)
    )
    return build_compression_dictionary(
        [
            row.word
            for row in sorted(
                top_words.collect(), key=lambda row: (-row.uses, row.word)
            )
        ]
    )


def build_compression_dictionary(learned_words: Sequence[str] = ()) -> bytes:
    """Build a compression dictionary from common identifiers and ``learned_words``, given most frequent first."""
    case_variants = [
        "_".join(COMMON_IDENTIFIERS).upper(),
        "".join(map(str.title, COMMON_IDENTIFIERS)),
    ]
    # Back-references to the end of the dictionary are the cheapest to encode.
    return "_".join(
        [*reversed(learned_words), *case_variants, *COMMON_IDENTIFIERS, ""]
    ).encode()


def find_secrets(
    docs: DataFrame,
    dictionary: bytes,
    min_novelty: float = 0.75,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``, ``novelty``), in code points with end exclusive.

    Three kinds are matched by pattern: ``assign`` is a value of 6 or more characters assigned to a password,
    secret, token or API key; ``access`` is an access key id; ``hex`` is a run of 24 or more hex digits. ``novel``
    is any other string of 16 or more token characters in a sensitive context whose ``novelty`` is at least
    ``min_novelty``. Novelty is the number of compressed bytes per character that the string adds to its
    surrounding text, using ``dictionary`` as the compression dictionary. A context is sensitive if the string
    closely follows a keyword in the same statement, has a well-known token prefix, or is inside a PEM private key.

    With ``whole_matches``, an ``assign`` span starts at the name being assigned to. This is useful for reporting,
    whereas masking needs only the value. Novelty is computed on the value in both cases.

    Findings are sorted by start offset, then by kind in the order above. Null and empty texts have no findings,
    and long texts are not truncated. Rows are processed independently without a shuffle, so duplicates get the
    same findings and empty input gives empty output. An existing ``secrets`` column is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_dictionary = broadcast(docs.sparkSession, dictionary)
    patterns = [
        *(pattern for pattern, _ in _SECRET_PATTERNS.values()),
        _SENSITIVE_CONTEXT_PATTERN,
        _TOKEN_PREFIX_PATTERN,
    ]
    prefilter_pattern = "|".join(f"(?:{pattern})" for pattern in patterns)

    def scan_batch(texts: pa.Array) -> pa.Array:
        scorer = NoveltyScorer(broadcast_dictionary.value)
        # Prefilter with one linear-time regex pass so that most texts skip the slower matching.
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, prefilter_pattern), texts, ""
        ).to_pylist()
        findings = [
            _scan_text(text, scorer, min_novelty, whole_matches) if text else []
            for text in candidate_texts
        ]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    scan_udf = make_text_udf(
        scan_batch,
        "array<struct<kind: string, start: long, end: long, novelty: double>>",
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text(text_col)))


def mask_secrets(text_col: str = "text", secrets_col: str = "secrets") -> Column:
    """Replace each code point of ``text_col`` covered by ``secrets_col`` with an asterisk. Spans may overlap."""

    def mask_span(acc: Column, finding: Column) -> Column:
        length = (finding["end"] - finding["start"]).cast("int")
        return overlay(
            acc, repeat(lit("*"), length), (finding["start"] + 1).cast("int"), length
        )

    return when(
        F.size(secrets_col) > 0,
        aggregate(secrets_col, make_valid_utf8(text_col), mask_span),
    ).otherwise(col(text_col))


class NoveltyScorer:
    """Measures how much a string increases the compressed size of its surrounding text."""

    def __init__(self, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # Higher levels rely on cost estimates that are unreliable for such short inputs, and miss short words.
        params = zstandard.ZstdCompressionParameters.from_level(
            9,
            source_size=4 * _CONTEXT_CHARS,
            dict_size=len(dictionary),
            min_match=4,
            write_content_size=False,
        )
        zstd_dict.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes added per non-whitespace character.

        Nearby copies are removed from the context; otherwise a repeated secret would compress well and be missed.
        """
        candidate = text[start:end]
        before = text[max(start - _CONTEXT_CHARS, 0) : start].replace(candidate, "")
        after = text[end : end + _CONTEXT_CHARS].replace(candidate, "")
        return (
            self._size(after + before + candidate) - self._size(after + before)
        ) / len("".join(candidate.split()))

    def _size(self, text: str) -> int:
        # Pad the input because the compressor does not search for matches in the last few bytes.
        return len(self._compressor.compress(text.encode() + b"\n" * 16))


def _scan_text(
    text: str, scorer: NoveltyScorer, min_novelty: float, whole_matches: bool
) -> list[tuple]:
    findings = []
    covered = bytearray(len(text))
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                findings.append(
                    (
                        kind,
                        match.start() if whole_matches else start,
                        end,
                        scorer.novelty(text, start, end),
                    )
                )
                covered[start:end] = b"\1" * (end - start)
    for start, end in _find_sensitive_spans(text):
        if (
            not all(covered[start:end])
            and (novelty := scorer.novelty(text, start, end)) >= min_novelty
        ):
            findings.append((NOVEL_KIND, start, end, novelty))
            covered[start:end] = b"\1" * (end - start)
    return sorted(findings, key=lambda finding: finding[1])


def _find_sensitive_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate spans in a sensitive context. Private keys come first so their lines are not reported twice."""
    for match in re.finditer(_PRIVATE_KEY_BODY_PATTERN, text, re.ASCII):
        yield match.span(1)
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        context = text[max(match.start() - _KEYWORD_LOOKBACK_CHARS, 0) : match.start()]
        statement = re.sub(_LINE_CONTINUATION_PATTERN, " ", context).rpartition("\n")[2]
        if re.search(_SENSITIVE_CONTEXT_PATTERN, statement, re.ASCII) or re.match(
            _TOKEN_PREFIX_PATTERN, match[0]
        ):
            yield match.span()
