"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search.

Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat_ws,
    octet_length,
    size,
    sort_array,
    struct,
)

from groundswell.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_rows,
    expand_ranges,
    is_run_start,
)
from groundswell.llm.tasks import (
    broadcast,
    batch_by_weight,
    list_array,
    limit_arrow_batch_size,
    struct_array,
    make_text_udf,
    sanitize_text,
    expand_struct,
)
from groundswell.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, Words
from groundswell.plans.reuse import materialize

_BLOCK_WORDS = 3
# To vectorize the scan, each batch is split into lanes of this many words whose cursors advance together.
_LANE_WORDS = 128
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate ``docs`` with the spans that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. Items shorter than ``window`` must match in full. Adds or replaces:

    - ``n_words``: the document's word count;
    - ``hit_spans``: the merged (``start``, ``end``) word ranges covered by matches, end exclusive;
    - ``item_ids``: the ids of the matched items, as sorted distinct strings.

    Null and empty texts, in either input, have no words and never match. Rows are processed independently,
    so duplicate rows get the same result. Items that share an id are treated as one item. Items with a null
    id produce hits but are omitted from ``item_ids``. Texts are never truncated. An empty benchmark produces
    no hits, and an empty ``docs`` returns no rows.

    Documents are not shuffled. The benchmark is broadcast in shards of at most ``shard_bytes`` (or a single
    item), and each additional shard requires another pass over the documents.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    items = benchmark.select(col("item_id").cast("string"), sanitize_text("text"))
    items = items.withColumn(
        "bytes", octet_length(concat_ws(" ", "item_id", "text")) + 1
    )
    result = docs.withColumns(
        {
            "hit_spans": array().cast(_SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    shards = batch_by_weight(
        items.toLocalIterator(), lambda item: item["bytes"], shard_bytes
    )
    result = _search_shard(result, text, _BenchmarkShard(next(shards, []), window))
    for shard in shards:
        result = _search_shard(
            materialize(result), text, _BenchmarkShard(shard, window)
        )
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_benchmark_overlap`` hits, unchanged."""
    overlap = find_benchmark_overlap(
        docs.select(struct("*").alias("row"), sanitize_text(text)), benchmark, window
    )
    return overlap.filter(size("hit_spans") == 0).select("row.*")


class WuManber:
    """Wu-Manber matcher for the patterns ``symbols[start : start + length]``, one for each of ``starts``.

    Patterns are deduplicated; ``pattern_of`` maps each input pattern to the id that ``search`` reports.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.symbols, self.length = symbols, length
        self.block = min(_BLOCK_WORDS, (length + 1) // 2)
        self.slot_bits = min(max((len(starts) * length).bit_length() + 2, 10), 25)

        # Shift table: how far a cursor can safely advance from the last symbol of a block with a given hash.
        max_shift = length - self.block + 1
        self.shifts = np.full(
            1 << self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(symbols, starts + length - 1 - shift)] = shift

        keys = self._bucket_keys(symbols, starts)
        order = np.argsort(keys, kind="stable")
        is_new = is_run_start(
            *(symbols[starts[order] + offset] for offset in range(length))
        )
        self.keys = keys[order[is_new]]
        self.starts = starts[order[is_new]]
        self.pattern_of = np.empty(len(starts), np.int32)
        self.pattern_of[order] = np.cumsum(is_new) - 1

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match in ``symbols``."""
        positions = self._unskippable(symbols) - (self.length - 1)
        keys = self._bucket_keys(symbols, positions)
        bucket_starts = np.searchsorted(self.keys, keys)
        candidates, patterns = expand_ranges(
            bucket_starts, np.searchsorted(self.keys, keys, "right") - bucket_starts
        )
        positions = positions[candidates]
        is_match = np.ones(len(positions), bool)
        for offset in range(self.length):
            is_match &= (
                symbols[positions + offset]
                == self.symbols[self.starts[patterns] + offset]
            )
        return positions[is_match], patterns[is_match]

    def _unskippable(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate end positions for a match, where the shift table gives zero."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, symbols: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, end_positions - self.block + 1, self.block) >> (
            64 - self.slot_bits
        )

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix slot and a prefix hash into one key, so large buckets can be binary searched."""
        prefix = _hash_windows(symbols, starts, self.length - self.block)
        return (
            self._slots(symbols, starts + self.length - 1) << (64 - self.slot_bits)
            | prefix >> self.slot_bits
        )


class _BenchmarkShard:
    """An indexed benchmark shard. Each pattern length has its own matcher, so short items don't limit all shifts."""

    def __init__(self, items: Sequence[Row], window: int) -> None:
        words = Words.split(
            pa.array([item.text for item in items], pa.string()),
            ALPHANUMERIC_LOWERCASE_TABLE,
        )
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.tables = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            window_counts = np.where(lengths == length, words.counts - length + 1, 0)
            item_indices, starts = expand_ranges(words.bounds[:-1], window_counts)
            matcher = WuManber(encoded.indices.to_numpy(), starts, length)
            self.tables.append(
                (
                    matcher,
                    *distinct_rows(matcher.pattern_of, item_indices.astype(np.int32)),
                )
            )

    def overlap(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Match ``texts`` against this shard and merge the hits with the spans from previous shards."""
        words = Words.split(texts, ALPHANUMERIC_LOWERCASE_TABLE)
        symbols = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        previous_docs = np.repeat(np.arange(len(texts)), previous_spans.value_lengths())
        spans = [
            np.array([previous_docs, *previous_spans.flatten().flatten()], np.int64)
        ]
        doc_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, item_patterns, item_indices in self.tables:
            positions, patterns = matcher.search(symbols)
            docs = np.searchsorted(words.bounds, positions, "right") - 1
            within_doc = positions + matcher.length <= words.bounds[docs + 1]
            starts = positions - words.bounds[docs]
            spans.append(
                np.array([docs, starts, starts + matcher.length])[:, within_doc]
            )
            docs, patterns = distinct_rows(
                docs[within_doc], patterns[within_doc].astype(np.int32)
            )
            first = np.searchsorted(item_patterns, patterns)
            hit_rows, item_rows = expand_ranges(
                first, np.searchsorted(item_patterns, patterns, "right") - first
            )
            doc_item_pairs.append(np.array([docs[hit_rows], item_indices[item_rows]]))
        docs, items = distinct_rows(*np.hstack(doc_item_pairs))
        return struct_array(
            n_words=words.counts,
            hit_spans=_merge_spans(*np.hstack(spans), words),
            item_ids=list_array(docs, self.item_ids.take(items), len(texts)),
        )


def _search_shard(docs: DataFrame, text: str, shard: _BenchmarkShard) -> DataFrame:
    broadcast_shard = broadcast(docs.sparkSession, shard)
    overlap_udf = make_text_udf(
        lambda texts, spans: broadcast_shard.value.overlap(texts, spans),
        f"n_words long, hit_spans {_SPANS_SCHEMA}, item_ids array<string>",
    )

    def merge_item_ids(record: Column) -> Column:
        ids = array_union(record["item_ids"], "item_ids")
        return record.withField("item_ids", sort_array(array_compact(ids)))

    return expand_struct(
        docs, overlap_udf(sanitize_text(text), "hit_spans"), merge_item_ids
    )


def _merge_spans(
    docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: Words
) -> pa.ListArray:
    """Merge overlapping or adjacent spans within each document."""
    docs, starts, ends = distinct_rows(docs, starts, ends)
    # Use global offsets with a gap after each document, so spans from different documents never merge.
    doc_offsets = words.bounds[docs] + docs
    max_ends = np.maximum.accumulate(doc_offsets + ends)
    is_span_start = doc_offsets + starts > np.append(-1, max_ends)[:-1]
    spans = struct_array(
        start=starts[is_span_start],
        end=(max_ends - doc_offsets)[np.roll(is_span_start, -1)],
    )
    return list_array(docs[is_span_start], spans, len(words.counts))


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a multiplicative hash of the ``length`` symbols at each of ``starts``. The high bits mix best."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (
            hashes + symbols[starts + offset].astype(np.uint64) + 1
        ) * GOLDEN_GAMMA
    return hashes
