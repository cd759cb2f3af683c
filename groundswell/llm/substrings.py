"""Deduplicate passages across documents by streaming each document through suffix automata.

Matching every document against automata of the entire corpus would be quadratic. Instead, documents are split
into overlapping chunks called tiles, and fingerprints identify the earlier tiles each document may match.
Fingerprints carry no word offsets: only the automata's matching statistics determine which spans are removed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    lit,
    octet_length,
    struct,
    when,
)

from groundswell.llm.arrays import distinct_rows, is_run_start, mix64, rolling_hashes
from groundswell.llm.automaton import SuffixAutomaton
from groundswell.llm.buckets import Entries, reduce_by_fingerprint
from groundswell.llm.tasks import (
    broadcast,
    require_integer_doc_id,
    limit_arrow_batch_size,
    eager_shuffle_cleanup,
    struct_array,
    rebatch_by_text_size,
    total_text_bytes,
    make_text_udf,
    sanitize_text,
)
from groundswell.llm.words import WHITESPACE_TABLE, Words
from groundswell.plans.reuse import materialize

# Number of consecutive sliding windows per tile. Adjacent tiles overlap by the window size minus one word.
_WINDOWS_PER_TILE = 32
_MAX_BROADCAST_TILE_SIZE = 2048
_ESTIMATED_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    text: str = "text",
    broadcast_tiles: int = 3000,
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also appears in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed_spans``
    (``start``, ``end``) as end-exclusive word offsets, and ``text``, the remaining words joined by single spaces.
    Words are split on ASCII whitespace and compared without normalization. Matches are computed against the
    original input, and repeats within a single document are kept.

    Null and blank texts have no words. Rows with the same ID are not deduplicated against each other. Rows with
    a null ID neither have words removed nor cause removals from other rows. IDs must be integers. Texts are
    never truncated. Other columns are ignored, and empty input returns no rows.

    The ``broadcast_tiles`` most referenced tiles of at most 2 KB each form one shard, whose automaton is
    broadcast. Other tiles are joined only to the documents that reference them, as per-document shards.
    """
    if min_words < 1:
        raise ValueError("a run has at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(require_integer_doc_id(docs), sanitize_text(text))
    with eager_shuffle_cleanup(docs.sparkSession):
        references_df = materialize(
            _find_tile_references(
                texts_df.dropna(), min_words, total_text_bytes(docs, text)
            )
        )
        tiles_df = materialize(
            _extract_referenced_tiles(texts_df, references_df, min_words)
        )

    tile_key = ["source", "tile"]
    small_tiles_df = tiles_df.filter(
        octet_length("passage") <= _MAX_BROADCAST_TILE_SIZE
    )
    common_tiles_df = materialize(
        small_tiles_df.orderBy(desc("demand"), *tile_key, "passage")
        .limit(broadcast_tiles)
        .drop("demand")
    )
    broadcast_automaton = broadcast(
        docs.sparkSession,
        _build_automaton(map(tuple, common_tiles_df.collect()), min_words),
    )

    is_common = col("is_common").isNotNull()
    tiles_df = tiles_df.join(
        F.broadcast(common_tiles_df.withColumn("is_common", lit(True))),
        [*tile_key, "passage"],
        "left",
    )
    payloads_df = tiles_df.select(
        *tile_key, when(~is_common, struct(*tile_key, "passage")).alias("parcel")
    )
    shards_df = (
        references_df.join(payloads_df, tile_key)
        .groupBy("doc_id")
        .agg(
            collect_list("parcel").alias("own"),
            bool_or(col("parcel").isNull()).alias("needs_common"),
        )
    )

    def deduplicate_batch(
        texts: pa.Array, doc_ids: pa.Array, shards: pa.ListArray, needs_common: pa.Array
    ) -> pa.StructArray:
        results = []
        for doc_text, doc_id, shard, use_broadcast in zip(
            texts.to_pylist(), doc_ids.to_pylist(), shards, needs_common.to_pylist()
        ):
            automata = [broadcast_automaton.value] if use_broadcast else []
            if shard.is_valid and len(shard):
                automata.append(
                    _build_automaton(
                        zip(*(column.to_pylist() for column in shard.values.flatten())),
                        min_words,
                    )
                )
            results.append(
                _remove_matched_spans(
                    doc_text.encode().split(), doc_id, automata, min_words
                )
            )
        n_words, n_removed, spans, deduplicated_texts = zip(*results)
        spans = pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )
        return struct_array(
            n_words=n_words,
            n_removed=n_removed,
            removed_spans=spans,
            text=deduplicated_texts,
        )

    deduplicate_udf = make_text_udf(
        deduplicate_batch,
        "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, text string",
    )
    return (
        texts_df.join(shards_df, "doc_id", "left")
        .select(
            "doc_id",
            deduplicate_udf("text", "doc_id", "own", "needs_common").alias("result"),
        )
        .select("doc_id", "result.*")
    )


def _find_tile_references(
    texts_df: DataFrame, min_words: int, total_bytes: int
) -> DataFrame:
    """Return distinct (``doc_id``, ``source``, ``tile``) rows that reference an earlier tile for each repeated window."""
    entry_dtypes = {"key": np.uint64, "doc_id": np.int64, "tile": np.int32}

    def extract_fingerprints(batch: pa.RecordBatch) -> Entries:
        words = Words.split(batch["text"], WHITESPACE_TABLE)
        row_indices, window_starts = words.runs(min_words)
        return {
            "key": rolling_hashes(words.hashes(), min_words)[window_starts],
            "doc_id": batch["doc_id"].to_numpy()[row_indices],
            "tile": (
                (window_starts - words.bounds[row_indices]) // _WINDOWS_PER_TILE
            ).astype(np.int32),
        }

    def combine_entries(entries: Entries) -> Entries:
        """Keep the earliest entry per key, and re-emit each reference found as two entries keyed by its source tile."""
        is_earliest, (doc_ids, source_ids, tiles) = _find_earliest_and_references(
            entries
        )
        keys = mix64(mix64(source_ids.view(np.uint64)) + tiles.astype(np.uint64))
        reference_entries = {
            "key": (keys, keys),
            "doc_id": (source_ids, doc_ids),
            "tile": (tiles, tiles),
        }
        return {
            name: np.concatenate([entries[name][is_earliest], *reference_entries[name]])
            for name in entry_dtypes
        }

    return reduce_by_fingerprint(
        texts_df,
        extract=extract_fingerprints,
        combine=combine_entries,
        reduce=lambda entries: pa.table(
            _find_earliest_and_references(entries)[1], ["doc_id", "source", "tile"]
        ),
        layout=entry_dtypes,
        expected_entries=total_bytes // _ESTIMATED_BYTES_PER_WORD,
        schema="doc_id long, source long, tile int",
    ).distinct()


def _find_earliest_and_references(
    entries: Entries,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a mask of the earliest entry per key, and the distinct (doc_id, source, tile) references of later ones."""
    keys = entries["key"]
    doc_ids = entries["doc_id"]
    tiles = entries["tile"]
    order = np.argsort(keys)
    is_group_start = is_run_start(keys[order])
    duplicates = order[~(is_group_start & np.roll(is_group_start, -1))]
    duplicates = duplicates[
        np.lexsort([tiles[duplicates], doc_ids[duplicates], keys[duplicates]])
    ]
    is_group_start = is_run_start(keys[duplicates])
    originals = duplicates[is_group_start][np.cumsum(is_group_start) - 1]
    is_earliest = np.ones(len(keys), bool)
    is_earliest[duplicates] = is_group_start
    is_later = doc_ids[duplicates] > doc_ids[originals]
    return is_earliest, distinct_rows(
        doc_ids[duplicates[is_later]],
        doc_ids[originals[is_later]],
        tiles[originals[is_later]],
    )


def _extract_referenced_tiles(
    texts_df: DataFrame, references_df: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``passage`` and reference count (``demand``) of each referenced (``source``, ``tile``)."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            passages = []
            for doc_text, requested_tiles in zip(
                batch["text"].to_pylist(), batch["wanted"]
            ):
                words = doc_text.encode().split()
                for start in (
                    requested_tiles.values.field("tile").to_numpy() * _WINDOWS_PER_TILE
                ).tolist():
                    passages.append(
                        b" ".join(
                            words[start : start + _WINDOWS_PER_TILE + min_words - 1]
                        )
                    )
            tiles = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            yield tiles.append_column("passage", pa.array(passages, pa.string()))

    reference_counts_df = references_df.groupBy("source", "tile").agg(
        count("*").alias("demand")
    )
    requested_tiles_df = reference_counts_df.groupBy(col("source").alias("doc_id")).agg(
        collect_list(struct("*")).alias("wanted")
    )
    sources_df = texts_df.join(requested_tiles_df, "doc_id").select("text", "wanted")
    return sources_df.mapInArrow(
        extract_passages, "source long, tile int, demand long, passage string"
    ).distinct()


def _build_automaton(
    tiles: Iterable[tuple[int, int, str]], min_words: int
) -> SuffixAutomaton:
    """Build a suffix automaton from (source, tile, passage) rows, merging adjacent tiles on their overlap."""
    overlap = min_words - 1
    passages = []
    for source, _, passage in sorted(tiles):
        words = passage.encode().split()
        last_source, last_words = passages[-1] if passages else (None, [])
        if (
            source == last_source
            and last_words[len(last_words) - overlap :] == words[:overlap]
        ):
            last_words += words[overlap:]
        else:
            passages.append((source, words))
    return SuffixAutomaton(passages)


def _remove_matched_spans(
    words: list[bytes], doc_id: int, automata: list[SuffixAutomaton], min_words: int
) -> tuple[int, int, list[tuple[int, int]], str]:
    if not automata:
        return len(words), 0, [], b" ".join(words).decode()
    statistics = [
        np.fromiter(automaton.matching_statistics(words, doc_id), np.int64, len(words))
        for automaton in automata
    ]
    match_lengths = np.max(statistics, axis=0)
    ends = np.flatnonzero(match_lengths >= min_words) + 1
    # Match starts are non-decreasing, so a new span begins wherever there is a gap after the previous match.
    starts = ends - match_lengths[ends - 1]
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts, ends = (
        starts[is_span_start].tolist(),
        ends[np.roll(is_span_start, -1)].tolist(),
    )
    remaining_words = [
        word
        for start, end in zip([0, *ends], [*starts, len(words)])
        for word in words[start:end]
    ]
    return (
        len(words),
        len(words) - len(remaining_words),
        list(zip(starts, ends)),
        b" ".join(remaining_words).decode(),
    )
