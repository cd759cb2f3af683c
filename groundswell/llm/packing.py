"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from groundswell.llm.arrays import find_roots
from groundswell.llm.tasks import (
    broadcast,
    batch_by_weight,
    require_integer_doc_id,
    limit_arrow_batch_size,
    release_memory,
    rebatch_by_text_size,
    total_text_bytes,
    sanitize_text,
)
from groundswell.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder

_POOL_SEQUENCES = 256
_ESTIMATED_BYTES_PER_TOKEN = 4
_MAX_TASKS = 1 << 20
_SEQUENCE_IDS_PER_POOL = 1 << 32
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece. ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate it in its document,
    ``sequence_id`` (unique but not consecutive) and ``offset`` locate it in its sequence, and ``ids`` holds its
    tokens as little-endian 32-bit integers. Documents are split by ``compute_piece_bounds`` and never truncated.

    Null and empty texts become the single token ``end_id``. Every row is packed, including duplicates and rows
    with a null ``doc_id``. ``doc_id`` must be an integer column. Other columns are ignored, and empty input
    returns no rows.

    A single shuffle hash-partitions the documents into pools of a few hundred sequences, which are packed
    independently, so the result does not depend on the order or partitioning of the input.
    ``tokenizer_path`` only needs to be readable where the job is submitted.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts_df = docs.select(require_integer_doc_id(docs), sanitize_text(text))
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_encoder = broadcast(docs.sparkSession, TokenEncoder(tokenizer_path))
    tokens_per_pool = _POOL_SEQUENCES * capacity
    num_pools = (
        total_text_bytes(docs, text) // (tokens_per_pool * _ESTIMATED_BYTES_PER_TOKEN)
        + 1
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        next_sequence_id = key[-1].as_py() * _SEQUENCE_IDS_PER_POOL
        # Pack oversized pools in chunks. Only duplicate rows or very long texts can cause this skew.
        for chunk in batch_by_weight(
            rebatch_by_text_size(batches),
            lambda batch: batch.nbytes,
            16 * tokens_per_pool,
        ):
            sequences = pack_pieces(
                list(
                    _tokenize_and_split(
                        chunk, broadcast_encoder.value, end_id, capacity
                    )
                ),
                capacity,
            )
            yield _build_piece_batch(sequences, next_sequence_id)
            next_sequence_id += len(sequences)

    pool_id = pmod(xxhash64("doc_id", "text"), lit(num_pools))
    num_tasks = min(num_pools, _MAX_TASKS)
    pooled_df = texts_df.withColumn("pool", pool_id).withColumn(
        "task", (col("pool") % num_tasks).cast("int")
    )
    sorted_df = pooled_df.repartitionById(num_tasks, "task").sortWithinPartitions(
        "task", "pool", "doc_id", "text"
    )
    return sorted_df.groupBy("task", "pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per ``sequence_id``, with ``n_tokens``, ``offsets`` and ``ids``.

    ``ids`` is padded to ``capacity`` unless the sequence length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, capacity - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)),
        padding,
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def compute_piece_bounds(length: int, capacity: int) -> list[int]:
    """Return the piece boundaries for a document of ``length`` tokens, including its start and end.

    The document is split every ``capacity`` tokens. Long remainders would leave sequences half empty, so a
    remainder longer than half the capacity has that half split off, and the same is then done for a quarter.
    Documents no longer than a quarter of the capacity are never split.
    """
    split_points = [length - length % capacity]
    for piece_size in (capacity // 2, capacity // 4):
        if length - split_points[-1] > piece_size:
            split_points.append(split_points[-1] + piece_size)
    return sorted({*range(0, length, capacity), *split_points, length})


def pack_pieces(
    pieces: Sequence[DocumentPiece], capacity: int
) -> list[list[DocumentPiece]]:
    """Balance ``pieces`` across bins of ``capacity``, starting from the minimum count and adding bins until none overflows."""
    full_bins = [[piece] for piece in pieces if len(piece.ids) == capacity]
    pieces = [piece for piece in pieces if len(piece.ids) < capacity]
    if not pieces:
        return full_bins
    sizes = np.array([len(piece.ids) for piece in pieces])
    num_bins, overflow = 0, int(sizes.sum())
    while overflow:
        num_bins += -(-overflow // capacity)
        assignments = karmarkar_karp_partition(sizes, num_bins)
        overflow = int(np.maximum(np.bincount(assignments, sizes) - capacity, 0).sum())
    bins = [[] for _ in range(num_bins)]
    for piece, bin_index in zip(pieces, assignments):
        bins[bin_index].append(piece)
    return full_bins + [bin_pieces for bin_pieces in bins if bin_pieces]


def karmarkar_karp_partition(sizes: np.ndarray, count: int) -> np.ndarray:
    """Partition positive ``sizes`` into ``count`` bins with near-equal sums, and return each item's bin index.

    Every item starts as a partial partition. The two with the largest spread are merged, pairing the fullest
    bin of one with the emptiest of the other, until only one remains. A partial partition stores only its
    non-empty bins, fullest first, each as its sum and its union-find root item.
    """
    parents = np.arange(len(sizes))
    heap = [
        (-size, item, np.array([size]), np.array([item]))
        for item, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, sums, roots = heapq.heappop(heap)
        _, _, other_sums, other_roots = heap[0]
        other_sums = other_sums[::-1]
        other_roots = other_roots[::-1]
        num_merged = max(len(sums) + len(other_sums) - count, 0)
        if num_merged:
            sums[-num_merged:] += other_sums[:num_merged]
            parents[other_roots[:num_merged]] = roots[-num_merged:]
        sums = np.concatenate([sums, other_sums[num_merged:]])
        order = (-sums).argsort(kind="stable")
        sums = sums[order]
        roots = np.concatenate([roots, other_roots[num_merged:]])[order]
        min_sum = sums[-1] if len(sums) == count else 0
        heapq.heapreplace(heap, (int(min_sum - sums[0]), tiebreaker, sums, roots))
    return np.unique(find_roots(parents), return_inverse=True)[1]


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, end_id: int, capacity: int
) -> Iterator[DocumentPiece]:
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    for batch in batches:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.concatenate([text_ids, end_token])
            for start, end in pairwise(compute_piece_bounds(len(ids), capacity)):
                yield DocumentPiece(doc_id, len(ids), start, ids[start:end])


def _build_piece_batch(
    sequences: Iterable[list[DocumentPiece]], first_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    *int_columns, ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _PIECE_SCHEMA.split(",")]
    )
