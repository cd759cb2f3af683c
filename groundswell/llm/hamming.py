"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing", 2014.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from groundswell.llm.arrays import expand_ranges, is_run_start
from groundswell.llm.tasks import iter_weighted_slices
from groundswell.plans.ranking import top_k
from groundswell.plans.reuse import materialize_and_measure

_MAX_LOOKUPS_PER_BATCH = 1 << 19
_EMPTY_SLOT = np.iinfo(np.int64).max


def binarize_vector(vector: Column | str) -> Column:
    """Pack a vector into a binary code with one bit per element, zero-padded to whole bytes.

    Positive elements set their bit; null and NaN elements do not. A null or empty vector returns null.
    """

    def pack(vectors: pa.Array) -> pa.Array:
        bits = vectors.flatten().to_numpy(zero_copy_only=False) > 0
        bits_per_row = np.split(
            bits, np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())[:-1]
        )
        return pa.array(
            [np.packbits(row_bits).tobytes() or None for row_bits in bits_per_row],
            pa.binary(),
        )

    return arrow_udf(pack, "binary")(vector)


def find_hamming_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_queries: int = 1 << 16,
) -> DataFrame:
    """Find the ``k`` nearest ``rows`` to each query by Hamming distance. Both inputs need ``id`` and ``code``.

    Returns ``query_id``, ``neighbour_id``, ``distance`` and a 1-based ``rank``. Ties are broken by smallest id,
    and a query that also appears in ``rows`` matches itself. Rows with a null id or a null or empty code are
    dropped. Rows are deduplicated by id, keeping the smallest code. Other columns are ignored, the result is
    empty if either input is empty, and codes are zero-padded to the length of the longest.

    Each task indexes one shard of about ``shard_rows`` rows and searches it for one block of about
    ``block_queries`` queries. Both inputs are hash-partitioned by id, so frequent codes do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_stats), (rows, row_stats) = _materialize_valid_codes(
        queries
    ), _materialize_valid_codes(rows)
    width = max(query_stats["width"] or 0, row_stats["width"] or 0)
    n_shards = row_stats["count"] // shard_rows + 1
    # Large shards make more efficient indexes, so use spare cores by splitting the queries into smaller blocks.
    n_blocks = max(
        query_stats["count"] // block_queries + 1,
        rows.sparkSession.sparkContext.defaultParallelism // n_shards,
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = np.empty((3, 0), np.int64)
        if len(block) and len(shard):
            index = MultiIndex(
                shard["id"].to_numpy(), _codes_to_matrix(shard["code"], width), k
            )
            query_idx, *results = index.search(_codes_to_matrix(block["code"], width))
            results = [block["id"].to_numpy()[query_idx], *results]
        return pa.table(list(results), ["query_id", "neighbour_id", "distance"])

    def partition_grid(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        cells = df.withColumn(partition_col, pmod(xxhash64("id"), lit(n_partitions)))
        cells = cells.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1).cast("long")))
        )
        return cells.repartition(n_shards * n_blocks, "shard", "block").groupBy(
            "shard", "block"
        )

    cells = partition_grid(queries, "block", n_blocks, "shard", n_shards).cogroup(
        partition_grid(rows, "shard", n_shards, "block", n_blocks)
    )
    local_top_k = cells.applyInArrow(
        search, "query_id long, neighbour_id long, distance long"
    )
    return top_k(local_top_k, ["query_id"], ["distance", "neighbour_id"], k)


class MultiIndex:
    """An index of distinct codes with one hash table per segment. ``codes`` is a byte matrix with one code per row."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int) -> None:
        self.k = k
        order = np.lexsort([ids, *codes.T])
        run_starts = np.flatnonzero(is_run_start(*codes[order].T))
        # Order distinct codes by their smallest id, so that the top k codes contain the top k rows.
        id_order = np.argsort(ids[order[run_starts]])
        self.ids = ids[order]
        self.first_rows = run_starts[id_order]
        self.row_counts = np.minimum(np.diff(run_starts, append=len(ids)), k)[id_order]

        # Choose the segment width so that each table has about as many buckets as there are codes.
        self.segment_type = np.dtype(
            np.uint16 if len(run_starts) > 1 << 12 else np.uint8
        )
        self.segments = self._segments(codes[order[self.first_rows]])
        values = np.arange(1 << 8 * self.segment_type.itemsize)
        self.flips = [
            values[np.bitwise_count(values) == bits]
            for bits in range(8 * self.segment_type.itemsize + 1)
        ]
        self.members = np.argsort(self.segments, axis=1, kind="stable")
        self.sizes = np.array(
            [np.bincount(segment, minlength=len(values)) for segment in self.segments]
        )
        self.starts = np.cumsum(self.sizes, axis=1) - self.sizes

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, id, distance) arrays for each query's ``k`` nearest rows.

        With ``m`` tables, step ``s`` probes table ``s % m`` at radius ``s // m``. Any code not yet seen differs
        by more than the searched radius in every segment, so its total distance exceeds ``s``. A query can
        therefore stop as soon as its ``k``-th verified distance is at most ``s``.
        """
        queries = self._segments(codes)
        # Each entry packs the distance into the high 32 bits and the code index into the low 32 bits.
        best = np.full((len(codes), min(self.k, len(self.first_rows))), _EMPTY_SLOT)
        active = np.arange(len(codes))
        for step in itertools.count():
            for query_idx, code_idx in self._candidates(queries, active, step):
                self._verify(best, queries, query_idx, code_idx, step)
            is_final = best[active] >> 32 <= step
            n_final_rows = (
                self.row_counts.take(best[active] & 0xFFFFFFFF, mode="clip") * is_final
            ).sum(axis=1)
            active = active[(n_final_rows < self.k) & ~is_final[:, -1]]
            if not len(active):
                return self._rows(best)

    def _candidates(
        self, queries: np.ndarray, active: np.ndarray, step: int
    ) -> Iterator[tuple]:
        """Yield the candidate (query index, code index) pairs for this step in batches of bounded size."""
        radius, table = divmod(step, len(self.segments))
        flip_masks = self.flips[radius]
        for query_batch in np.array_split(
            active, len(active) * len(flip_masks) // _MAX_LOOKUPS_PER_BATCH + 1
        ):
            probes = (queries[table, query_batch, None] ^ flip_masks).ravel()
            bucket_sizes = self.sizes[table, probes]
            for chunk in iter_weighted_slices(bucket_sizes, _MAX_LOOKUPS_PER_BATCH):
                probe_idx, positions = expand_ranges(
                    self.starts[table, probes[chunk]], bucket_sizes[chunk]
                )
                yield query_batch[
                    (probe_idx + chunk.start) // len(flip_masks)
                ], self.members[table, positions]

    def _verify(
        self,
        best: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        code_idx: np.ndarray,
        step: int,
    ) -> None:
        """Update ``best`` in place with the candidates that improve it, skipping pairs seen at an earlier step."""
        segment_dists = np.bitwise_count(
            queries.take(query_idx, axis=1) ^ self.segments.take(code_idx, axis=1)
        )
        entries = segment_dists.sum(axis=0, dtype=np.int64) << 32 | code_idx
        improved = np.flatnonzero(entries < best[query_idx, -1])
        hit_steps = (
            segment_dists[:, improved].astype(np.int64) * len(segment_dists)
            + np.arange(len(segment_dists))[:, None]
        )
        improved = improved[hit_steps.min(axis=0) == step]
        changed = np.unique(query_idx[improved])
        group_ids = np.concatenate(
            [np.repeat(changed, best.shape[1]), query_idx[improved]]
        )
        entries = np.concatenate([best[changed].ravel(), entries[improved]])
        best[changed] = entries[
            _top_k_per_group(group_ids, [entries], best.shape[1])
        ].reshape(-1, best.shape[1])

    def _rows(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx = np.nonzero(best != _EMPTY_SLOT)[0]
        entries = best[best != _EMPTY_SLOT]
        entry_idx, rows = expand_ranges(
            self.first_rows[entries & 0xFFFFFFFF], self.row_counts[entries & 0xFFFFFFFF]
        )
        query_idx = query_idx[entry_idx]
        ids = self.ids[rows]
        distances = entries[entry_idx] >> 32
        top_idx = _top_k_per_group(query_idx, [distances, ids], self.k)
        return query_idx[top_idx], ids[top_idx], distances[top_idx]

    def _segments(self, codes: np.ndarray) -> np.ndarray:
        padded = np.pad(
            codes, [(0, 0), (0, codes.shape[1] % self.segment_type.itemsize)]
        )
        return np.ascontiguousarray(
            np.ascontiguousarray(padded).view(self.segment_type).T
        )


def _top_k_per_group(
    group_ids: np.ndarray, sort_keys: list[np.ndarray], k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` elements of each group, ordered by group and then by ``sort_keys``."""
    order = np.lexsort([*sort_keys[::-1], group_ids])
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) < k
    ]


def _materialize_valid_codes(df: DataFrame) -> tuple[DataFrame, dict]:
    df = df.groupBy(col("id").cast("long").alias("id")).agg(
        F.min(nullif("code", lit(b""))).alias("code")
    )
    return materialize_and_measure(
        df.dropna(), count=count("*"), width=F.max(octet_length("code"))
    )


def _codes_to_matrix(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(code.ljust(width, b"\0") for code in codes.to_pylist()), np.uint8
    ).reshape(-1, width)
