"""Exact top-k dot products of sparse vectors, without shuffling or storing all pairs.

Vectors are packed into blocks of bounded size, which are materialized once. Tasks read the blocks in pairs and
multiply them, so only the compute cost grows with the number of vector pairs.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    log,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from groundswell.plans.ranking import top_k
from groundswell.plans.reuse import materialize

# Pickle this module by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of weights per block. A fixed overhead per vector also bounds the number of vectors.
_BLOCK_WEIGHTS = 1 << 19
_VECTOR_OVERHEAD = 32
_PRODUCTS_AT_ONCE = 1 << 20

# A dimension uses dense multiplication if at least one in this many pairs shares it, up to the cell limit.
_DENSE_SPEEDUP = 300
_DENSE_CELLS = 1 << 22

_DIGITS = 9


def top_k_dot_products(vectors: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` matches of each ``key`` with a ``floor``, with a ``rank`` by ``product``, then ``partner``.

    ``vectors`` has one row per key, with the arrays ``dimensions`` and ``weights``. Weights must be positive. Products
    are rounded to nine decimals and must be at least the floor. A vector with a null floor is only a match candidate.
    """

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(*batch.columns, strict=True):
                yield _top_partners_in_block(queries.values, candidates.values, top)

    blocks = _build_vector_blocks(materialize(vectors))
    key_type = vectors.schema["key"].dataType.simpleString()
    queries = blocks.filter("seeks").select(col("members").alias("seekers"))
    block_pairs = queries.crossJoin(
        blocks.select(col("members").alias("partners")).hint("shuffle_replicate_nl")
    )
    matches = block_pairs.mapInArrow(
        multiply_blocks, f"key {key_type}, partner {key_type}, product double"
    )
    return top_k(matches, ["key"], [desc("product"), "partner"], top)


def _build_vector_blocks(vectors: DataFrame) -> DataFrame:
    """Pack vectors into blocks of ``members`` sorted by key. Bucketing by length keeps long vectors in dense blocks."""
    group_keys = ["seeks", "magnitude"]
    size = F.size("weights")
    vectors = vectors.withColumns(
        {"seeks": col("floor").isNotNull(), "magnitude": floor(log(8.0, size))}
    )
    groups = vectors.groupBy(*group_keys).agg(
        ceil(F.sum(size + _VECTOR_OVERHEAD) / _BLOCK_WEIGHTS).alias("blocks")
    )
    num_blocks = groups.agg(F.sum("blocks")).first()[0] or 1
    return materialize(
        vectors.join(broadcast(groups), group_keys)
        .withColumn("block", pmod(xxhash64("key"), "blocks"))
        .repartition(num_blocks, *group_keys, "block")
        .groupBy(*group_keys, "block")
        .agg(
            sort_array(
                collect_list(struct("key", "floor", "dimensions", "weights"))
            ).alias("members")
        )
    )


def _top_partners_in_block(
    queries: pa.StructArray, candidates: pa.StructArray, top: int
) -> pa.RecordBatch:
    """Return each query vector's best matches in one block. Takes ``top`` + 1 to allow for a self-match."""
    thresholds = queries.field("floor").to_numpy()
    parts = []
    for offset, products in _iter_dot_product_batches(queries, candidates):
        lower_bounds = np.maximum(
            thresholds[offset : offset + len(products)] - 10.0**-_DIGITS, 0
        )
        cells = np.flatnonzero(products > lower_bounds[:, None])
        (rows, columns), values = np.divmod(cells, len(candidates)), products.ravel()[
            cells
        ].round(_DIGITS)
        order = np.lexsort((columns, -values, rows))
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) <= top]
        best = best[values[best] >= thresholds[offset + rows[best]]]
        parts.append((offset + rows[best], columns[best], values[best]))
    rows, columns, values = map(np.concatenate, zip(*parts, strict=True))
    keys = queries.field("key").take(rows)
    partners = candidates.field("key").take(columns)
    return pa.record_batch(
        [keys, partners, values], ["key", "partner", "product"]
    ).filter(pc.not_equal(keys, partners))


def _iter_dot_product_batches(
    left: pa.StructArray, right: pa.StructArray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the matrix of all dot products in batches of rows, as (row offset, batch) pairs."""
    (rows, left_dims, left_values), (columns, right_dims, right_values) = (
        _to_coo_entries(left),
        _to_coo_entries(right),
    )
    encoded_dims = pa.concat_arrays([left_dims, right_dims]).dictionary_encode()
    left_dim_ids, right_dim_ids = np.split(encoded_dims.indices.to_numpy(), [len(rows)])
    right_counts = np.bincount(right_dim_ids, minlength=len(encoded_dims.dictionary))
    pair_counts = np.bincount(left_dim_ids, minlength=len(right_counts)) * right_counts

    dense_dims = np.flatnonzero(pair_counts * _DENSE_SPEEDUP >= len(left) * len(right))
    dense_dims = dense_dims[
        np.argsort(-pair_counts[dense_dims])[
            : _DENSE_CELLS // max(len(left), len(right))
        ]
    ]
    slots = np.full(len(right_counts), -1)
    slots[dense_dims], right_counts[dense_dims] = np.arange(len(dense_dims)), 0
    dense_left = _to_dense_matrix(
        rows, slots[left_dim_ids], left_values, (len(left), len(dense_dims))
    )
    dense_right = _to_dense_matrix(
        columns, slots[right_dim_ids], right_values, (len(right), len(dense_dims))
    )

    left_sparse = np.flatnonzero(right_counts[left_dim_ids])
    rows = rows[left_sparse]
    left_values = left_values[left_sparse]
    left_dim_ids = left_dim_ids[left_sparse]
    right_sparse = np.flatnonzero(right_counts[right_dim_ids])
    right_sparse = right_sparse[np.argsort(right_dim_ids[right_sparse])]
    columns = columns[right_sparse]
    right_values = right_values[right_sparse]
    match_counts = right_counts[left_dim_ids]
    offsets = (np.cumsum(right_counts) - right_counts)[left_dim_ids]

    batch_ids = (
        np.cumsum(np.bincount(rows, match_counts, len(left)) + len(right))
        // _PRODUCTS_AT_ONCE
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(left)]
    ):
        batch = slice(*np.searchsorted(rows, [start, end]))
        sizes = match_counts[batch]
        matches = np.repeat(
            offsets[batch] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        cells = np.repeat((rows[batch] - start) * len(right), sizes) + columns[matches]
        products = dense_left[start:end] @ dense_right.T
        np.add.at(
            products.reshape(-1),
            cells,
            np.repeat(left_values[batch], sizes) * right_values[matches],
        )
        yield start, products


def _to_coo_entries(vectors: pa.StructArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the vector index, dimension and weight of every entry, in coordinate (COO) format."""
    dimensions = vectors.field("dimensions")
    weights = vectors.field("weights")
    rows = np.repeat(np.arange(len(vectors)), weights.value_lengths().to_numpy())
    return rows, dimensions.flatten(), weights.flatten().to_numpy()


def _to_dense_matrix(
    rows: np.ndarray, slots: np.ndarray, weights: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix, has_slot = np.zeros(shape), slots >= 0
    matrix[rows[has_slot], slots[has_slot]] = weights[has_slot]
    return matrix
