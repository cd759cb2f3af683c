"""Helpers for running vectorized text processing inside Spark tasks, in batches of bounded byte size."""

import ctypes
import pickle
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.types import IntegralType

from groundswell.session import session_settings, get_unset_defaults

T = TypeVar("T")

# Intermediate arrays use tens of bytes per byte of text. A text over this limit gets its own slice and is not split.
_MAX_SLICE_BYTES = 1 << 19
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. With whole documents, it uses hundreds of megabytes of off-heap memory per task.
    """
    for key, value in get_unset_defaults(spark, _SMALL_ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files as each query finishes, not at garbage collection."""
    return session_settings(
        spark,
        get_unset_defaults(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ),
    )


def release_memory() -> None:
    """Release memory freed by earlier tasks back to the operating system.

    Workers are reused and their allocators retain freed pages, so peak usage would otherwise accumulate across jobs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8 aliased to ``text``, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def require_integer_doc_id(docs: DataFrame) -> Column:
    """Return ``doc_id`` cast to long. Raises ``TypeError`` before any job starts if it is not an integer column."""
    data_type = docs.schema["doc_id"].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(f"doc_id must be an integer, not {data_type.simpleString()}")
    return col("doc_id").cast("long")


def total_text_bytes(df: DataFrame, column: str = "text") -> int:
    """Return the total size of a text column in bytes, plus one byte per row."""
    return df.agg(F.sum(coalesce(octet_length(column), lit(0)) + 1)).first()[0] or 0


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An element over the limit gets its own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights,
                    cumulative_weights[start] - weights[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each has a bounded number of bytes in ``column``."""
    for batch in batches:
        for row_slice in _text_slices(batch[column]):
            yield batch[row_slice]


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield consecutive batches with total weight at most ``limit``. An item over the limit gets its own batch."""
    batch, batch_weight = [], 0
    for item in items:
        if batch and batch_weight + weight_fn(item) > limit:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += weight_fn(item)
    if batch:
        yield batch


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of its columns. The first column must be text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in _text_slices(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a downstream filter and run it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def expand_struct(
    df: DataFrame,
    struct_col: Column,
    transform: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a column, replacing any existing column of the same name.

    If given, ``transform`` is applied to the struct first, and can reference it repeatedly without recomputing it.
    """
    temp_name = f"record_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    if transform:
        df = df.withColumn(temp_name, transform(col(temp_name)))
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(parent_indices: np.ndarray, values: Any, num_lists: int) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package using cloudpickle, so its class definition is serialized with it."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_weighted_slices(pc.binary_length(texts).to_numpy(), _MAX_SLICE_BYTES)
