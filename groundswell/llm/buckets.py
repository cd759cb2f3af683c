"""Group fingerprints by value at a scale of roughly one fingerprint per word in the corpus.

Shuffling one row per fingerprint would cost several times the payload size. Instead, each row packs all entries
for one hash bucket from one chunk of a task's input, and the number of buckets scales to keep each bucket small.

With very many buckets, packed rows would shrink back to single entries. To prevent this, each task's fan-out is
capped and the shuffle runs in stages: entries are routed to bucket ranges first, then to narrower ranges.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from groundswell.llm.arrays import is_run_start
from groundswell.llm.tasks import batch_by_weight, release_memory, rebatch_by_text_size

# Columns of equal length. ``key`` holds well-mixed unsigned 64-bit fingerprints.
Entries = dict[str, np.ndarray]

_MAX_BUFFERED_ENTRIES = 1 << 19
_MAX_TASKS = 1 << 18
_FAN_OUT = 1 << 10
# A key truncated to this many bytes collides within its bucket with probability about 2e-9, for any bucket count.
_KEY_BYTES = 6


def reduce_by_fingerprint(
    texts: DataFrame,
    *,
    extract: Callable[[pa.RecordBatch], Entries],
    combine: Callable[[Entries], Entries],
    reduce: Callable[[Entries], pa.Table],
    layout: Mapping[str, type],
    expected_entries: int,
    schema: str,
) -> DataFrame:
    """Hash-partition entries into buckets by key and apply ``reduce`` to each bucket.

    ``extract`` returns the entries for a batch of ``texts``, with the dtypes given in ``layout``. ``combine`` is
    a map-side combiner and must pre-aggregate repeated keys so that a hot key cannot overload its bucket.
    ``reduce`` receives only the high bytes of each key.
    """
    num_buckets = max(
        -(-expected_entries // _MAX_BUFFERED_ENTRIES),
        8 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    widths = plan_range_widths(num_buckets)

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for entries in _iter_entry_chunks(
            map(extract, rebatch_by_text_size(batches)), layout
        ):
            yield pack_entries(combine(entries), layout, num_buckets, widths[0])

    def repack(
        width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entries in _iter_entry_chunks(
            (_unpack_entries(batch, layout, whole_keys=True) for batch in batches),
            layout,
        ):
            yield pack_entries(entries, layout, num_buckets, width)

    def reduce_bucket(packed_rows: pa.Table) -> pa.Table:
        return reduce(_unpack_entries(packed_rows, layout, whole_keys=False))

    # Partition explicitly: hashing so few keys would cause skew, and the session's partition count ignores data size.
    num_tasks = min(num_buckets, _MAX_TASKS)

    def repartition_by(df: DataFrame, partition_key: Column) -> DataFrame:
        return df.withColumn(
            "task", (partition_key % num_tasks).cast("int")
        ).repartitionById(num_tasks, "task")

    packed = texts.mapInArrow(
        extract_and_pack,
        ", ".join(["bucket long", *(f"{name} binary" for name in layout)]),
    )
    for width, next_width in pairwise(widths):
        # Salt each range across as many tasks as it has buckets, so each task gets about one bucket's worth of data.
        salted = repartition_by(
            packed, col("bucket") + pmod(xxhash64("key"), lit(width))
        )
        packed = salted.sortWithinPartitions("bucket").mapInArrow(
            partial(repack, next_width), packed.schema
        )
    return (
        repartition_by(packed, col("bucket"))
        .groupBy("task", "bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def plan_range_widths(num_buckets: int) -> list[int]:
    """Return the number of buckets per packed row at each shuffle stage, decreasing geometrically to one."""
    num_shuffles = 1
    while _FAN_OUT**num_shuffles < num_buckets:
        num_shuffles += 1
    fan_out = min(math.ceil(num_buckets ** (1 / num_shuffles)), _FAN_OUT)
    return [
        fan_out**remaining_shuffles
        for remaining_shuffles in reversed(range(num_shuffles))
    ]


def pack_entries(
    entries: Entries, layout: Mapping[str, type], num_buckets: int, width: int
) -> pa.RecordBatch:
    """Pack ``entries`` into one row per range of ``width`` buckets, identified by the range's first ``bucket``.

    Keys are truncated to their high bytes only when ``width`` is 1.
    """
    range_ids = (entries["key"] % num_buckets // width).astype(
        np.min_scalar_type(num_buckets // width)
    )
    order = np.argsort(range_ids, kind="stable")
    run_starts = np.flatnonzero(is_run_start(range_ids[order]))
    columns = {"bucket": range_ids[order[run_starts]].astype(np.int64) * width}
    for name, dtype in layout.items():
        values = (
            entries[name]
            .astype(dtype, copy=False)[order]
            .view(np.uint8)
            .reshape(-1, np.dtype(dtype).itemsize)
        )
        if name == "key" and width == 1:
            values = values[:, -_KEY_BYTES:].copy()
        offsets = pa.array(
            np.append(run_starts, len(order)) * values.shape[1], pa.int32()
        )
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(run_starts), [*offsets.buffers(), pa.py_buffer(values)]
        )
    return pa.record_batch(columns)


def _unpack_entries(
    packed_rows: pa.Table | pa.RecordBatch, layout: Mapping[str, type], whole_keys: bool
) -> Entries:
    buffers = {
        name: np.frombuffer(b"".join(packed_rows[name].to_pylist()), np.uint8)
        for name in layout
    }
    if not whole_keys:
        buffers["key"] = np.pad(
            buffers["key"].reshape(-1, _KEY_BYTES), [(0, 0), (8 - _KEY_BYTES, 0)]
        ).ravel()
    return {name: buffers[name].view(dtype) for name, dtype in layout.items()}


def _iter_entry_chunks(
    parts: Iterator[Entries], layout: Mapping[str, type]
) -> Iterator[Entries]:
    for buffered_parts in batch_by_weight(
        parts, lambda part: len(part["key"]), _MAX_BUFFERED_ENTRIES
    ):
        entries = {
            name: np.concatenate([part[name] for part in buffered_parts])
            for name in layout
        }
        if len(entries["key"]):
            yield entries
