"""Checksums of id sets that may be too large to collect into a single row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RANGE_BITS = 12
_ROWS_PER_BATCH = 10_000


def digest_ids(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return, per ``key``, the hex ``sha256`` of the integer ids in ``column`` as ascending comma-separated decimals.

    Ranges of a few thousand ids are sorted and serialized in parallel. Only the hashing, which is sequential,
    runs in a single task per key, and it holds one batch in memory at a time. Null ids are ignored.
    """
    schema = StructType([df.schema[key]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        ranges = (
            pair
            for batch in batches
            for pair in zip(batch[key].to_pylist(), batch["ids"].to_pylist())
        )
        for key_value, key_ranges in groupby(ranges, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ids) in enumerate(key_ranges):
                digest.update(b"," + ids if index else ids)
            yield {key: key_value, "sha256": digest.hexdigest()}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_digests(batches)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    serialized_ids = array_join(
        sort_array(collect_list(column)).cast("array<string>"), ","
    )
    return (
        df.dropna(subset=column)
        .groupBy(key, shiftright(column, _RANGE_BITS).alias("id_range"))
        .agg(serialized_ids.cast("binary").alias("ids"))
        .repartition(key)
        .sortWithinPartitions(key, "id_range")
        .mapInArrow(digest_partition, schema)
    )
