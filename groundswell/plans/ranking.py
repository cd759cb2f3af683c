"""Top-k per key. Each group is pruned before its rows are shuffled to one task, so skewed keys stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

SortOrder = Sequence[Column | str]

# Spark only pushes a window group limit below the shuffle for k up to this value. Larger limits are sharded.
_MAX_GROUP_LIMIT_K = 1000
_NUM_SHARDS = 256


def top_k(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each key by ``order``, numbered from 1 in ``rank_col``."""
    if k > _MAX_GROUP_LIMIT_K:
        sharded = df.withColumn("_shard", pmod(F.hash(*df.columns), lit(_NUM_SHARDS)))
        df = _top_k_by_row_number(
            sharded, [*keys, "_shard"], order, k, rank_col
        ).select(*df.columns)
    return _top_k_by_row_number(df, keys, order, k, rank_col)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each key by ``order``."""
    return top_k(df, keys, order, 1, "_position").drop("_position")


def collect_smallest_values(
    df: DataFrame, keys: Sequence[str], column: str, k: int, output_col: str
) -> DataFrame:
    """Collect each key's ``k`` smallest distinct values of ``column`` into the sorted array ``output_col``."""
    return (
        df.withColumn(
            "_position", dense_rank().over(Window.partitionBy(*keys).orderBy(column))
        )
        .filter(col("_position") <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_set(column)).alias(output_col))
    )


def sort_prefix(*keys: str) -> Column:
    """Return a hash to group by ahead of ``keys``. Spark sorts on an 8-byte prefix first, which all URIs share."""
    return xxhash64(*keys)


def _top_k_by_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    window = Window.partitionBy("_key_hash", *keys).orderBy(*order)
    return (
        df.withColumn("_key_hash", sort_prefix(*keys))
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) <= k)
        .withColumn(rank_col, col(rank_col).cast("long"))
        .drop("_key_hash")
    )
