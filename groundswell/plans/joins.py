"""Join helpers for inputs with very different sizes or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_UNLIMITED_PARTITIONS = 2**31 - 1
_BLOOM_WORD_INDEX_BITS = 20


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``rows`` with an aggregation by ``keys`` so that adaptive query execution (AQE) can split skewed keys.

    AQE only splits a join with a new shuffle on both sides, and an aggregation is already partitioned by its keys.
    The coalesce merges no partitions, but hides that partitioning from the planner.
    """
    return rows.join(summary.coalesce(_UNLIMITED_PARTITIONS), list(keys))


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``stored``. ``rows`` must be unique by ``keys`` and should be cached.

    A plain anti join would shuffle every stored key on each load. Semi-joining on the new keys first lets
    Spark broadcast them when they are small enough, and then only scan the stored key columns.
    """
    existing_keys = stored.select(*keys).join(
        rows.select(*keys), list(keys), "left_semi"
    )
    return rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return all ``rows`` whose ``keys`` are in ``lookup``, plus some false positives, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of at most a million 64-bit words. The false positive rate grows with
    the number of keys, so use this only to reduce the input of an exact step.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_INDEX_BITS)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = lookup.groupBy(index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom),
        (index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )
