"""Order-dependent computations that avoid sorting all rows of a key in one task.

A plain window function sends all rows of a key to one task. Here each key is range-partitioned into blocks
by its sort order: blocks are processed in parallel, and only one summary row per block is combined across them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    when,
)

# Exact percentiles resolve this many bits of the result per step, most significant first.
_RADIX_BITS = 21


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<name>`` for ``order`` and each of ``values``, from the key's preceding row.

    ``keys`` must not be null, ``order`` must be unique per key, and ``block`` must be non-decreasing in ``order``.
    """
    lag_columns = [order, *values]
    blocks = df.withColumn("_block", block)
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    carryover = (
        blocks.groupBy(*keys, "_block")
        .agg(*(max_by(name, order).alias(name) for name in lag_columns))
        .select(
            *keys,
            "_block",
            lag(struct(*lag_columns)).over(across_blocks).alias("_before_block"),
        )
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(order)
    previous = coalesce("_before", "_before_block")
    return (
        blocks.withColumn("_before", lag(struct(*lag_columns)).over(within_block))
        .join(carryover, [*keys, "_block"])
        .select(
            *df.columns,
            *(previous[name].alias(f"previous_{name}") for name in lag_columns),
        )
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each key by ``order``. Tied rows get different numbers.

    ``keys`` and ``block`` must not be null, and ``block`` must be non-decreasing in ``order``.
    """
    blocks = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy(*keys, "_block")
        .count()
        .select(
            *keys,
            "_block",
            F.sum("count").over(preceding_blocks).alias("_before_block"),
        )
        .dropna(subset="_before_block")
    )
    return (
        blocks.withColumn(
            "_place",
            row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order)),
        )
        .join(block_offsets, [*keys, "_block"], "left")
        .select(
            *df.columns,
            (coalesce("_before_block", lit(0)) + col("_place")).alias(output_col),
        )
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the key's cumulative sum of ``value`` up to and including each row's ``order``.

    ``keys`` must not be null, and ``block`` must be non-decreasing in ``order``.
    """
    total = coalesce("_before_block", lit(0)) + col("_so_far")
    return _running(df, keys, order, block, F.sum, value).select(
        *df.columns, total.alias(output_col)
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    output_col: str,
) -> DataFrame:
    """Like ``with_running_total``, but for the cumulative maximum of ``value``, ignoring nulls."""
    running_max = greatest("_before_block", "_so_far")
    return _running(df, keys, order, block, F.max, value).select(
        *df.columns, running_max.alias(output_col)
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per key with ``p<percent>``: the integer ``value`` at position ceil(n * percent / 100).

    This is a radix selection. Each of three steps counts values by their next digit and keeps the
    digit that contains the target position, so no step sorts more than a few million counts per key.
    Every step scans ``df``, which should therefore be cheap to read.
    """
    targets = (
        df.groupBy(*keys)
        .count()
        .withColumn("_percent", explode(lit(list(percents))))
        .select(
            *keys,
            "_percent",
            expr("(count * _percent + 99) div 100").alias("_position"),
        )
        .withColumn("_known", lit(0))
    )
    prefix_window = Window.partitionBy(*keys, "_percent").orderBy("_prefix")
    previous_prefix = lit(0)
    for low_bits in (2 * _RADIX_BITS, _RADIX_BITS, 0):
        prefix = shiftright(col(value).cast("long"), low_bits)
        targets = (
            df.groupBy(*keys, previous_prefix.alias("_known"), prefix.alias("_prefix"))
            .count()
            .join(targets, [*keys, "_known"])
            .withColumn(
                "_position",
                col("_position") - F.sum("count").over(prefix_window) + col("count"),
            )
            .filter(col("_position").between(1, col("count")))
            .select(*keys, "_percent", "_position", col("_prefix").alias("_known"))
        )
        previous_prefix = prefix
    return targets.groupBy(*keys).agg(
        *(
            F.max(when(col("_percent") == p, col("_known"))).alias(f"p{p}")
            for p in percents
        )
    )


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    aggregate: Callable[[str], Column],
    value: str,
) -> DataFrame:
    """Add the ``aggregate`` of ``value`` over the key's preceding blocks, and cumulatively within the row's block."""
    blocks = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        blocks.groupBy(*keys, "_block")
        .agg(aggregate(value).alias("_whole_block"))
        .select(
            *keys,
            "_block",
            aggregate("_whole_block").over(preceding_blocks).alias("_before_block"),
        )
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(order)
    return blocks.withColumn("_so_far", aggregate(value).over(within_block)).join(
        carryover, [*keys, "_block"]
    )
