"""Compact small files to keep table reads fast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name, length

from groundswell.operators.posts import DELIVERY_ORDER
from groundswell.plans.ranking import first_per_key
from groundswell.session import session_settings
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import Table, CompactionFn


def compact(
    table: Table,
    transform: CompactionFn | None = None,
    min_writes: int = 2,
    file_size: str = "256m",
) -> None:
    """Compact partitions made up of at least ``min_writes`` writes into files of up to about ``file_size``.

    Readers use the old files until the new ones are committed, so an interrupted run loses no data.
    """
    partitions = [
        value
        for value, num_writes in table.pieces_per_partition().items()
        if num_writes >= min_writes
    ]
    if not partitions:
        return
    df = transform(table.read(partitions)) if transform else table.read(partitions)
    aqe_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size,
    }
    with session_settings(table.spark, aqe_conf):
        table.replace(df if table.partitioning else df.hint("rebalance"), partitions)


def compact_posts(lake: LakeTable, min_writes: int = 1) -> DataFrame:
    """Compact a posts table, keeping the first delivery per date and URI. Return row and file counts per date."""
    stats_before = _collect_partition_stats(lake, "before").drop("text_length")
    compact(
        lake,
        lambda posts: first_per_key(posts, ["lake_date", "uri"], DELIVERY_ORDER),
        min_writes,
    )
    return stats_before.join(
        _collect_partition_stats(lake, "after"), "lake_date"
    ).select(
        "lake_date",
        "rows_before",
        "rows_after",
        "text_length",
        "files_before",
        "files_after",
    )


def _collect_partition_stats(lake: LakeTable, suffix: str) -> DataFrame:
    return (
        lake.read()
        .withColumn("file", input_file_name())
        .groupBy("lake_date")
        .agg(
            count("*").alias(f"rows_{suffix}"),
            count_distinct("file").alias(f"files_{suffix}"),
            F.sum(length("text")).alias("text_length"),
        )
    )
