"""Archive posts, window counts and alerts in the data lake, and report on its contents."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from groundswell.operators.posts import DELIVERY_ORDER
from groundswell.operators.validation import (
    OnError,
    conform_posts,
    validate_alerts,
    validate_counts,
    get_violations,
)
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import union_all
from groundswell.schemas import (
    ALERT_RECORD_SCHEMA,
    COUNT_RECORD_SCHEMA,
    DELIVERY_SCHEMA,
    quarantine_schema,
)
from groundswell.session import run_concurrently
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import Table


@dataclass(frozen=True)
class _DatasetSpec:
    """Schema, validator, time column, deduplication key and arrival order of one dataset.

    ``content`` is a SQL expression that is summed in the inventory report.
    """

    schema: StructType
    validate: Callable[[DataFrame, OnError], DataFrame]
    content: str
    time: str = "window_start"
    key: str = "record_id"
    arrival: tuple[str, str] = ("emitted_at", "record_id")


_DATASETS = {
    "posts": _DatasetSpec(
        DELIVERY_SCHEMA,
        conform_posts,
        "length(text)",
        "created_at",
        "uri",
        DELIVERY_ORDER,
    ),
    "counts": _DatasetSpec(COUNT_RECORD_SCHEMA, validate_counts, "count"),
    "alerts": _DatasetSpec(ALERT_RECORD_SCHEMA, validate_alerts, "frequency"),
}


class Archive:
    """The 'posts', 'counts' and 'alerts' datasets under ``root``, each with its own quarantine table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def table(self, name: str) -> LakeTable:
        return LakeTable(
            self.spark,
            f"{self.root}/{name}",
            _DATASETS[name].schema,
            _DATASETS[name].time,
        )

    def quarantine(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/quarantine/{name}",
            quarantine_schema(_DATASETS[name].schema),
        )

    def store(self, **datasets: DataFrame) -> None:
        """Insert new records into each named dataset and quarantine invalid ones. Idempotent."""
        writers = (self._store_valid, self._store_rejected)
        run_concurrently(
            self.spark,
            *(
                partial(write, name, df)
                for name, df in datasets.items()
                for write in writers
            ),
        )

    def inventory(self) -> DataFrame:
        """Return the row count, time range and content total for each dataset and date."""
        return union_all(
            self.table(name)
            .read()
            .groupBy(lit(name).alias("dataset"), "lake_date")
            .agg(
                count("*").alias("row_count"),
                F.min(spec.time).alias("first_time"),
                F.max(spec.time).alias("last_time"),
                F.sum(expr(spec.content)).alias("content_total"),
            )
            for name, spec in _DATASETS.items()
        )

    def _store_valid(self, name: str, df: DataFrame) -> None:
        spec = _DATASETS[name]
        deduplicated = first_per_key(
            spec.validate(df, "drop"), [spec.key], spec.arrival
        )
        self.table(name).insert_new(deduplicated, [spec.key])

    def _store_rejected(self, name: str, df: DataFrame) -> None:
        spec = _DATASETS[name]
        self.quarantine(name).insert_new(
            get_violations(spec.validate(df, "flag")).distinct(), spec.arrival
        )
