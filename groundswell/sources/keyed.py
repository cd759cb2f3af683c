"""Keyed tables, laid out so that a load shuffles and writes only its incoming rows."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, substring, unhex
from pyspark.sql.types import StructType

from groundswell.plans.joins import anti_join_stored
from groundswell.plans.ranking import SortOrder, first_per_key
from groundswell.plans.reuse import cached, materialize, short_lived_steps
from groundswell.schemas import BINARY, record
from groundswell.session import session_settings
from groundswell.sources.table import LoadId, Table

_BUCKET_COUNT = "_buckets"
_INDEX_ENTRY_SCHEMA = record(fingerprint=BINARY)

# Files are sorted by key, so small pages let Parquet's page index narrow a lookup to a few kilobytes.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Maximum number of keys to push down individually. Far more would cause a stack overflow in Parquet's filters.
MAX_PUSHDOWN_KEYS = 400
_IN_FILTER_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS)
}


class BucketedTable(Table):
    """A table bucketed by ``key``, so that a join on that key shuffles only the other side.

    The bucket count is fixed on first use to the value of ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        super().__init__(spark, path, schema)
        if not self._files.exists(_BUCKET_COUNT):
            self._files.create_text(
                _BUCKET_COUNT, spark.conf.get("spark.sql.shuffle.partitions")
            )
        self.key = key
        self.buckets = int(self._files.read_text(_BUCKET_COUNT))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        table_ddl = f"({self.schema.toDDL()}) USING parquet CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS"
        pattern = self._files.path("{" + ",".join(folders) + "}")
        with _temp_catalog_entry(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} {table_ddl} LOCATION {{pattern}}",
                pattern=pattern,
            )
            return self.spark.table(table_name)

    def _write(
        self, df: DataFrame, piece_id: str, split_by: Column | None
    ) -> list[str]:
        folder = f"piece={piece_id}"
        writer = (
            self._with_partition(df)
            .repartition(self.buckets, self.key)
            .write.options(**_SMALL_PAGE_OPTIONS)
        )
        with _temp_catalog_entry(df.sparkSession) as table_name:
            writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=self._files.path(folder)
            )
        return [folder]


class DedupWriter:
    """Appends only the rows whose string ``key`` does not yet exist in any partition of ``table``.

    Keys are looked up in a bucketed index of 128-bit fingerprints. The index records the table version it
    reflects, and is rebuilt if a crash or another job has left it stale. A load of up to
    ``MAX_PUSHDOWN_KEYS`` rows reads only the pages that could contain its keys; a larger one scans the index.
    """

    def __init__(self, table: Table, key: str) -> None:
        self.table = table
        self._fingerprint = unhex(substring(sha2(key, 256), 1, 32)).alias("fingerprint")
        self._index = BucketedTable(
            table.spark,
            f"{table.path}/_index/{key}",
            _INDEX_ENTRY_SCHEMA,
            "fingerprint",
        )

    def insert(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append the rows of ``df`` that have new keys. ``df`` must already be unique by key."""
        if self.table.has_taken(load):
            return
        with session_settings(
            self.table.spark, _IN_FILTER_PUSHDOWN_SETTINGS
        ), short_lived_steps(self.table.spark), cached(df):
            # Caching is not enough: writing to the table invalidates cached plans that read from under its path.
            new_df = materialize(self.unseen(df))
            self.table.append(new_df, load)
            self._index.append(new_df, LoadId("table", self.table.version))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, with a ``fingerprint`` column added."""
        index_load = LoadId("table", self.table.version)
        if index_load.number and not self._index.has_taken(index_load):
            self._index.replace(
                self.table.read().select(self._fingerprint), load=index_load
            )
        index_df = self._index.read()
        lookup_keys = df.select(self._fingerprint).take(MAX_PUSHDOWN_KEYS + 1)
        if len(lookup_keys) <= MAX_PUSHDOWN_KEYS:
            index_df = index_df.filter(
                col("fingerprint").isin([fingerprint for (fingerprint,) in lookup_keys])
            )
        return anti_join_stored(
            df.select("*", self._fingerprint), index_df, ["fingerprint"]
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read view of ``table`` that keeps the first row by ``order`` for each value of ``keys``.

    Upserts are appended. Superseded rows are filtered out on read and removed during compaction.
    """

    table: Table
    keys: Sequence[str]
    order: SortOrder

    def update(self, df: DataFrame, load: LoadId | None = None) -> None:
        self.table.append(self._latest(df), load, tidy=self._latest)

    def read(self) -> DataFrame:
        return self._latest(self.table.read())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current stored row for each key in ``keys_df``."""
        return self._latest(
            self.table.read().join(
                keys_df.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df.select(*self.table.schema.names), self.keys, self.order)


@contextmanager
def _temp_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it deletes no files.
    """
    table_name = f"groundswell_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
