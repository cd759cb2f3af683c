"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a job that fails
midway loses data. Here a write only adds folders ("pieces"), ``<partition>=<value>/piece=<id>``, and then
creates a small commit file that lists the folders to read. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit
from pyspark.sql.types import StructType

from groundswell.sources.files import HadoopFileSystem

# Compact this many pieces of one level into one piece of the next, so the piece count grows only logarithmically.
_MERGE_WIDTH = 16

CompactionFn = Callable[[DataFrame], DataFrame]


class LoadId(NamedTuple):
    """Idempotency key for a write. ``number`` must increase per ``writer``, or the write is skipped as a retry."""

    writer: str
    number: int


class Partitioning(NamedTuple):
    """A partition column's name and expression. Values must be dates, numbers or simple strings, never null."""

    name: str
    value: Column


def partition_by_column(name: str) -> Partitioning:
    return Partitioning(name, col(name))


class _Commit(NamedTuple):
    version: int
    folders: list[str]
    last_loads: dict[str, int]
    schema: dict | None = None
    partition: str | None = None

    def includes(self, load: LoadId | None) -> bool:
        return load is not None and load.number <= self.last_loads.get(load.writer, -1)

    def folders_of(self, partitions: Iterable[object] | None) -> list[str]:
        if partitions is None:
            return self.folders
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if _partition_value(folder) in partition_values
        ]


class Table:
    """A folder of Parquet files with a declared schema. A table that has never been written reads as empty.

    Readers may declare a subset of the stored columns; writers must declare them all.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._files = HadoopFileSystem(spark, path)

    @property
    def path(self) -> str:
        return self._files.root

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return _find_latest_commit(self._files).version

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest snapshot, including the partition column. Only the folders of ``partitions`` are listed."""
        folders = _find_latest_commit(self._files).folders_of(partitions)
        return self._scan(folders) if folders else self._empty

    def append(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        split_by: Column | None = None,
        tidy: CompactionFn | None = None,
    ) -> None:
        """Append ``df``. Rows with different values of the numeric ``split_by`` column go to different files.

        Small pieces from earlier appends are compacted first, applying ``tidy`` to their rows if it is given.
        """
        if not self.has_taken(load):
            self._merge_small_pieces(tidy)
            self._commit(df, [], load, split_by)

    def append_unseen(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append the distinct rows of ``df`` that do not already exist in their target partitions."""
        df = self._with_partition(df)
        self.append(df.subtract(self.read(self.partitions_of(df))), load)

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], load: LoadId | None = None
    ) -> None:
        """Append the rows of ``df`` whose key does not exist in any partition. ``df`` must be unique by ``keys``."""
        self.append(df.join(self.read().select(*keys), list(keys), "left_anti"), load)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Atomically drop ``partitions`` (by default the whole table) and add ``df``, even if it is empty."""
        self._commit(df, _find_latest_commit(self._files).folders_of(partitions), load)

    def drop(self, partitions: Iterable[object]) -> None:
        """Remove ``partitions`` from the table. Their folders become unreferenced but are not deleted."""
        if folders := _find_latest_commit(self._files).folders_of(partitions):
            self._commit(None, folders)

    def merge(
        self, df: DataFrame, merge_fn: CompactionFn, load: LoadId | None = None
    ) -> None:
        """Rewrite only the partitions affected by ``df``, applying ``merge_fn`` to the union of their rows and ``df``."""
        if self.has_taken(load):
            return
        df = self._with_partition(df)
        affected_partitions = self.partitions_of(df)
        self.replace(
            merge_fn(self.read(affected_partitions).unionByName(df)),
            affected_partitions,
            load,
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the existing partitions that rows of ``df`` belong to, or None (the whole table) if unpartitioned."""
        if self.partitioning is None:
            return None
        existing_partitions = self.pieces_per_partition()
        values = (
            df.select(self.partitioning.value.cast("string")).distinct().collect()
            if existing_partitions
            else []
        )
        return [value for (value,) in values if value in existing_partitions]

    def pieces_per_partition(self) -> Counter[str]:
        """Count the pieces in each partition. An unpartitioned table uses '' as its partition value."""
        return Counter(map(_partition_value, _find_latest_commit(self._files).folders))

    def has_taken(self, load: LoadId | None) -> bool:
        return _find_latest_commit(self._files).includes(load)

    def unused_folders(self) -> list[str]:
        """List folders that were replaced or never committed. They can be deleted once no job is using the table."""
        all_folders = self._files.matching(
            f"{self.partitioning.name}=*/piece=*" if self.partitioning else "piece=*"
        )
        return sorted(
            map(
                self._files.path,
                set(all_folders) - set(_find_latest_commit(self._files).folders),
            )
        )

    def _merge_small_pieces(self, tidy: CompactionFn | None) -> None:
        compaction_groups = defaultdict(list)
        for folder in _find_latest_commit(self._files).folders:
            compaction_groups[
                _partition_value(folder), _compaction_level(folder)
            ].append(folder)
        for (_, generation), folders in compaction_groups.items():
            if len(folders) >= _MERGE_WIDTH:
                df = tidy(self._scan(folders)) if tidy else self._scan(folders)
                self._commit(
                    df if self.partitioning else df.hint("rebalance"),
                    folders,
                    generation=generation + 1,
                )

    def _commit(
        self,
        df: DataFrame | None,
        removed_folders: Sequence[str],
        load: LoadId | None = None,
        split_by: Column | None = None,
        generation: int = 0,
    ) -> None:
        last_commit = _find_latest_commit(self._files)
        if last_commit.includes(load):
            return
        schema = self._empty.schema
        if last_commit.schema and set(
            stored_columns := StructType.fromJson(last_commit.schema).names
        ) != set(schema.names):
            raise ValueError(
                f"{self.path} has the columns {stored_columns}, not {schema.names}"
            )
        added_folders = (
            []
            if df is None
            else self._write(df, f"{generation}w{uuid.uuid4().hex}", split_by)
        )
        folders = (
            set(last_commit.folders).difference(removed_folders).union(added_folders)
        )
        last_loads = last_commit.last_loads | (
            {load.writer: load.number} if load else {}
        )
        partition_col = self.partitioning.name if self.partitioning else None
        new_commit = _Commit(
            last_commit.version + 1,
            sorted(folders),
            last_loads,
            schema.jsonValue(),
            partition_col,
        )
        self._files.create_text(
            _commit_path(new_commit.version), json.dumps(new_commit._asdict())
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._files.path, folders)).select(
            *self._empty.columns
        )

    def _write(
        self, df: DataFrame, piece_id: str, split_by: Column | None
    ) -> list[str]:
        """Write new folders and return their names, which are observed during the write to avoid listing partitions."""
        piece_name = (
            lit(piece_id)
            if split_by is None
            else concat_ws("-", lit(piece_id), split_by)
        )
        df = self._with_partition(df).withColumn("piece", piece_name)
        partition_cols = ["piece"]
        if self.partitioning:
            partition_cols.insert(0, self.partitioning.name)
            # Rebalance to get few, evenly sized files: small partitions share a task and skewed ones are split.
            df = df.hint("rebalance", *partition_cols)
        folder = concat_ws(
            "/",
            *(concat_ws("=", lit(col_name), col_name) for col_name in partition_cols),
        )
        observation = Observation()
        df = df.observe(observation, collect_set(folder).alias("folders"))
        df.write.mode("append").partitionBy(*partition_cols).parquet(self.path)
        return list(observation.get["folders"])

    @cached_property
    def _empty(self) -> DataFrame:
        empty_df = self.spark.range(0).select(lit(None).cast(self.schema).alias("row"))
        return self._with_partition(empty_df.select("row.*")).limit(0)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names).to(self.schema)
        return df.withColumn(*self.partitioning) if self.partitioning else df


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at ``path``, using the schema and partition column from its latest commit."""
    commit = _find_latest_commit(HadoopFileSystem(spark, path))
    if commit.schema is None:
        raise FileNotFoundError(f"no table has been committed at {path}")
    partitioning = partition_by_column(commit.partition) if commit.partition else None
    return Table(
        spark, path, StructType.fromJson(commit.schema).toNullable(), partitioning
    )


def _find_latest_commit(fs: HadoopFileSystem) -> _Commit:
    """Return the latest commit. Versions are contiguous, so a binary search avoids listing the whole commit log."""

    def is_missing(version: int) -> bool:
        return not fs.exists(_commit_path(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return (
        _Commit(**json.loads(fs.read_text(_commit_path(version))))
        if version
        else _Commit(0, [], {})
    )


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _partition_value(folder: str) -> str:
    return folder.rpartition("/")[0].partition("=")[2]


def _compaction_level(folder: str) -> int:
    """Return how many times a piece's rows have been compacted, parsed from its name, ``<level>w<random id>``."""
    return int(folder.rpartition("=")[2].partition("w")[0] or 0)
