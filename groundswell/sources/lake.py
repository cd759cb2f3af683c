"""Data lake tables partitioned by the UTC date or hour of their event time."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundswell.functions.times import in_period, time_bucket_index, utc_date
from groundswell.settings import DAY, HOUR, Period
from groundswell.sources.table import LoadId, Partitioning, Table


class TimePartitionedTable(Table):
    """A table whose partition value is derived from the timestamp column named by ``time``."""

    time: str

    def replace_instants(
        self, df: DataFrame, timestamps_df: DataFrame, load: LoadId | None = None
    ) -> None:
        """Replace all stored rows whose timestamp appears in ``timestamps_df`` with ``df``."""
        affected_partitions = self.partitions_of(timestamps_df)
        retained_df = (
            self.read(affected_partitions)
            .join(timestamps_df, self.time, "left_anti")
            .drop(self.partitioning.name)
        )
        self.replace(
            df.select(*self.schema.names).unionByName(retained_df),
            affected_partitions,
            load,
        )


class HourlyTable(TimePartitionedTable):
    """A table for frequent small updates, partitioned by ``lake_hour``: the hours from the epoch to ``time``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        super().__init__(
            spark,
            path,
            schema,
            Partitioning("lake_hour", time_bucket_index(time, HOUR)),
        )
        self.time = time


class LakeTable(TimePartitionedTable):
    """A table partitioned by ``lake_date``, the UTC date of the column named by ``time``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        super().__init__(spark, path, schema, Partitioning("lake_date", utc_date(time)))
        self.time = time

    def read_period(self, period: Period) -> DataFrame:
        """Return the rows in ``period``. Partitions outside it are neither read nor listed."""
        return self.read(dates_in_period(period)).filter(in_period(self.time, period))

    def replace_period(self, df: DataFrame, period: Period) -> None:
        """Overwrite the stored rows in ``period`` with the rows of ``df`` that fall in it."""
        dates = dates_in_period(period)
        is_in_period = in_period(self.time, period)
        retained_df = self.read(dates).filter(~is_in_period).select(*self.schema.names)
        self.replace(
            df.filter(is_in_period).select(*self.schema.names).unionByName(retained_df),
            dates,
        )

    def dates_before(self, time: datetime) -> list[str]:
        """Return the stored partition dates that are earlier than the UTC date of ``time``."""
        return [
            day
            for day in self.pieces_per_partition()
            if day < time.astimezone(UTC).date().isoformat()
        ]


def dates_in_period(period: Period) -> list[date]:
    """Return the UTC dates that overlap ``period``."""
    first_date = period.start.astimezone(UTC).date()
    last_date = (period.end.astimezone(UTC) - timedelta(microseconds=1)).date()
    return [
        first_date + offset * DAY for offset in range((last_date - first_date).days + 1)
    ]
