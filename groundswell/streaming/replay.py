"""Replay captured data through a streaming service in its original arrival order."""

import math
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros

from groundswell.functions.times import from_micros
from groundswell.session import session_settings
from groundswell.sources.topics import FolderTopic
from groundswell.streaming.service import Service

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Each state partition adds files and commits to every batch, so avoid nearly empty partitions.
_MIN_ROWS_PER_PARTITION = 2_000
# Every task of every stage also reports metrics to the driver, so use more partitions than cores only above this size.
_FULL_PARTITION_ROWS = 100_000
MAX_ROWS_PER_PARTITION = 250_000


class Replay:
    """Writes ``df`` to a landing folder in consecutive time slices of the ``arrived_at`` column.

    The number of slices scales with the input to bound micro-batch size, and a slice also ends at each timestamp
    in ``stops``. Without ``stops`` there are at least two slices, so that the service has to stop and resume.
    """

    def __init__(
        self,
        df: DataFrame,
        arrived_at: str,
        folder: str,
        stops: Sequence[datetime] | None = None,
    ) -> None:
        self.spark = df.sparkSession
        self.rows = df
        self.arrived_at = arrived_at
        self.landed = FolderTopic(self.spark, folder, df.schema, arrived_at)
        row_count = df.count()
        max_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS))
        num_slices = max(
            math.ceil(row_count / (max_partitions * MAX_ROWS_PER_PARTITION)),
            2 if stops is None else 1,
        )
        self.cuts = sorted({*self._even_cuts(num_slices), *(stops or ())})
        rows_per_slice = row_count // (len(self.cuts) + 1)
        # Use a multiple of the core count, so no core is idle during the last wave of tasks in each stage.
        cores = self.spark.sparkContext.defaultParallelism
        target_partitions = cores * max(
            math.ceil(rows_per_slice / (cores * _FULL_PARTITION_ROWS)), 1
        )
        self.partitions = min(
            max_partitions,
            target_partitions,
            rows_per_slice // _MIN_ROWS_PER_PARTITION + 1,
        )

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream, with one slice per micro-batch."""
        return self.landed.stream(limit=None)

    def slices(self) -> Iterator[bool]:
        """Write each slice to the landing folder in turn, yielding whether it was the last."""
        arrival_time = col(self.arrived_at)
        for start, end in pairwise([None, *self.cuts, None]):
            slice_df = (
                self.rows if start is None else self.rows.filter(arrival_time >= start)
            )
            slice_df = slice_df if end is None else slice_df.filter(arrival_time < end)
            self.landed.publish(slice_df, files=self.partitions)
            yield end is None

    def catch_up(self, service: Service, is_last: bool) -> None:
        """Run ``service``, which must consume all available input in one batch. The last slice closes its windows."""
        if is_last:
            service.mark_end_of_input()
        with session_settings(self.spark, {_SHUFFLE_PARTITIONS: str(self.partitions)}):
            service.catch_up()

    def through(self, *services: Service) -> None:
        """Replay all slices through ``services`` in order; each service may read the previous one's output."""
        for is_last in self.slices():
            for service in services:
                self.catch_up(service, is_last)

    def _even_cuts(self, num_slices: int) -> list[datetime]:
        if not (quantiles := [i / num_slices for i in range(1, num_slices)]):
            return []
        (boundaries,) = self.rows.agg(
            percentile_approx(unix_micros(self.arrived_at), quantiles)
        ).first()
        return sorted(set(map(from_micros, boundaries or [])))
