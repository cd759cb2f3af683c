"""Assign rows to sliding windows, with the window start as a plain column that is cheap to hash."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from groundswell.functions.times import floor_time, micros
from groundswell.settings import Windows


def explode_time_steps(
    df: DataFrame, output_col: str, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Repeat each row for every ``step`` from ``start`` to ``end``, inclusive, with the timestamp in ``output_col``."""
    steps = sequence(unix_micros(start), unix_micros(end), lit(micros(step)))
    return df.withColumn(output_col, explode(steps)).withColumn(
        output_col, timestamp_micros(output_col)
    )


def explode_windows(df: DataFrame, time_col: str, windows: Windows) -> DataFrame:
    """Repeat each row for every window that contains its ``time_col``, adding ``window_start``."""
    return _explode_nearby_windows(df, time_col, windows, later=0).drop("_slides")


def explode_comparison_windows(
    df: DataFrame, time_col: str, windows: Windows
) -> DataFrame:
    """Repeat each row for every window that contains it or whose previous window does.

    Adds ``window_start`` and ``is_current``, which is false where the row is in that window's previous
    window. Two conditional sums then compare a window with the one before it, without a join.
    """
    exploded = _explode_nearby_windows(df, time_col, windows, later=windows.panes)
    return exploded.withColumn("is_current", col("_slides") <= 0).drop("_slides")


def _explode_nearby_windows(
    df: DataFrame, time_col: str, windows: Windows, later: int
) -> DataFrame:
    pane_start = unix_micros(floor_time(time_col, windows.slide))
    slide_offsets = explode(
        sequence(lit(1 - windows.panes).cast("long"), lit(later).cast("long"))
    )
    return df.withColumn("_slides", slide_offsets).withColumn(
        "window_start",
        timestamp_micros(pane_start + col("_slides") * micros(windows.slide)),
    )
