"""UTC time arithmetic on epoch microseconds, so results never depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    date_add,
    date_from_unix_date,
    explode_outer,
    lit,
    make_date,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    translate,
    unix_micros,
    weekday,
    weekofyear,
    when,
)

from groundswell.settings import DAY, Period

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The extended ISO 8601 form of a date and time, and the zone that may follow it.
ISO_DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# What brings the rarer forms to that one: no separators, a decimal comma, or no minutes, seconds or zone.
_ISO_NORMALIZATION_RULES = (
    (r"\A(\d{8}T\d{4})(\d\d)", "$1:$2"),
    (r"\A(\d{8}T\d\d)(\d\d)", "$1:$2"),
    (r"\A(\d{4})(\d\d)(\d\d)T", "$1-$2-$3T"),
    (",", "."),
    (r"(T\d\d)(?=[Z+-]|\z)", "$1:00"),
    (r"(T\d\d:\d\d)(?=[Z+-]|\z)", "$1:00"),
    (rf"\A({ISO_DATE_TIME_PATTERN})\z", "$1Z"),
)

# How times are written in messages and landed files, like 2024-03-04T09:05:00.120000Z.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def to_interval_string(span: timedelta) -> str:
    """``span`` as the text that watermarks, windows and triggers take."""
    return f"{micros(span)} microseconds"


def shift(time: Column | str, span: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + micros(span))


def floor_time(time: Column | str, step: timedelta) -> Column:
    """The start of the epoch-aligned ``step`` that holds ``time``, also before 1970."""
    instant = unix_micros(time)
    return timestamp_micros(instant - pmod(instant, lit(micros(step))))


def time_bucket_index(time: Column | str, step: timedelta) -> Column:
    """How many whole steps lie between the epoch and ``time``."""
    return call_function("div", unix_micros(floor_time(time, step)), lit(micros(step)))


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_hour_of_day(time: Column | str) -> Column:
    return pmod(time_bucket_index(time, timedelta(hours=1)), lit(24)).cast("int")


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return unix_micros(later) - unix_micros(earlier)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    return micros_between(earlier, later) / 1e6


def in_period(time: str, period: Period) -> Column:
    return (col(time) >= period.start) & (col(time) < period.end)


def parse_iso_time(text: Column) -> Column:
    """The instant that an ISO 8601 date and time names, UTC unless it says otherwise; else null.

    The result is a generator, to be used directly in ``withColumn``, so that no filter on it parses the text again.
    """
    full = rf"\A{ISO_DATE_TIME_PATTERN}{ISO_ZONE_PATTERN}\z"
    completed = _normalize_to_calendar_date(text)
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        completed = regexp_replace(completed, pattern, replacement)
    written = when(text.rlike(full), text).otherwise(regexp_extract(completed, full, 0))
    return explode_outer(array(written.try_cast("timestamp")))


def _normalize_to_calendar_date(text: Column) -> Column:
    """``text`` with a valid ordinal date (2024-064) or week date (2024-W10-1) rewritten like 20240304."""

    def number(pattern: str) -> Column:
        return regexp_extract(text, pattern, 1).try_cast("int")

    # Week 1 is the one that holds 4 January.
    year = number(r"\A(\d{4})")
    week = number(r"\A\d{4}-?W(\d\d)-?[1-7]T")
    fourth = make_date(year, lit(1), lit(4))
    by_ordinal = date_add(fourth, number(r"\A\d{4}-?(\d{3})T") - 4)
    by_week = date_add(fourth, 7 * week + number(r"(\d)T") - 8 - weekday(fourth))
    day = when(F.year(by_ordinal) == year, by_ordinal).when(
        weekofyear(by_week) == week, by_week
    )
    rewritten = concat(
        translate(day.cast("string"), "-", ""), regexp_extract(text, "(?s)T.*", 0)
    )
    return when(text.rlike(r"\A\d{4}-?(?:W|\d{3}T)"), rewritten).otherwise(text)
