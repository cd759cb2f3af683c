"""Parse dates in common formats and substitute other dates while preserving the format."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

YEARS = range(1900, 2100)
# Days of the month: single-digit, two-digit but ambiguous with a month number, and unambiguous two-digit.
_DAY_RANGES = (range(1, 10), range(10, 13), range(13, 32))

_MONTH_NAMES = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(_MONTH_NAMES, 1)
    for spelling in (name, name[:3])
}

_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_NAME = f"(?P<month>{'|'.join(_MONTH_NUMBERS)})"
# The negative lookahead avoids matching the first four digits of a card number as a year.
_YEAR_PATTERN = r"(?P<year>\d{4})(?!(?:[ -]\d{4}){3}(?![ -]?\d))"

# Supported date formats, in order of precedence for ambiguous dates.
_DATE_FORMAT_PATTERNS = (
    rf"{_YEAR_PATTERN}-(?P<month>\d\d)-(?P<day>\d\d)",
    rf"{_YEAR_PATTERN}/{_MONTH}/{_DAY}",
    rf"(?<!\d\.){_DAY}\.{_MONTH}\.{_YEAR_PATTERN}",
    rf"{_MONTH}/{_DAY}/{_YEAR_PATTERN}",
    rf"{_DAY}/{_MONTH}/{_YEAR_PATTERN}",
    rf"{_DAY}[ -]{_NAME}[ -]{_YEAR_PATTERN}",
    rf"{_NAME}\.? {_DAY},? {_YEAR_PATTERN}",
)
DATE_PATTERN = re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_FORMAT_PATTERNS))


@dataclass(frozen=True)
class ParsedDate:
    """A date within ``YEARS`` and the regex match that locates its fields in the source text."""

    day: date
    fields: re.Match

    def with_day(self, day: date) -> str:
        """Format ``day`` like the source text. It must be within this date's ``format_preserving_ranges``."""
        text = self.fields.string
        for field, old in self.fields.groupdict().items():
            value = getattr(day, field)
            new = (
                str(value).zfill(len(old))
                if old.isdigit()
                else _MONTH_NAMES[value - 1][: len(old)]
            )
            text = (
                text[: self.fields.start(field)] + new + text[self.fields.end(field) :]
            )
        return text


def format_preserving_ranges(day: date) -> tuple[Sequence[int], ...]:
    """Return the years, months and days that keep the field widths and parsing of ``day`` in every format."""

    def month_widths(month: int) -> tuple[int, int]:
        return len(str(month)), len(_MONTH_NAMES[month - 1])

    months = [
        month
        for month in range(1, 13)
        if month_widths(month) == month_widths(day.month)
    ]
    return YEARS, months, next(days for days in _DAY_RANGES if day.day in days)


def parse_date(text: str) -> ParsedDate | None:
    """Parse ``text`` with the first format that gives a valid date within ``YEARS``, or return None."""
    for pattern in _DATE_FORMAT_PATTERNS:
        if match := re.fullmatch(pattern, text):
            month = _MONTH_NUMBERS.get(match["month"]) or int(match["month"])
            if (
                parsed := date_or_none(int(match["year"]), month, int(match["day"]))
            ) and parsed.year in YEARS:
                return ParsedDate(parsed, match)
    return None


def date_or_none(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None
