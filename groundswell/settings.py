"""Settings shared by the batch jobs and the streaming services."""

from dataclasses import dataclass
from datetime import datetime, timedelta

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the bounds of a period need a time zone")
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end at {self.end}, before its start at {self.start}"
            )


@dataclass(frozen=True)
class Windows:
    """Half-open, epoch-aligned event-time windows of length ``size`` that start every ``slide``."""

    size: timedelta = 10 * MINUTE
    slide: timedelta = 5 * MINUTE

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"window size {self.size} is not a positive multiple of the slide {self.slide}"
            )

    @property
    def panes(self) -> int:
        """The number of slide-length panes per window, which is also the number of windows containing any timestamp."""
        return self.size // self.slide


@dataclass(frozen=True)
class TrendRules:
    """Thresholds for trend detection and limits on alert output.

    ``min_growth`` is a percentage. ``observed_from`` is the start of data collection: a window is skipped if
    its previous window starts earlier, because every keyword would appear to be trending. If ``longest_phrase``
    is above 1, jobs that tokenize text rank phrases of up to that many words alongside single keywords.
    """

    windows: Windows = Windows()
    min_frequency: int = 5
    min_authors: int = 3
    min_growth: float = 50.0
    min_confidence: float = 0.8
    top: int = 10
    samples: int = 3
    observed_from: datetime | None = None
    longest_phrase: int = 1

    def __post_init__(self) -> None:
        if min(self.top, self.samples, self.longest_phrase) < 1:
            raise ValueError("top, samples and longest_phrase must be at least 1")
        if not 0 <= self.min_confidence <= 1:
            raise ValueError(f"min_confidence {self.min_confidence} is outside [0, 1]")
        if self.observed_from is not None and self.observed_from.tzinfo is None:
            raise ValueError("observed_from needs a time zone")


@dataclass(frozen=True)
class Lateness:
    """The allowed skew between a post's event time and its arrival time in live jobs.

    The event time may be up to ``late`` before arrival and up to ``early`` after. ``disorder`` bounds
    how far out of arrival order the source may deliver records, for example across topic partitions.
    """

    late: timedelta = HOUR
    early: timedelta = 5 * MINUTE
    disorder: timedelta = 5 * MINUTE

    def __post_init__(self) -> None:
        if min(self.late, self.early) < timedelta(0) or self.disorder < timedelta(
            seconds=1
        ):
            raise ValueError(
                "late and early cannot be negative, and disorder must be a second or more"
            )

    @property
    def watermark_delay(self) -> timedelta:
        """The delay that guarantees no accepted post falls behind the watermark."""
        return self.late + self.early + self.disorder


@dataclass(frozen=True)
class BatchLimit:
    """The maximum micro-batch size: ``bytes`` for file sources (at least one file is read), ``messages`` for brokers."""

    bytes: int = 1 << 30
    messages: int = 5_000_000

    def __post_init__(self) -> None:
        if min(self.bytes, self.messages) < 1:
            raise ValueError(
                "a batch must be allowed at least one byte and one message"
            )
