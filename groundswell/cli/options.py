"""Shared CLI options, argument type parsers and conversion to settings objects."""

import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from typing import Any

from groundswell.operators.significance import SignificanceRules
from groundswell.settings import BatchLimit, Lateness, Period, TrendRules, Windows

OptionGroup = Callable[[ArgumentParser], object]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ArgumentTypeError(
            f"expected a duration such as 30s, 10m, 1h or 2d, got {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def day(text: str) -> date:
    return moment(text).date()


def setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def option(name: str, description: str, **kwargs: Any) -> OptionGroup:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def required_option(name: str, description: str, **kwargs: Any) -> OptionGroup:
    return option(name, description, required=True, **kwargs)


def session(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--log-level",
        choices=["DEBUG", "INFO", "WARNING", "ERROR"],
        default="INFO",
        help="verbosity",
    )


def running(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "running", "By default a service processes the input that is there and stops."
    )
    mode_group = group.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", type=duration, help="keep running, with a batch this often"
    )
    mode_group.add_argument(
        "--drain",
        action="store_true",
        help="the input has ended for good: close all open windows",
    )
    defaults = BatchLimit()
    group.add_argument(
        "--batch-bytes",
        type=int,
        default=defaults.bytes,
        help="most bytes of files in one batch",
    )
    group.add_argument(
        "--batch-messages",
        type=int,
        default=defaults.messages,
        help="most broker messages in one batch",
    )


def trend_rules(parser: ArgumentParser) -> None:
    defaults = TrendRules()
    group = parser.add_argument_group("trend rules")
    group.add_argument(
        "--window",
        type=duration,
        default=defaults.windows.size,
        help="length of a window",
    )
    group.add_argument(
        "--slide",
        type=duration,
        default=defaults.windows.slide,
        help="time between window starts",
    )
    group.add_argument(
        "--min-frequency",
        type=int,
        default=defaults.min_frequency,
        help="fewest occurrences",
    )
    group.add_argument(
        "--min-authors",
        type=int,
        default=defaults.min_authors,
        help="fewest distinct authors",
    )
    group.add_argument(
        "--min-growth",
        type=float,
        default=defaults.min_growth,
        help="least growth in percent",
    )
    group.add_argument(
        "--min-confidence",
        type=float,
        default=defaults.min_confidence,
        help="least confidence",
    )
    group.add_argument(
        "--top", type=int, default=defaults.top, help="alerts per window"
    )
    group.add_argument(
        "--samples", type=int, default=defaults.samples, help="example posts per alert"
    )
    group.add_argument(
        "--longest-phrase",
        type=int,
        default=defaults.longest_phrase,
        help="most words in a trend",
    )
    group.add_argument(
        "--observed-from",
        type=moment,
        help="when collection began; earlier windows are not compared",
    )


def significance(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "significance",
        "A test can take the place of --min-growth and --min-confidence.",
    )
    group.add_argument(
        "--false-discovery-rate",
        type=float,
        help="use the test, at this rate for each window",
    )
    group.add_argument(
        "--baseline",
        type=duration,
        default=SignificanceRules.baseline,
        help="time to test against",
    )


def wording(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "wording", "Tables that the learn command wrote. They are read as at the start."
    )
    group.add_argument(
        "--vocabulary", help="table of words, by which to split text that has no spaces"
    )
    group.add_argument(
        "--corrections",
        help="table of misspellings, to be counted towards their canonical forms",
    )


def lateness(parser: ArgumentParser) -> None:
    defaults = Lateness()
    group = parser.add_argument_group("lateness")
    group.add_argument(
        "--late",
        type=duration,
        default=defaults.late,
        help="how long after creation a post may arrive",
    )
    group.add_argument(
        "--early",
        type=duration,
        default=defaults.early,
        help="how far ahead a post may be dated",
    )
    disorder(group)


def disorder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--disorder",
        type=duration,
        default=Lateness.disorder,
        help="how far the source may reorder",
    )


def resolve_settings(args: Namespace) -> None:
    """Add settings objects for the command's options to ``args``, so invalid values fail before Spark starts."""
    if "window" in args:
        args.windows = Windows(args.window, args.slide)
        args.rules = TrendRules(
            **{field.name: getattr(args, field.name) for field in fields(TrendRules)}
        )
    if "baseline" in args:
        fdr = args.false_discovery_rate
        overrides = {"false_discovery_rate": fdr, "observed_from": args.observed_from}
        args.significance = (
            None
            if fdr is None
            else SignificanceRules(args.windows, args.baseline, **overrides)
        )
    if "late" in args:
        args.lateness = Lateness(args.late, args.early, args.disorder)
    if "batch_bytes" in args:
        args.limit = BatchLimit(args.batch_bytes, args.batch_messages)
    if "start" in args:
        args.period = Period(args.start, args.end)
