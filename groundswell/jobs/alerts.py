"""Detect and validate trend alerts from post text, and write them to the alerts table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from groundswell.functions.text import Lexicon
from groundswell.functions.times import in_period
from groundswell.models.wording import Wording
from groundswell.operators.significance import (
    SignificanceRules,
    find_significant_keywords,
)
from groundswell.operators.spellings import build_canonical_forms, with_canonical_terms
from groundswell.operators.terms import TERM_COLUMNS
from groundswell.operators.trends import calibrated_trends, detect_trends
from groundswell.operators.validation import validate_alerts
from groundswell.operators.vocabulary import build_keyword_dictionary
from groundswell.plans.reuse import cached
from groundswell.settings import Period, TrendRules
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import Table


@contextmanager
def detected_alerts(
    posts: DataFrame,
    lexicon: Lexicon,
    rules: TrendRules,
    starting: Period | None = None,
    respell: bool = False,
    wording: Wording = Wording(),
    significance: SignificanceRules | None = None,
) -> Iterator[DataFrame]:
    """Yield validated alerts for the deduplicated ``posts``.

    Write the alerts inside the ``with`` block, while the terms are cached, so posts are tokenized only once.

    If ``respell`` is set, rare misspellings of keywords are counted under their canonical forms.
    If ``significance`` is given, that test selects and ranks the alerts. It must use the same windows as ``rules``.
    """
    if significance and significance.windows != rules.windows:
        raise ValueError(
            "the significance test and the trend rules must have the same windows"
        )
    terms = wording.with_terms(posts, lexicon, rules.longest_phrase).select(
        *TERM_COLUMNS
    )
    if respell:
        terms = with_canonical_terms(
            terms, build_canonical_forms(build_keyword_dictionary(posts, lexicon))
        )
    with cached(terms):
        if significance:
            significant_keywords = find_significant_keywords(terms, significance)
            period_filter = (
                in_period("window_start", starting) if starting else lit(True)
            )
            alerts = calibrated_trends(
                terms, significant_keywords.filter(period_filter), rules
            )
        else:
            alerts = detect_trends(terms, rules, starting=starting)
        yield validate_alerts(alerts, "raise")


def rebuild_alerts(
    posts: DataFrame,
    alerts_table: Table,
    lexicon: Lexicon,
    rules: TrendRules,
    origin: str = "backfill",
    respell: bool = False,
    significance: SignificanceRules | None = None,
) -> None:
    """Overwrite all of ``alerts_table`` with the trends detected in the deduplicated ``posts``."""
    with detected_alerts(
        posts, lexicon, rules, respell=respell, significance=significance
    ) as alerts:
        alerts_table.replace(alerts.withColumn("origin", lit(origin)))


def backfill_alerts(
    posts: LakeTable,
    alerts_table: LakeTable,
    period: Period,
    lexicon: Lexicon,
    rules: TrendRules,
    wording: Wording = Wording(),
) -> None:
    """Recompute and overwrite only the alerts for windows that start in ``period``.

    This picks up posts that arrived too late for the live service. The read range is padded by one window
    length on each side, so the first window has its baseline and the last window is complete. Pass the same
    ``wording`` normalizer that the live service uses.
    """
    padded_period = Period(
        period.start - rules.windows.size, period.end + rules.windows.size
    )
    with detected_alerts(
        posts.read_period(padded_period), lexicon, rules, period, wording=wording
    ) as alerts:
        alerts_table.replace_period(
            alerts.withColumn("origin", lit("backfill")), period
        )
