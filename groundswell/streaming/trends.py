"""Streaming keyword counts and trend alerts. Each window is emitted once, when it closes, and is never updated."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from groundswell.functions.text import Lexicon
from groundswell.functions.times import in_period
from groundswell.jobs.alerts import detected_alerts
from groundswell.operators.counts import keyword_counts
from groundswell.operators.posts import DELIVERY_ORDER, filter_timely_deliveries
from groundswell.operators.terms import keyword_occurrences
from groundswell.operators.validation import validate_counts
from groundswell.schemas import REQUIRED_POST_FIELDS
from groundswell.settings import Lateness, Period, TrendRules, Windows
from groundswell.sources.table import LoadId, Table
from groundswell.streaming.service import (
    Flow,
    Service,
    late_record_side_output,
    with_closing_watermark,
)
from groundswell.streaming.state import ClosedWindows, WindowBuffer


def build_count_service(
    deliveries: DataFrame,
    counts_table: Table,
    checkpoint: str,
    lexicon: Lexicon,
    windows: Windows = Windows(),
    lateness: Lateness = Lateness(),
) -> Service:
    """Build a service that appends each window's keyword counts and exact distinct author counts to ``counts_table``."""

    def write_counts(closed: ClosedWindows, load_id: LoadId) -> None:
        counts_table.append(
            compute_window_counts(
                keyword_occurrences(closed.posts, lexicon), windows, closed.starting
            ),
            load_id,
        )

    return _build_window_service(
        "counts",
        deliveries,
        write_counts,
        checkpoint,
        lateness,
        windows,
        lookback=timedelta(0),
    )


def build_alert_service(
    deliveries: DataFrame,
    alerts_table: Table,
    checkpoint: str,
    lexicon: Lexicon,
    rules: TrendRules = TrendRules(),
    lateness: Lateness = Lateness(),
) -> Service:
    """Build a service that appends each window's ranked alerts to ``alerts_table``."""

    def write_alerts(closed: ClosedWindows, load_id: LoadId) -> None:
        if not alerts_table.has_taken(load_id):
            with detected_alerts(
                closed.posts, lexicon, rules, closed.starting
            ) as alerts_df:
                alerts_table.append(alerts_df, load_id)

    return _build_window_service(
        "alerts",
        deliveries,
        write_alerts,
        checkpoint,
        lateness,
        rules.windows,
        rules.windows.size,
    )


def compute_window_counts(
    occurrences: DataFrame, windows: Windows, period: Period
) -> DataFrame:
    """Return validated keyword counts for the windows that start in ``period``."""
    return validate_counts(
        keyword_counts(occurrences, windows).filter(in_period("window_start", period)),
        "raise",
    )


def _build_window_service(
    name: str,
    deliveries: DataFrame,
    write_windows: Callable[[ClosedWindows, LoadId], None],
    checkpoint: str,
    lateness: Lateness,
    windows: Windows,
    lookback: timedelta,
) -> Service:
    on_time_df = filter_timely_deliveries(deliveries, lateness)
    posts = on_time_df.select(*REQUIRED_POST_FIELDS, *DELIVERY_ORDER)
    watermarked_df = with_closing_watermark(posts, lateness.watermark_delay, checkpoint)
    buffer = WindowBuffer(watermarked_df, DELIVERY_ORDER, checkpoint, windows, lookback)
    flow = Flow(
        name,
        buffer.held,
        lambda batch_df, load_id: write_windows(
            buffer.release(batch_df, load_id), load_id
        ),
        emits_on_watermark=True,
        aside=late_record_side_output(on_time_df, buffer.deadline, checkpoint),
        expire=buffer.expire,
    )
    return Service(checkpoint, flow)
