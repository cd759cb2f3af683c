from datetime import date, datetime, timedelta, timezone

import pytest

from groundswell import Lateness, Period, TrendRules, Windows
from groundswell.settings import MINUTE
from groundswell.sources.lake import dates_in_period
from tests.builders import at


@pytest.mark.parametrize(
    "build",
    [
        lambda: Windows(10 * MINUTE, 3 * MINUTE),
        lambda: Windows(MINUTE, 2 * MINUTE),
        lambda: Windows(MINUTE, timedelta(0)),
        lambda: TrendRules(top=0),
        lambda: TrendRules(min_confidence=80),
        lambda: TrendRules(observed_from=datetime(2024, 3, 4)),
        lambda: Lateness(late=-MINUTE),
        lambda: Lateness(disorder=timedelta(0)),
        lambda: Period(at(1), at(0)),
        lambda: Period(datetime(2024, 3, 4), datetime(2024, 3, 5)),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_dates_in_period_uses_utc_and_excludes_end():
    start = at(hours=23).astimezone(timezone(timedelta(hours=9)))
    assert dates_in_period(Period(start, at(days=2))) == [
        date(2024, 3, 4),
        date(2024, 3, 5),
    ]
