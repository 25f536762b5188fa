"""Tests for intraday bars and drawdowns on small tables, using hand-calculated expected values."""

from datetime import date

import pytest

from tapeloom.market import charts
from tapeloom.sources import schemas
from tests.helpers import ago, make_df, tick, values


def test_bars_aggregate_clean_ticks_over_half_open_intervals(spark):
    ticks = [
        tick(1, "A", 0, 10),
        tick(2, "A", 1, 13, volume=200),
        tick(3, "A", 14, 9),
        tick(4, "A", 15, 20),
    ]
    ticks += [
        tick(5, "A", 1, 99),
        tick(6, "A", 2, 0),
        tick(7, "A", 50, 7),
        tick(8, "B", 3, 5, volume=None),
    ]
    bars = charts.resample_intraday_bars(make_df(spark, schemas.STOCK_PRICES, ticks))
    assert values(bars, *bars.columns) == [
        ("A", ago(minutes=600), 10, 13, 9, 9, 11.25, 400, 3),
        ("A", ago(minutes=585), 20, 20, 20, 20, 20, 100, 1),
        ("A", ago(minutes=555), 7, 7, 7, 7, 7, 100, 1),
    ]


@pytest.mark.parametrize("minutes", [0, 7])
def test_bar_interval_must_divide_day_evenly(spark, minutes):
    with pytest.raises(ValueError):
        charts.resample_intraday_bars(make_df(spark, schemas.STOCK_PRICES, []), minutes)


def test_max_drawdown_is_measured_from_preceding_peak(spark):
    closes = [
        ("A", day, close)
        for day, close in enumerate([5, 10, 10, 6, None, 20, 12, 0], start=1)
    ]
    closes += [("B", 1, 3), ("B", 2, 1), ("B", 2, 4), ("C", 1, None)]
    rows = [
        {"id": id, "symbol": symbol, "date": date(2025, 3, day), "close": close}
        for id, (symbol, day, close) in enumerate(closes)
    ]
    drawdowns = charts.max_drawdown(make_df(spark, schemas.DAILY_STOCK_SUMMARY, rows))
    assert values(drawdowns, *drawdowns.columns) == [
        ("A", date(2025, 3, 2), 10, date(2025, 3, 4), 6, -40),
        ("B", date(2025, 3, 1), 3, date(2025, 3, 1), 3, 0),
    ]
