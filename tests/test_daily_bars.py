"""Tests for the daily summary load and its downstream marts."""

import math
from datetime import date
from unittest import mock

import pytest

from tapeloom.market import jobs, queries
from tapeloom.market.bars import upsert_daily
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    crash_before_commit,
    values,
    make_watchlist_rows,
)

TODAY = date(2025, 3, 14)
YESTERDAY = date(2025, 3, 13)


def make_daily_bar(symbol, days_ago=0, **overrides):
    timestamps = {
        "bar_time": ago(days=days_ago, hours=17),
        "fetched_at": ago(days=days_ago),
    }
    ohlcv = {"open": 10.0, "high": 16.0, "low": 9.0, "close": 11.0, "volume": 7}
    return {"symbol": symbol, "bar_size": "1d", **timestamps, **ohlcv, **overrides}


def test_load_updates_only_close_volume_and_return_and_is_idempotent(spark, tmp_path):
    existing_row = {
        "id": 40,
        "symbol": "A",
        "date": TODAY,
        "open": None,
        "high": 2,
        "close": 2,
        "created_at": ago(hours=1),
    }
    bars = [
        make_daily_bar("A"),
        make_daily_bar("A"),
        make_daily_bar("B", close=15.0, volume=-1),
        make_daily_bar("UNLISTED"),
    ]
    site = Site(
        spark,
        tmp_path,
        quote_bars=bars,
        watched_symbols=make_watchlist_rows("A", "B"),
        daily_stock_summary=[existing_row],
    )
    with crash_before_commit("daily_stock_summary"):
        jobs.load_daily_summary(site.open())
    assert values(site.open().daily_summary.read(), "close") == [2]

    assert jobs.load_daily_summary(site.open()) == jobs.LoadReport(
        loaded={TODAY: 2}, rejected={}
    )
    loaded = site.open().daily_summary.read()
    assert values(
        loaded,
        "symbol",
        "open",
        "high",
        "close",
        "volume",
        "daily_return",
        "created_at",
    ) == [
        ("A", None, 2, 11, 7, 10, ago(hours=1)),
        ("B", 10, 16, 15, -1, 50, NOW),
    ]
    ids = dict(values(loaded, "symbol", "id"))
    assert ids["A"] == 40 < ids["B"]
    jobs.load_daily_summary(site.open(as_of=ago(hours=-1)))
    assert_same_rows(site.open().daily_summary.read(), loaded)


def test_load_joins_only_existing_rows_for_batch_dates(spark, tmp_path):
    dates = [None, YESTERDAY, YESTERDAY, TODAY]
    existing_rows = [
        {"id": id, "symbol": "A", "date": day, "close": 2}
        for id, day in enumerate(dates)
    ]
    site = Site(
        spark,
        tmp_path,
        quote_bars=[make_daily_bar("A")],
        watched_symbols=make_watchlist_rows("A"),
        daily_stock_summary=existing_rows,
    )
    with mock.patch("tapeloom.market.bars.upsert_daily", wraps=upsert_daily) as upsert:
        jobs.load_daily_summary(site.open())
    loaded = values(site.open().daily_summary.read(), "id", "date", "close")
    assert loaded == [
        (0, None, 2),
        (1, YESTERDAY, 2),
        (2, YESTERDAY, 2),
        (3, TODAY, 11),
    ]
    assert values(upsert.call_args.args[0], "date") == [TODAY]


def test_load_rejects_batch_with_invalid_record_and_reports_all_violations(
    spark, tmp_path
):
    bars = [
        make_daily_bar("A", 1),
        make_daily_bar("B", 1, close=0.0, high=1.0, volume=0),
        make_daily_bar("A"),
    ]
    bars += [
        make_daily_bar("B", open=0.00004, volume=0),
        make_daily_bar("C", close=math.nan, volume=0),
    ]
    lake = Site(
        spark,
        tmp_path,
        quote_bars=bars,
        watched_symbols=make_watchlist_rows("A", "B", "C"),
    ).open()
    rules = ["close_not_positive", "extreme_return", "high_below_low", "zero_volume"]
    assert jobs.load_daily_summary(lake) == jobs.LoadReport(
        {TODAY: 1}, {YESTERDAY: dict.fromkeys(rules, 1)}
    )
    assert values(lake.daily_summary.read(), "symbol", "date") == [("A", TODAY)]
    assert values(lake.table(jobs.LOAD_VIOLATIONS).read(), "symbol", "rule") == [
        ("B", rule) for rule in rules
    ]


def test_reloading_corrected_batch_clears_its_violations(spark, tmp_path):
    bars = [make_daily_bar("A", 1, volume=0), make_daily_bar("A", volume=0)]
    site = Site(
        spark, tmp_path, quote_bars=bars, watched_symbols=make_watchlist_rows("A")
    )
    site.run(queries.daily_summary_load)
    site.land(quote_bars=[{**make_daily_bar("A"), "fetched_at": ago(hours=-1)}])
    site.run(queries.daily_summary_load, run_date=TODAY)
    assert values(site.open().table(jobs.LOAD_VIOLATIONS).read(), "date") == [YESTERDAY]


def test_load_filters_by_run_date_and_raises_on_empty_batch(spark, tmp_path):
    site = Site(
        spark,
        tmp_path,
        quote_bars=[make_daily_bar("A", 1), make_daily_bar("A", 2)],
        watched_symbols=make_watchlist_rows("A"),
    )
    assert values(site.run(queries.daily_summary_load, run_date=YESTERDAY), "date") == [
        YESTERDAY
    ]
    with pytest.raises(jobs.EmptyBatchError):
        site.run(queries.daily_summary_load, run_date=TODAY)


def test_categories_and_ranks_at_boundary_values(spark, tmp_path, either_size):
    returns = [None, 2.0001, 2, 2, 0, -1.9999, -2, -2]
    daily_rows = [
        {"id": n, "symbol": f"S{n}", "date": TODAY, "daily_return": value}
        for n, value in enumerate(returns)
    ]
    site = Site(spark, tmp_path, daily_stock_summary=daily_rows)
    performance = values(
        site.run(queries.stock_performance), "symbol", "day_category", "daily_rank"
    )
    assert [
        row[1] for row in performance
    ] == "strong_down strong_up up up flat down strong_down strong_down".split()
    assert [row[2] for row in performance] == [1, 2, 3, 3, 5, 6, 7, 7]
    best_and_worst = site.run(queries.daily_leaderboard).filter("is_best OR is_worst")
    assert values(best_and_worst, "symbol", "position", "is_best") == [
        ("S1", 1, True),
        ("S6", 6, False),
    ]


def test_null_returns_count_toward_rolling_window_size(spark, tmp_path):
    returns = [None, 0.1, 0.1, None, None, None, None, None]
    daily_rows = [
        {"symbol": "A", "date": date(2025, 1, 1 + 3 * n), "daily_return": r}
        for n, r in enumerate(returns)
    ]
    performance = Site(spark, tmp_path, daily_stock_summary=daily_rows).run(
        queries.stock_performance
    )
    metrics = [
        row[1:]
        for row in values(
            performance, "date", "cumulative_return", "avg_return_5d", "volatility_5d"
        )
    ]
    assert metrics == [
        (None, None, None),
        (0.1, 0.1, None),
        *[(0.2, 0.1, 0)] * 4,
        (0.2, 0.1, None),
        (0.2, None, None),
    ]
