"""Tests for per-symbol price forecasts and their evaluation."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tapeloom.forecasting import jobs, queries, sql
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    records,
    run_sql,
    crash_before_commit,
    tick,
    values,
    make_watchlist_rows,
)


def make_sine_prices(count):
    return [
        round(50 + 10 * math.sin(n / 7) + math.sin(n * n) / 4, 4) for n in range(count)
    ]


def make_site_with_prices(spark, base_dir, **prices):
    ticks = [
        (symbol, minute, price)
        for symbol, series in prices.items()
        for minute, price in enumerate(series)
    ]
    rows = [tick(id, *fields) for id, fields in enumerate(ticks)]
    return Site(
        spark, base_dir, stock_prices=rows, watched_symbols=make_watchlist_rows(*prices)
    )


def test_backtest_matches_reference_sql(spark, samples):
    expected = run_sql(samples / "sf0.01", sql.REPLAYED_NIGHTS)
    backtest_df = queries.forecast_backtest(spark, str(samples / "sf0.01"))
    assert_same_rows(backtest_df.select(expected.column_names), expected)
    assert backtest_df.selectExpr(
        "median(price_error) < 1.5 * median(naive_error) + 0.01"
    ).first()[0]


def test_evaluation_uses_exclusive_bounds_and_is_idempotent_after_crash(
    spark, tmp_path
):
    predicted_at = {
        "EDGES": ago(days=6),
        "INSIDE": ago(days=6),
        "EQUAL": ago(days=2),
        "FRESH": ago(days=1),
        "UNDATED": None,
    }
    forecasts = [
        {
            "id": id,
            "symbol": symbol,
            "current_price": 10,
            "predicted_price": 11,
            "predicted_at": time,
        }
        for id, (symbol, time) in enumerate(predicted_at.items())
    ]
    forecasts[1]["predicted_direction"] = "UP"
    actuals = [
        ("EDGES", ago(days=6), 1),
        ("EDGES", ago(days=4), 1),
        ("INSIDE", ago(days=4, microseconds=1), 12),
    ]
    actuals += [
        ("EQUAL", ago(days=1), 0),
        ("EQUAL", ago(days=1), 10),
        ("EQUAL", ago(days=1), 9),
    ]
    actuals += [("FRESH", NOW, 1), ("UNDATED", NOW, 1)]
    ticks = [
        tick(id, symbol, 0, price, event_time=time)
        for id, (symbol, time, price) in enumerate(actuals)
    ]
    site = Site(spark, tmp_path, price_predictions=forecasts, stock_prices=ticks)

    with crash_before_commit("price_predictions"):
        site.run(queries.evaluate_predictions)
    assert values(
        site.run(queries.batch_accuracy), "evaluated", "correct", "accuracy_pct"
    ) == [(2, 1, 50)]
    predictions_df = site.run(queries.evaluate_predictions)
    outcome_columns = [
        "symbol",
        "actual_price",
        "actual_direction",
        "price_error",
        "direction_correct",
        "pct_error",
    ]
    assert values(
        predictions_df.where("evaluated_at IS NOT NULL"), *outcome_columns
    ) == [
        ("EQUAL", 10, "DOWN", 1, False, 10),
        ("INSIDE", 12, "UP", 1, True, 8.3333),
    ]
    accuracy_df = site.open().table(jobs.FORECAST_ACCURACY).read()
    assert values(accuracy_df, "position", "symbol", "correct") == [
        (1, "EQUAL", None),
        (2, "INSIDE", 1),
    ]
    assert_same_rows(
        site.run(queries.evaluate_predictions).drop("pct_error"),
        predictions_df.drop("pct_error"),
    )
