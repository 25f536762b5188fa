"""Tests for nightly refresh stages, quality gates and crash recovery."""

from pathlib import Path

import pytest
from tapeloom.plans.nightly import (
    RefreshStopped,
    nightly_refresh,
    ungated_nightly_refresh,
)
from tapeloom.quality.sql import MART_CHECKS, REPORT_METRICS
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    land,
    crash_after_commit,
    values,
    make_watchlist_rows,
)


def export_tables(warehouse, output_dir: Path) -> Path:
    """Export a snapshot of the warehouse's maintained tables for SQL queries and return its directory."""
    tables = (
        warehouse.watchlist,
        warehouse.bronze,
        warehouse.daily_summary,
        warehouse.scores,
        warehouse.forecasts,
        warehouse.direction_calls,
    )
    for table in (*tables, warehouse.reports):
        land(output_dir, table.layout.name, table.read().toArrow())
    return output_dir


@pytest.fixture(scope="module")
def night(spark, samples, tmp_path_factory):
    """Run one uninterrupted nightly refresh and return the site and the result."""
    site = Site.on(spark, samples / "sf0.001", tmp_path_factory.mktemp("night"))
    return site, site.run(ungated_nightly_refresh)


def test_run_resumed_after_repeated_crashes_matches_uninterrupted_run(
    spark, night, tmp_path
):
    baseline_site, expected_df = night
    site = Site.on(spark, baseline_site.input, tmp_path)
    assert values(
        site.run(ungated_nightly_refresh, stop_after="daily_summary_load"), "position"
    ) == [1]
    for table in (
        "stock_prices",
        "gold_daily_metrics",
        "sentiment_scores",
        "headline_vocabulary",
        "sentiment_scores",
    ):
        with crash_after_commit(table):
            site.run(ungated_nightly_refresh)
    for table in (
        "price_direction_predictions",
        "llm_reports",
        "price_predictions",
        "price_predictions",
    ):
        with crash_after_commit(table):
            site.run(ungated_nightly_refresh)
    assert_same_rows(site.run(ungated_nightly_refresh), expected_df)

    for name in (
        "daily_summary",
        "silver",
        "scores",
        "direction_calls",
        "reports",
        "forecasts",
    ):
        assert_same_rows(
            getattr(site.open(), name).read(),
            getattr(baseline_site.open(), name).read(),
        )


def test_rerun_of_completed_refresh_is_noop(night):
    site, expected_df = night
    files_before = set(site.output.rglob("*"))
    assert_same_rows(site.run(ungated_nightly_refresh), expected_df)
    assert set(site.output.rglob("*")) == files_before


@pytest.mark.parametrize(
    ("bar", "problem", "has_marts"),
    [
        ({"fetched_at": ago(days=1)}, "no usable daily bars", False),
        ({"volume": 0}, "zero_volume", False),
        ({"volume": -1}, "performance_volume_positive", True),
    ],
)
def test_failed_quality_gate_blocks_downstream_stages_by_default(
    spark, tmp_path, bar, problem, has_marts
):
    valid_bar = {
        "symbol": "A",
        "bar_size": "1d",
        "bar_time": NOW,
        "fetched_at": NOW,
        "volume": 1,
    }
    prices = dict.fromkeys(["open", "high", "low", "close"], 1.0)
    site = Site(
        spark,
        tmp_path,
        quote_bars=[{**valid_bar, **prices, **bar}],
        watched_symbols=make_watchlist_rows("A"),
    )
    for _ in range(2):
        with pytest.raises(RefreshStopped, match=problem):
            site.run(nightly_refresh)
    assert site.open().performance.is_written == has_marts
    assert not site.open().scores.exists
