"""Tests for streaming tick publishing and the initial warehouse load that uses it."""

import math

from tapeloom.plans.first_load import first_time_load
from tapeloom.sources.topics import FolderTopic
from tapeloom.streaming.queries import stream_publish_ticks
from tapeloom.streaming.sql import POLLED_TICKS
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    run_sql,
    crash_after_commit,
    crash_before_commit,
    tick,
    values,
    make_watchlist_rows,
)


def bar(symbol, age_minutes, close, fetched_at=NOW, size="1m", **overrides):
    ohlcv = {
        "open": 10.0,
        "high": 12.0,
        "low": 9.0,
        "close": close,
        "volume": 5,
        **overrides,
    }
    return {
        "symbol": symbol,
        "bar_size": size,
        "bar_time": ago(minutes=age_minutes),
        "fetched_at": fetched_at,
        **ohlcv,
    }


def test_poll_is_published_once_and_republished_only_for_newer_bar(spark, tmp_path):
    earlier = ago(days=9, microseconds=1)
    bars = [
        bar("A", 3, 1.0),
        bar("A", 2, 2.0),
        bar("A", 1, math.nan),
        bar("B", 5, 0.0),
        bar("UNLISTED", 1, 1.0),
    ]
    site = Site(
        spark, tmp_path, quote_bars=bars, watched_symbols=make_watchlist_rows("A", "B")
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    site.run(stream_publish_ticks, topic=topic)
    site.land(
        quote_bars=[
            *bars,
            bar("A", 4, 3.0),
            bar("B", 4, 4.0),
            bar("A", 2, 5.0, earlier),
            bar("A", 0, 6.0, size="1d"),
        ]
    )
    with crash_before_commit("published_polls"):
        site.run(stream_publish_ticks, topic=topic)
    site.land(quote_bars=bars)

    polls_df = site.run(stream_publish_ticks, topic=topic)
    assert values(polls_df, "msg_key", "event_time", "price") == [
        ("A", earlier, 5),
        ("A", NOW, 2),
        ("B", NOW, 4),
    ]
    assert values(topic.read(spark), "msg_offset", "msg_key") == [
        (1, "A"),
        (2, "B"),
        (3, "A"),
        (4, "B"),
    ]


def test_published_polls_match_reference_sql(spark, samples):
    input_dir = samples / "sf0.01"
    assert_same_rows(
        stream_publish_ticks(spark, str(input_dir)).drop("msg_value"),
        run_sql(input_dir, POLLED_TICKS),
    )


def test_initial_load_ignores_other_tables_and_recovers_from_crashes(spark, tmp_path):
    presets = [
        {
            "request_id": id,
            "requested_at": NOW,
            "request_type": "preset",
            "symbol": symbol,
        }
        for id, symbol in enumerate("AB")
    ]
    bars = [
        bar("A", 9, 10.0, ago(days=1)),
        bar("A", 5, -1.0, ago(hours=1)),
        bar("A", 2, 99.0),
        bar("A", 1, 12.0),
    ]
    bars += [
        bar("A", 0, 11.0, size="1d"),
        bar("A", 0, 11.0, ago(days=1), "1d", volume=0),
        bar("C", 1, 1.0),
    ]
    ignored_tables = {
        "stock_prices": [tick(1, "A", 0, 1)],
        "watched_symbols": make_watchlist_rows("C"),
    }
    site = Site(
        spark, tmp_path, watchlist_requests=presets, quote_bars=bars, **ignored_tables
    )
    for table in (
        "watched_symbols",
        "published_polls",
        "stock_prices",
        "daily_stock_summary",
    ):
        with crash_after_commit(table):
            site.run(first_time_load)
    for _ in range(2):
        result_df = site.run(first_time_load)
        assert values(result_df, *result_df.columns) == [
            ("A", 3, 3, 2, 2, 1, 12, 11, "BULLISH", 10),
            ("B", *[0] * 5, *[None] * 4),
        ]
