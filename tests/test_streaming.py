"""Streaming queries match batch results regardless of arrival order, batch size, crashes and restarts."""

import json
import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapeloom.forecasting.sql import FORECAST_OUTCOMES
from tapeloom.market.sql import ACCEPTED_TICKS, CLEAN_TICKS, REJECTED_MESSAGES
from tapeloom.streaming import queries, sql, ticks
from tests.brute_force import parse_headlines, score_with_lexicon
from tests.helpers import (
    Site,
    assert_same_rows,
    records,
    run_sql,
    crash_after_commit,
    crash_before_commit,
    tick,
    values,
)


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


@pytest.fixture
def sample(samples):
    return lambda table_name: pq.read_table(
        samples / "sf0.001" / f"{table_name}.parquet"
    )


@pytest.fixture
def contested_ticks(sample):
    """Return the sample ticks plus a conflicting duplicate with a lower id for every fifth row."""
    table = sample("stock_prices")
    overrides = {"price": Decimal(77), "high": Decimal(1), "low": None, "volume": 3}
    duplicates = [
        {**row, **overrides, "id": -row["id"]} for row in table.to_pylist()[::5]
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(duplicates, table.schema)])


def run_stream_with_faults(site, query, source_name, source_table, last_sink_name):
    """Stream a table in shuffled, uneven batches, crashing before and after a commit to force a batch replay."""
    indices = random.Random(2).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    bounds = [0, *(len(indices) * tenths // 10 for tenths in (4, 7, 8, 10))]
    first, second, *remaining = (
        source_table.take(indices[start:end]) for start, end in zip(bounds, bounds[1:])
    )

    site.land(**{source_name: first})
    site.run(query)
    site.land(**{source_name: second})
    with crash_before_commit(last_sink_name):
        site.run(query)
    with crash_after_commit(last_sink_name):
        site.run(query)
    for batch in [*remaining, source_table.slice(0, 0)]:
        site.land(**{source_name: batch})
    return site.run(
        query, source=site.open().landed_stream(source_name, files_per_batch=1)
    )


def test_ingestion_stores_each_message_exactly_once(site, sample):
    site.land(stock_prices=[tick(500, "OLD", 0, 1)])
    messages = sample("tick_messages")
    result_df = run_stream_with_faults(
        site,
        queries.ingest_ticks_stream,
        "tick_messages",
        messages,
        "rejected_messages",
    )
    assert_same_rows(result_df, run_sql(site.input, ACCEPTED_TICKS))
    assert_same_rows(
        site.open().table(ticks.REJECTED_MESSAGES).read(),
        run_sql(site.input, REJECTED_MESSAGES),
    )
    assert values(site.open().bronze.read(), "id") == list(
        range(500, 501 + result_df.count())
    )


def test_running_stream_ingests_new_messages_with_processing_time(site, sample):
    messages = sample("tick_messages")
    started_at = datetime.now(timezone.utc)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            batch_id
            not in site.open().table(ticks.REJECTED_MESSAGES).version.notes.values()
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    site.land(tick_messages=messages.slice(0, 100))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(site.run, queries.ingest_ticks_stream, every="1 second")
        try:
            wait_for_batch(0)
            site.land(tick_messages=messages.slice(100))
            wait_for_batch(1)
        finally:
            for stream in site.spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
    assert_same_rows(
        future.result().drop("ingested_at"),
        run_sql(site.input, ACCEPTED_TICKS).drop("ingested_at"),
    )
    assert min(values(future.result(), "ingested_at")) > started_at


def test_edge_case_messages_do_not_crash_streams(site):
    # Synthetic messages with boundary values and malformed payloads.
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    payloads = [
        json.dumps({"symbol": "A", "price": 1, "volume": 2**63 - 1, "event_time": ts})
        for ts in timestamps
    ]
    payloads += [
        "[" * 5000,
        '{"price": ' + "9" * 5000 + "}",
        '{"price": 1e-99999999999}',
        "\0",
    ]
    site.land(
        tick_messages=[
            {"msg_offset": offset, "msg_value": payload}
            for offset, payload in enumerate(payloads)
        ]
    )
    assert values(site.run(queries.ingest_ticks_stream), "msg_offset") == [0, 1, 2]
    assert values(site.run(queries.stream_live_snapshot), "symbol", "ma5") == [("A", 1)]


def test_deduplication_keeps_one_intact_valid_row_per_key(site, contested_ticks):
    result_df = run_stream_with_faults(
        site,
        queries.stream_dedupe_ticks,
        "stock_prices",
        contested_ticks,
        "live_unique_ticks",
    )
    expected_keys = run_sql(
        site.input, f"SELECT symbol, event_time FROM ({CLEAN_TICKS})"
    )
    assert_same_rows(result_df.select("symbol", "event_time"), expected_keys)
    ticks_by_id = {
        row["id"]: row for row in records(contested_ticks.select(result_df.columns))
    }
    assert all(
        row == ticks_by_id[row["id"]] and row["price"] > 0 and row["volume"] > 0
        for row in records(result_df)
    )


def test_moving_averages_are_corrected_for_late_ticks(site, contested_ticks):
    result_df = run_stream_with_faults(
        site,
        queries.stream_moving_averages,
        "stock_prices",
        contested_ticks,
        "live_silver",
    )
    assert_same_rows(result_df, run_sql(site.input, sql.MOVING_AVERAGES))


def test_daily_totals_are_corrected_for_superseded_ticks(site, contested_ticks):
    result_df = run_stream_with_faults(
        site,
        queries.stream_daily_metrics,
        "stock_prices",
        contested_ticks,
        "live_daily_metrics",
    )
    assert_same_rows(result_df, run_sql(site.input, sql.DAILY_TOTALS))


def test_out_of_order_tick_updates_forecast_outcome(site, sample, contested_ticks):
    site.land(price_predictions=sample("price_predictions"))
    query = queries.stream_forecast_outcomes
    result_df = run_stream_with_faults(
        site, query, "stock_prices", contested_ticks, "live_forecast_outcomes"
    )
    assert_same_rows(result_df, run_sql(site.input, FORECAST_OUTCOMES))


def test_live_snapshot_averages_include_late_ticks(site, samples):
    messages = pq.read_table(samples / "sf0.01" / "tick_messages.parquet")
    result_df = run_stream_with_faults(
        site, queries.stream_live_snapshot, "tick_messages", messages, "live_snapshot"
    )
    assert_same_rows(result_df, run_sql(site.input, sql.LIVE_SNAPSHOT))


def test_daily_bar_upsert_keeps_first_and_last_values(site, sample):
    result_df = run_stream_with_faults(
        site,
        queries.stream_daily_upsert,
        "quote_bars",
        sample("quote_bars"),
        "live_daily_bars",
    )
    assert_same_rows(result_df, run_sql(site.input, sql.REVISED_DAILY_BARS))


def test_sentiment_aggregation_counts_each_headline_once(site, samples):
    feeds = pq.read_table(samples / "sf0.01" / "news_feeds.parquet")
    result_df = run_stream_with_faults(
        site, queries.stream_news_sentiment, "news_feeds", feeds, "live_sentiment_tally"
    )
    scores_by_key = defaultdict(list)
    for feed in feeds.to_pylist():
        for headline in parse_headlines(feed["xml"]):
            scores_by_key[feed["symbol"], feed["fetched_at"].date()].append(
                score_with_lexicon(headline)
            )
    expected = []
    for key, scores in sorted(scores_by_key.items()):
        labels, confidences = zip(*scores)
        counts = [labels.count(label) for label in ("POSITIVE", "NEUTRAL", "NEGATIVE")]
        expected.append(
            (*key, len(scores), *counts, pytest.approx(sum(confidences) / len(scores)))
        )
    assert values(result_df, *result_df.columns) == expected
