"""Tests for tick messages, the silver and gold layers, and data retention."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from tapeloom.market import jobs, messages, queries, silver, sql
from tapeloom.sources.schemas import BRONZE, TICK_MESSAGES
from tapeloom.sources.topics import FolderTopic
from tapeloom.streaming.queries import ingest_ticks_stream
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    make_df,
    records,
    run_sql,
    crash_before_commit,
    tick,
    values,
    make_watchlist_rows,
)


def make_raw_message(**overrides: str | None) -> str:
    """Build a tick message from valid defaults, overriding fields with raw JSON text. ``None`` omits a field."""
    fields = {
        "symbol": '"A"',
        "price": "1.5",
        "event_time": '"2025-03-14T10:00:00+00:00"',
        **overrides,
    }
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in fields.items() if text is not None
        )
        + "}"
    )


def decode(spark, payloads):
    rows = [
        {"msg_offset": offset, "msg_value": payload}
        for offset, payload in enumerate(payloads)
    ]
    return messages.decode_ticks(make_df(spark, TICK_MESSAGES, rows))


def test_messages_are_skipped_accepted_or_rejected_with_first_validation_error(spark):
    # The invalid messages are synthetic test data.
    payloads_by_outcome = {
        "skipped": [None, "null", " null\n"],
        None: [
            make_raw_message(),
            f"\n {make_raw_message(price='-0', open='null', volume='-1')} ",
            make_raw_message(
                symbol='"ten📰chars!"',
                extra='{"price": "x", "a": [1], "a": 2}',
                seal='"x"',
            ),
            make_raw_message(
                symbol='""',
                price="99999999.99994",
                market_cap=str(2**63 - 1),
                low="1e-2",
            ),
        ],
        "malformed": [
            *["", " ", "5", "true", '"null"', "[]", "nul", "null null"],
            *[
                make_raw_message()[:-1],
                make_raw_message() + "x",
                make_raw_message() + "]",
                make_raw_message() * 2,
                f"{make_raw_message()},{make_raw_message()}",
            ],
            *[
                f"[{make_raw_message()}]",
                make_raw_message().replace('"', "'"),
                make_raw_message()[:-1] + ",}",
                make_raw_message() + ',{"seal":1}]',
            ],
            *[
                make_raw_message(price="NaN"),
                make_raw_message(extra="[Infinity]"),
                make_raw_message(price="01"),
                make_raw_message(extra='"a\tb"'),
            ],
        ],
        "symbol": [
            "{}",
            *(
                make_raw_message(symbol=text, price=None)
                for text in (None, "null", "5", '"elevenchars"', '["A"]')
            ),
        ],
        "price": [
            make_raw_message(price=text)
            for text in (None, "null", '"1.5"', "true", "99999999.99995", "1e400", "{}")
        ],
        "event_time": [
            make_raw_message(event_time=text, volume='"x"')
            for text in (
                None,
                "1741946400",
                '"2025-03-14T10:00:00"',
                '"2025-02-30T10:00:00Z"',
                '"2025-03-14"',
            )
        ],
        "other_field": [
            *(
                make_raw_message(volume=text)
                for text in ('"12"', "1.5", str(2**63), "true")
            ),
            *[
                make_raw_message(high='"2"'),
                make_raw_message(open="1e9"),
                make_raw_message(market_cap="[]"),
                make_raw_message(open='{"a":1,"a":2}'),
            ],
        ],
    }
    cases = [
        (payload, outcome)
        for outcome, payloads in payloads_by_outcome.items()
        for payload in payloads
    ]
    reasons = dict(
        values(decode(spark, [payload for payload, _ in cases]), "msg_offset", "reason")
    )
    assert [
        (payload, reasons.get(offset, "skipped"))
        for offset, (payload, _) in enumerate(cases)
    ] == cases


def test_decode_rounds_prices_half_away_from_zero_and_applies_utc_offsets(spark):
    payload = make_raw_message(
        symbol='" a\\u00e9"',
        price="2.00005",
        low="-2.00005",
        event_time='"2025-03-15T03:00:00.25+05:30"',
    )
    decoded = values(
        decode(spark, [payload]), "symbol", "price", "low", "high", "event_time"
    )
    assert decoded == [(" aé", 2.0001, -2.0001, None, NOW + timedelta(seconds=0.25))]


def test_decode_parses_iso_8601_calendar_formats(spark):
    now_variants = [
        "2025-03-14T21:30+00:00",
        "20250314T213000Z",
        "20250314T2230+0100",
        "2025-03-14T21-00:30",
    ]
    expected = dict.fromkeys(now_variants, NOW) | {
        "2025-03-14T21:30:00,5Z": ago(seconds=-0.5),
        "2025-0314T21:30Z": None,
    }
    decoded_df = decode(
        spark, [make_raw_message(event_time=f'"{text}"') for text in expected]
    )
    assert values(decoded_df, "msg_offset", "event_time") == list(
        enumerate(expected.values())
    )


def make_minute_bar(symbol, age_minutes, close, fetched=0, **overrides):
    ohlcv = {
        "open": 10.03125,
        "high": 11.0,
        "low": 9.0,
        "close": close,
        "volume": 5,
        **overrides,
    }
    return {
        "symbol": symbol,
        "bar_size": "1m",
        "bar_time": ago(minutes=age_minutes),
        "fetched_at": ago(days=fetched),
        **ohlcv,
    }


def test_published_ticks_use_latest_bar_and_can_be_ingested(spark, tmp_path):
    bars = [
        make_minute_bar("É", 2, 1.0),
        make_minute_bar("É", 1, 2.0, fetched=1),
        *[make_minute_bar("É", 1, 3.0)] * 2,
    ]
    for symbol, invalid_fields in {
        "NAN": {"low": math.nan},
        "HUGE": {"high": 1e8},
        "QUIET": {"volume": None},
    }.items():
        bars += [
            make_minute_bar(symbol, 2, 1.0),
            make_minute_bar(symbol, 1, 1.0, **invalid_fields),
        ]
    bars.append(make_minute_bar("UNLISTED", 1, 1.0))
    site = Site(
        spark,
        tmp_path,
        quote_bars=bars,
        watched_symbols=make_watchlist_rows("É", "NAN", "HUGE", "QUIET", "NO BARS"),
    )
    topic = FolderTopic(str(tmp_path / "topic"))

    [published] = records(site.run(queries.publish_ticks, topic=topic))
    assert (
        published["msg_key"],
        published["price"],
        published["last_market_time"],
    ) == ("É", 3, ago(minutes=1))
    assert json.loads(published["msg_value"]) == {
        **{
            "symbol": "É",
            "price": 3,
            "open": 10.0313,
            "high": 11,
            "low": 9,
            "volume": 5,
            "market_cap": 0,
        },
        **{
            "event_time": "2025-03-14T21:30:00+00:00",
            "last_market_time": "2025-03-14T21:29:00+00:00",
        },
    }
    ingested_df = site.run(ingest_ticks_stream, source=topic.stream(spark))
    assert values(ingested_df, "symbol", "price", "open", "event_time") == [
        ("É", 3, 10.0313, NOW)
    ]


def test_publish_is_idempotent_and_each_run_reads_only_its_own_files(spark, tmp_path):
    site = Site(
        spark,
        tmp_path,
        quote_bars=[make_minute_bar("A", 1, 1.0)],
        watched_symbols=make_watchlist_rows("A"),
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    results = [
        site.run(queries.publish_ticks, topic=topic, as_of=run_time)
        for run_time in (NOW, ago(days=-1), NOW)
    ]
    assert [(df.count(), len(df.inputFiles())) for df in results] == [(1, 1)] * 3
    assert values(topic.read(spark), "msg_offset") == [1, 2]


@pytest.mark.parametrize("watchlist", ["missing", "damaged"])
def test_publish_uses_fallback_symbols_when_watchlist_is_unreadable(
    spark, tmp_path, watchlist
):
    site = Site(
        spark,
        tmp_path,
        quote_bars=[make_minute_bar("A", 1, 1.0), make_minute_bar("B", 1, 1.0)],
    )
    if watchlist == "damaged":
        (site.input / "watched_symbols.parquet").write_text(
            "made up for this test, and no Parquet"
        )
    assert values(
        site.run(queries.publish_ticks, fallback_symbols=["B"]), "msg_key"
    ) == ["B"]


def test_silver_filters_invalid_ticks_before_deduplicating_and_reports_counts(
    spark, tmp_path
):
    ticks = [tick(10 + n, "A", n, 10 + n) for n in range(6)]
    ticks += [
        tick(1, "A", 0, 99, volume=0),
        tick(2, "A", 1, -1),
        tick(3, "A", 2, 99, volume=None),
    ]
    ticks.append(tick(99, "A", 3, 99))
    warehouse = Site(spark, tmp_path, stock_prices=ticks).open()
    for _ in range(2):
        assert jobs.rebuild_silver(warehouse) == jobs.SilverReport(
            rows_read=10, rows_removed=4, rows_written=6
        )
        assert values(warehouse.silver.read(), "ma5") == [10, 10.5, 11, 11.5, 12, 13]
    assert values(warehouse.silver.read(), "id", "pct_change")[:3] == [
        (10, None),
        (11, 10),
        (12, 9.0909),
    ]


def test_rebuild_gold_with_single_tick(spark, tmp_path):
    warehouse = Site(spark, tmp_path, stock_prices=[tick(1, "A", 0, 10)]).open()
    assert jobs.rebuild_gold(warehouse) == {"daily_metrics": 1, "snapshot": 1}
    assert values(
        warehouse.daily_metrics.read(), "open", "high", "price_volatility"
    ) == [(10, None, None)]
    assert values(warehouse.snapshot.read(), "pct_change", "ma5_signal") == [
        (None, "BEARISH")
    ]


def test_snapshot_built_from_silver_matches_reference_sql(spark, samples, tmp_path):
    site = Site.on(spark, samples / "sf0.001", tmp_path)
    site.run(queries.silver_to_gold)
    assert_same_rows(
        site.open().snapshot.read(), run_sql(site.input, sql.SYMBOL_SNAPSHOT)
    )


def test_staging_view_reflects_silver_rebuild(spark, tmp_path):
    site = Site(spark, tmp_path, stock_prices=[tick(1, "A", 0, 10)])
    assert values(site.run(queries.stage_ticks), "price", "trade_hour") == [(10, 11)]
    site.land(stock_prices=[tick(2, "A", 30, 20)])
    site.run(queries.bronze_to_silver)
    view_df = spark.table(f"{site.open().catalog_schema}.staged_ticks")
    assert values(view_df, "price", "trade_hour") == [(10, 11), (20, 12)]


def test_late_tick_merge_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, tmp_path, either_size
):
    rng, minutes_per_day = random.Random(5), 24 * 60
    minutes = [
        minute - days * minutes_per_day
        for days in range(5)
        for minute in range(0, 60, 2)
    ]
    existing = [
        tick(100 + n, "A", minute, rng.randint(1, 99))
        for n, minute in enumerate(minutes)
    ]
    existing += [
        tick(900 + days, "SPARSE", -days * minutes_per_day, 5 + days)
        for days in range(5)
    ]
    incoming = [
        tick(1000, "A", 55 - 2 * minutes_per_day, 500),
        tick(1, "A", 4 - 2 * minutes_per_day, 600),
        tick(1001, "A", -4 * minutes_per_day, 700),
        tick(2, "A", -3 * minutes_per_day, 800, volume=0),
        tick(1002, "SPARSE", 1, 9),
        tick(1003, "NEW", 0, 1),
    ]
    site = Site(spark, tmp_path, stock_prices=existing)
    old_files = set(site.run(queries.bronze_to_silver).inputFiles())

    def merge():
        table = site.open().silver
        silver.merge_into_silver(table, make_df(spark, BRONZE, incoming), NOW)
        return table

    with crash_before_commit("stock_prices_silver"):
        merge()
    merged_table = merge()
    version = merged_table.version
    assert_same_rows(
        merged_table.read(),
        silver.build_silver(make_df(spark, BRONZE, existing + incoming), NOW),
    )
    unchanged_partitions = {
        Path(file).parent.name
        for file in old_files & set(merged_table.read().inputFiles())
    }
    assert unchanged_partitions == {
        "part=2025-03-10",
        "part=2025-03-11",
        "part=2025-03-14",
    }
    assert merge().version == version


def test_incremental_silver_merge_is_idempotent(spark, samples, tmp_path):
    site = Site.on(spark, samples / "sf0.001", tmp_path)
    site.run(queries.incremental_silver_merge)
    version = site.open().silver.version
    assert_same_rows(
        site.run(queries.incremental_silver_merge),
        run_sql(site.input, sql.MERGED_SILVER),
    )
    assert site.open().silver.version == version


def test_purge_retains_rows_at_cutoff_null_timestamps_and_model_scores(spark, tmp_path):
    timestamps = [ago(days=3, microseconds=1), ago(days=3), None]
    ticks = [
        tick(row_id, "A", row_id, 1, ingested_at=ts)
        for row_id, ts in enumerate(timestamps)
    ]
    ticks.append(tick(3, "A", 0, 1, event_time=ago(days=4), ingested_at=NOW))
    scores = [
        {"id": row_id, "scorer": name, "analyzed_at": ago(days=31)}
        for row_id, name in enumerate(["lexicon", "model"])
    ]
    site = Site(spark, tmp_path, stock_prices=ticks, sentiment_scores=scores)

    with crash_before_commit("stock_prices"):
        jobs.purge_expired(site.open())
    assert jobs.purge_expired(site.open()) == {"silver": 0, "bronze": 1, "sentiment": 1}
    assert jobs.purge_expired(site.open()) == {"silver": 0, "bronze": 0, "sentiment": 0}
    warehouse = site.open()
    retained_ids = [
        values(table.read(), "id")
        for table in (warehouse.bronze, warehouse.silver, warehouse.scores)
    ]
    assert retained_ids == [[1, 2, 3], [0, 1, 2], [1]]


@pytest.mark.parametrize("copies", [1, 400])
def test_initial_silver_purge_skips_enriching_most_expired_ticks(
    spark, tmp_path, either_size, copies
):
    def make_keys_near_cutoff(symbol, minute_offsets):
        return [(symbol, ago(days=3, minutes=-offset)) for offset in minute_offsets]

    keys = make_keys_near_cutoff(
        "A", [*range(-2000, 30), *[-3] * copies]
    ) + make_keys_near_cutoff("B", [-2, -1, -1, 0, 1])
    keys += [
        *make_keys_near_cutoff("C", [-1]),
        *make_keys_near_cutoff(None, [-1, 1]),
        ("A", None),
        ("B", None),
    ]
    ticks = [
        tick(row_id, symbol, 0, row_id % 13, event_time=ts)
        for row_id, (symbol, ts) in enumerate(keys)
    ]
    site = Site(spark, tmp_path, stock_prices=ticks[::-1])
    silver_df = spark.createDataFrame(site.open().silver.read().toArrow())
    retained_df = silver_df.filter(
        silver_df.event_time.isNull() | (silver_df.event_time >= ago(days=3))
    )

    with mock.patch.object(
        silver, "enrich_ticks", wraps=silver.enrich_ticks
    ) as enrich_spy:
        assert (
            jobs.purge_expired(site.open())["silver"]
            == silver_df.count() - retained_df.count()
        )
    assert_same_rows(site.open().silver.read(), retained_df)
    assert enrich_spy.call_args.args[0].count() < len(ticks) / 2


@pytest.mark.parametrize(("ages", "expired"), [([], 0), ([0, 1], 0), ([4, 5, 5], 2)])
def test_initial_silver_purge_handles_no_rows_or_all_rows_expired(
    spark, tmp_path, ages, expired
):
    site = Site(
        spark,
        tmp_path,
        stock_prices=[
            tick(row_id, "A", -days * 24 * 60, 1) for row_id, days in enumerate(ages)
        ],
    )
    assert jobs.purge_expired(site.open())["silver"] == expired
    assert site.open().silver.read().count() == len(set(ages)) - expired


def test_merge_finds_adjacent_ticks_across_large_time_gaps(spark, tmp_path):
    existing = [
        tick(row_id, "A", -days * 24 * 60, 1 + row_id)
        for row_id, days in enumerate([400, 30, 0, -100])
    ]
    site = Site(spark, tmp_path, stock_prices=existing)
    new_tick = tick(9, "A", 1, 7)
    silver.merge_into_silver(
        site.open().silver, make_df(spark, BRONZE, [new_tick]), NOW
    )
    assert_same_rows(
        site.open().silver.read(),
        silver.build_silver(make_df(spark, BRONZE, [*existing, new_tick]), NOW),
    )


def test_expired_partitions_are_dropped_without_scanning_and_reported_as_reclaimable(
    spark, tmp_path
):
    site = Site(
        spark,
        tmp_path,
        stock_prices=[tick(days, "A", -days * 24 * 60, 1) for days in (0, 3, 5, 6)],
    )
    site.run(queries.bronze_to_silver)
    for file in site.output.glob("stock_prices_silver/*/part=2025-03-0*/*.parquet"):
        # Deliberately corrupt the data pages but keep the Parquet footer, so reading any row would fail.
        data = file.read_bytes()
        footer_size = 8 + int.from_bytes(data[-8:-4], "little")
        file.write_bytes(
            data[:4] + bytes(len(data) - footer_size - 4) + data[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    assert jobs.purge_expired(site.open())["silver"] == 3
    [usage] = records(
        site.run(queries.storage_report).filter("table_name = 'stock_prices_silver'")
    )
    assert (
        usage["row_count"],
        usage["live_folders"],
        len(usage["superseded_folders"]),
    ) == (1, 1, 3)
    assert usage["superseded_bytes"] > 2 * usage["live_bytes"]
