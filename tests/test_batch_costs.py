"""Tests that the I/O of a small batch does not grow with the size of the stored history."""

import json
from unittest import mock

import pytest

from tapeloom.market.queries import incremental_silver_merge
from tapeloom.sources import table
from tapeloom.sources.table import Table
from tapeloom.streaming import queries
from tests.helpers import Site, ago, tick, values

MINUTES_PER_DAY = 24 * 60


def as_message(row: dict) -> dict:
    fields = {name: row[name] for name in ("symbol", "price", "volume")}
    return {
        "msg_offset": row["id"],
        "msg_value": json.dumps(
            {**fields, "event_time": row["event_time"].isoformat()}
        ),
    }


def measure_single_tick_io(
    spark, base_dir, query, history_days: int
) -> tuple[int, int]:
    """Return (rows read, rows written) for a single-tick batch, counting all rows in each opened folder as read."""
    minutes = [
        minute - day * MINUTES_PER_DAY
        for day in range(history_days)
        for minute in range(30)
    ]
    history = [tick(id, "A", minute, 1 + id % 7) for id, minute in enumerate(minutes)]
    site = Site(
        spark,
        base_dir,
        stock_prices=history,
        tick_messages=list(map(as_message, history)),
    )
    forecasts = [
        (day, "A", 1, 2, ago(days=day, hours=11)) for day in range(history_days)
    ]
    site.open().forecasts.append(
        spark.createDataFrame(
            forecasts,
            ["id", "symbol", "current_price", "predicted_price", "predicted_at"],
        )
    )
    site.run(query)
    late_tick = tick(9999, "A", 25.5, 3)
    site.land(stock_prices=[late_tick], tick_messages=[as_message(late_tick)])

    original_read = Table._read
    original_write = Table._write
    read_dfs = []
    write_counts = []
    with (
        mock.patch.object(
            Table,
            "_read",
            lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
        ),
        mock.patch.object(
            Table,
            "_write",
            lambda *args: write_counts.append(original_write(*args))
            or write_counts[-1],
        ),
    ):
        site.run(query)
    # Exclude the last read, which returns the job's result.
    return sum(df.count() for df in read_dfs[:-1]), sum(write_counts)


@pytest.mark.parametrize(
    "query",
    [
        incremental_silver_merge,
        queries.stream_moving_averages,
        queries.stream_daily_metrics,
        queries.stream_dedupe_ticks,
        queries.stream_live_snapshot,
        queries.stream_forecast_outcomes,
    ],
    ids=lambda query: query.__name__,
)
def test_single_tick_io_is_independent_of_history_size(spark, tmp_path, query):
    short_history_io, long_history_io = (
        measure_single_tick_io(spark, tmp_path / str(days), query, days)
        for days in (5, 50)
    )
    assert long_history_io == short_history_io
    # The merge rewrites the entire day of a late-arriving tick. Streaming jobs write only the changed rows.
    assert long_history_io[1] <= (31 if query is incremental_silver_merge else 5)


def test_ingestion_compacts_only_its_own_small_folders_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MOST_FOLDERS", 1)
    site = Site(spark, tmp_path, stock_prices=[tick(1, "OLD", 0, 1)])
    for id in range(4):
        site.land(tick_messages=[as_message(tick(id, "A", id, 1))])
    site.run(
        queries.ingest_ticks_stream,
        source=site.open().landed_stream("tick_messages", files_per_batch=1),
    )
    bronze = site.open().bronze
    external_folder, *managed_folders = bronze.version.folders
    assert external_folder.endswith("in/stock_prices.parquet")
    assert len(managed_folders) == 2 and all(
        "/merged-" in folder for folder in managed_folders
    )
    assert len(bronze.unused_folders()) == 4 and all(
        "/change-" in folder for folder in bronze.unused_folders()
    )
    assert values(bronze.read(), "id") == [1, 2, 3, 4, 5]
