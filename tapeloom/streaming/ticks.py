"""Micro-batch handlers that apply ticks and tick messages to the target tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.times import timestamp_literal, utc_date
from tapeloom.market import gold, messages
from tapeloom.market.silver import (
    TICK_KEY,
    build_silver,
    clean_ticks,
    compute_silver_changes,
)
from tapeloom.sources import schemas
from tapeloom.sources.logs import with_new_ids
from tapeloom.sources.ranges import Extent
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec, Table, by_day
from tapeloom.streaming.batches import MicroBatch

_TICK_SCHEMA = {
    "symbol": "string",
    "event_time": "timestamp",
    "id": "bigint",
    "price": schemas.MONEY,
    "volume": "bigint",
}
_DAILY_KEYS = ["symbol", "date"]
# Column name -> (expression for a single tick, expression that merges partial aggregates).
_DAILY_AGGREGATES = {
    "open": ("price", "min_by(open, first_time)"),
    "high": ("high", "max(high)"),
    "low": ("low", "min(low)"),
    "close": ("price", "max_by(close, last_time)"),
    "total_volume": ("volume", "sum(total_volume)"),
    "tick_count": ("1L", "sum(tick_count)"),
    "first_time": ("event_time", "min(first_time)"),
    "last_time": ("event_time", "max(last_time)"),
}

REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    {
        "msg_offset": "bigint",
        "msg_key": "string",
        "msg_value": "string",
        "reason": "string",
    },
)
UNIQUE_TICKS = TableSpec("live_unique_ticks", _TICK_SCHEMA, by_day("event_time"))
LIVE_SILVER = TableSpec(
    "live_silver", {**schemas.SILVER, "revision": "bigint"}, by_day("event_time")
)
LIVE_DAILY = TableSpec(
    "live_daily_metrics",
    {**schemas.DAILY_TOTALS, "first_time": "timestamp", "last_time": "timestamp"},
    "date",
)
LIVE_DAILY_TICKS = TableSpec(
    "live_daily_ticks",
    {**_TICK_SCHEMA, "high": schemas.MONEY, "low": schemas.MONEY},
    by_day("event_time"),
)
LIVE_SNAPSHOT = TableSpec(
    "live_snapshot",
    {**schemas.LATEST_TICK, "recent": f"array<struct<{schemas.to_ddl(_TICK_SCHEMA)}>>"},
    "pmod(xxhash64(symbol), 16)",
)


def ingest(batch: MicroBatch, bronze: Table, rejects: Table, as_of: datetime) -> None:
    """Append valid decoded ticks to ``bronze``, assigning ids in offset order, and invalid messages to ``rejects``."""
    if not batch.is_in(bronze):
        ticks = with_new_ids(
            messages.get_accepted_ticks(batch.rows), bronze, ["msg_offset"]
        )
        bronze.append(
            ticks.withColumn("ingested_at", timestamp_literal(as_of)), batch.notes
        )
    if not batch.is_in(rejects):
        rejects.append(messages.rejected_messages(batch.rows), batch.notes)
    bronze.compact()
    rejects.compact()


def append_new_ticks(ticks: DataFrame, target: Table) -> None:
    """Append the cleaned ticks whose (symbol, event_time) key is not already in the target table."""
    target.append(
        _with_stored_ids(clean_ticks(ticks), ticks, target).filter("_stored_id IS NULL")
    )
    target.compact()


def append_silver_revisions(ticks: DataFrame, target: Table, as_of: datetime) -> None:
    """Append new and corrected silver rows as a new revision, so that late ticks do not require a rewrite."""
    changes = (
        compute_silver_changes(target, ticks, as_of)
        if target.exists
        else build_silver(ticks, as_of)
    )
    if changes is not None:
        target.append(changes.withColumn("revision", F.lit(target.version.number)))
        target.compact()


def update_daily_totals(batch: MicroBatch, tick_log: Table, target: Table) -> None:
    """Merge a batch's new ticks into the daily aggregates and append them to ``tick_log``.

    Ticks are retained because a duplicate with a lower id supersedes an already aggregated tick, and a high or low
    cannot be retracted. In that case, only the affected symbol and date is recomputed.
    """
    ticks = _with_stored_ids(clean_ticks(batch.rows), batch.rows, tick_log).withColumn(
        "date", utc_date("event_time")
    )
    updates = materialize(ticks.filter("_stored_id IS NULL OR id < _stored_id"))
    partitions = target.partitions_of(updates)
    if partitions and not batch.is_in(target):
        target.rewrite(
            partitions,
            lambda existing: _merge_daily_totals(existing, updates, tick_log),
            batch.notes,
        )
    tick_log.append(updates)
    tick_log.compact()


def update_snapshot(ticks: DataFrame, snapshot: Table) -> None:
    """Merge ticks into the snapshot, retaining the latest 20 per symbol so that moving averages include late ticks."""
    incoming = materialize(gold.get_recent_ticks(ticks).select(*_TICK_SCHEMA))
    symbols = incoming.select("symbol")
    recent_agg = F.expr(f"collect_list(struct({', '.join(_TICK_SCHEMA)})) AS recent")

    def merge_snapshot(existing: DataFrame) -> DataFrame:
        history = existing.join(symbols, "symbol", "left_semi").selectExpr(
            "inline(recent)"
        )
        updated = gold.build_snapshot_from_recent_ticks(
            gold.get_recent_ticks(history.unionByName(incoming)), recent_agg
        )
        return existing.join(symbols, "symbol", "left_anti").unionByName(updated)

    if buckets := snapshot.partitions_of(incoming):
        snapshot.rewrite(buckets, merge_snapshot)


def _with_stored_ids(clean_df: DataFrame, batch: DataFrame, table: Table) -> DataFrame:
    """Add ``_stored_id``: the table's lowest id for each tick's (symbol, event_time) key, or null if there is none."""
    extent = Extent.of(batch) if table.exists else None
    if extent is None:
        return clean_df.selectExpr("*", "bigint(NULL) AS _stored_id")
    return clean_df.join(
        extent.read(table).groupBy(*TICK_KEY).agg(F.expr("min(id) AS _stored_id")),
        TICK_KEY,
        "left",
    )


def _merge_daily_totals(
    existing: DataFrame, updates: DataFrame, tick_log: Table
) -> DataFrame:
    partials = existing.unionByName(_ticks_to_totals(updates))
    replacements = updates.filter("_stored_id IS NOT NULL")
    extent = Extent.of(replacements) if tick_log.exists else None
    if extent is not None:
        stale_keys = replacements.select(*_DAILY_KEYS).distinct()
        one_day = timedelta(days=1)
        ticks = extent.read(tick_log, one_day, one_day).unionByName(
            updates, allowMissingColumns=True
        )
        recomputed = _ticks_to_totals(
            clean_ticks(ticks.select(*tick_log.layout.columns))
        ).join(stale_keys, _DAILY_KEYS, "left_semi")
        partials = partials.join(stale_keys, _DAILY_KEYS, "left_anti").unionByName(
            recomputed
        )
    return partials.groupBy(*_DAILY_KEYS).agg(
        *(
            F.expr(f"{merge_expr} AS {name}")
            for name, (_, merge_expr) in _DAILY_AGGREGATES.items()
        )
    )


def _ticks_to_totals(ticks: DataFrame) -> DataFrame:
    partial_columns = [
        F.expr(f"{tick_expr} AS {name}")
        for name, (tick_expr, _) in _DAILY_AGGREGATES.items()
    ]
    return ticks.select(
        "symbol", utc_date("event_time").alias("date"), *partial_columns
    )
