"""Jobs that maintain the price tables and the watchlist, and log and return their results."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.times import timestamp_literal
from tapeloom.market import bars, gold, marts, messages, silver, watchlist
from tapeloom.sources import schemas
from tapeloom.sources.jdbc import Database
from tapeloom.sources.logs import with_new_ids
from tapeloom.sources.ranges import MICROSECOND, get_partition_starts
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec, Table
from tapeloom.sources.topics import Topic
from tapeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_VIOLATIONS = TableSpec(
    "daily_load_violations",
    {
        "date": "date",
        "symbol": "string",
        "rule": "string",
        **dict.fromkeys(["close", "high", "low"], schemas.MONEY),
        "volume": "bigint",
        "daily_return": schemas.WIDE_PERCENT,
    },
)
REJECTED_REQUESTS = TableSpec(
    "refused_watchlist_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        **dict.fromkeys(["request_type", "symbol", "reason"], "string"),
    },
)


class EmptyBatchError(RuntimeError):
    """Raised when no usable daily bars were fetched on the requested load date."""


@dataclass(frozen=True)
class SilverReport:
    """Row counts from a silver rebuild."""

    rows_read: int
    rows_removed: int
    rows_written: int


@dataclass(frozen=True)
class LoadReport:
    """Daily load results: record counts per loaded date, and violation counts per rule for each rejected date."""

    loaded: dict[date, int]
    rejected: dict[date, dict[str, int]]


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention in days for a table partitioned on ``time_column``, optionally limited to rows matching ``applies_to``.

    If the table is not materialized yet, ``derive_since(cutoff)`` returns the retained rows and the expired row count.
    """

    table: Table
    time_column: str
    days: int
    period: timedelta = timedelta(days=1)
    applies_to: str | None = None
    derive_since: Callable[[datetime], tuple[DataFrame, int]] | None = None

    def purge(self, as_of: datetime) -> int:
        """Drop fully expired partitions, scanning only those that span the cutoff or need the ``applies_to`` filter."""
        cutoff = as_of - timedelta(days=self.days)
        if self.derive_since and not self.table.is_written:
            retained_rows, expired_count = self.derive_since(cutoff)
            self.table.replace(retained_rows)
            return expired_count
        cutoff_micros = (
            cutoff - datetime.fromtimestamp(0, timezone.utc)
        ) // MICROSECOND
        candidate_partitions = {
            partition: start
            for partition, start in get_partition_starts(self.table).items()
            if start < cutoff_micros
        }
        expired_partitions = [
            partition
            for partition, start in candidate_partitions.items()
            if start + self.period // MICROSECOND <= cutoff_micros
        ]
        dropped_count = 0 if self.applies_to else self.table.drop(expired_partitions)
        is_expired = (F.col(self.time_column) < timestamp_literal(cutoff)) & F.expr(
            self.applies_to or "true"
        )
        return dropped_count + self.table.delete(is_expired, candidate_partitions)


def publish_ticks(
    lake: Warehouse, topic: Topic, fallback_symbols: Sequence[str] = ()
) -> DataFrame:
    """Publish each active symbol's latest minute bar as a tick, once per run timestamp, and return those messages.

    Uses ``fallback_symbols`` if the watchlist is missing or unreadable.
    """
    marker_path = f"_published/{lake.as_of:%Y%m%dT%H%M%S.%f}-{hashlib.sha1(repr(topic).encode()).hexdigest()}"
    if not lake.output.exists(marker_path):
        ticks = bars.bars_to_ticks(
            lake.landed("quote_bars"),
            get_symbols_to_poll(lake, fallback_symbols),
            lake.as_of,
        )
        receipt = topic.publish(
            messages.encode_ticks(ticks), lake.as_of, lake.run_name("publish_ticks")
        )
        lake.output.create_text(marker_path, receipt)
    published = messages.with_message_fields(
        topic.read(lake.spark, lake.output.read_text(marker_path))
    )
    return published.filter(F.col("event_time") == timestamp_literal(lake.as_of))


def rebuild_silver(lake: Warehouse) -> SilverReport:
    """Overwrite the silver table with cleaned, enriched bronze ticks."""
    bronze = lake.bronze.read()
    rows_read = bronze.count()
    rows_written = lake.silver.replace(
        silver.build_silver(
            bronze, lake.as_of, silver.build_tick_slicing(bronze, rows_read)
        )
    )
    report = SilverReport(
        rows_read=rows_read,
        rows_removed=rows_read - rows_written,
        rows_written=rows_written,
    )
    log.info("rebuilt silver: %s", report)
    return report


def merge_messages_into_silver(lake: Warehouse, decoded: DataFrame) -> None:
    """Merge accepted ticks into silver. New ticks get higher ids, so deduplication keeps the existing rows."""
    accepted = materialize(messages.get_accepted_ticks(decoded))
    new_ticks = with_new_ids(accepted, lake.silver, ["msg_offset"]).withColumn(
        "ingested_at", timestamp_literal(lake.as_of)
    )
    silver.merge_into_silver(lake.silver, materialize(new_ticks), lake.as_of)


def rebuild_gold(lake: Warehouse) -> dict[str, int]:
    """Rebuild the daily metrics and the snapshot from silver, and return the row count written to each."""
    ticks = lake.silver.read()
    rows_written = {
        "daily_metrics": lake.daily_metrics.replace(
            gold.daily_metrics(ticks, lake.as_of)
        ),
        "snapshot": lake.snapshot.replace(
            silver.with_audit_columns(gold.build_symbol_snapshot(ticks), lake.as_of)
        ),
    }
    log.info("rebuilt gold: %s", rows_written)
    return rows_written


def publish_staged_ticks(lake: Warehouse) -> DataFrame:
    """Publish the view ``staged_ticks`` over silver, with each tick's trade date and hour."""
    return lake.publish_view("staged_ticks", lake.silver, silver.STAGED_TICKS_QUERY)


def publish_staged_daily(lake: Warehouse) -> DataFrame:
    """Publish the view ``staged_daily`` over the daily summary, with each day's category."""
    return lake.publish_view(
        "staged_daily", lake.daily_summary, marts.STAGED_DAILY_QUERY
    )


def rebuild_marts(lake: Warehouse) -> dict[str, int]:
    """Rebuild both marts from the staged daily view, and return the row count written to each."""
    staged = publish_staged_daily(lake)
    rows_written = {
        "performance": lake.performance.replace(marts.stock_performance(staged)),
        "symbol_stats": lake.symbol_stats.replace(marts.symbol_stats(staged)),
    }
    log.info("rebuilt marts: %s", rows_written)
    return rows_written


def load_daily_summary(
    lake: Warehouse, run_date: date | None = None, fallback_symbols: Sequence[str] = ()
) -> LoadReport:
    """Upsert nightly batches of daily bars into the daily summary, optionally limited to ``run_date``.

    Any rule violation rejects the whole batch. Its violations remain in ``daily_load_violations`` until the batch is
    corrected.
    """
    symbols = get_symbols_to_poll(lake, fallback_symbols)
    records = materialize(
        bars.build_daily_records(lake.landed("quote_bars"), symbols, run_date)
    )
    report = _build_load_report(records)
    if run_date is not None and not report.loaded and not report.rejected:
        raise EmptyBatchError(f"no usable daily bars were fetched on {run_date}")
    violations_table = lake.table(LOAD_VIOLATIONS)
    is_other_date = ~F.col("date").isin([*report.loaded, *report.rejected])
    if report.rejected or violations_table.exists:
        violations_table.replace(
            violations_table.read()
            .filter(is_other_date)
            .unionByName(bars.validate_daily(records))
        )
    for batch_date, violation_counts in report.rejected.items():
        log.warning("rejected the daily batch of %s: %s", batch_date, violation_counts)
    if report.loaded or not lake.daily_summary.exists:
        accepted = records.filter(F.col("date").isin(list(report.loaded))).withColumn(
            "created_at", timestamp_literal(lake.as_of)
        )
        upsert = partial(bars.upsert_dates, dates=list(report.loaded))
        lake.daily_summary.merge(
            with_new_ids(accepted, lake.daily_summary, ["date", "symbol"]), upsert
        )
    log.info(
        "loaded %d daily records in %d batches",
        sum(report.loaded.values()),
        len(report.loaded),
    )
    return report


def get_retention_policies(lake: Warehouse) -> dict[str, RetentionPolicy]:
    """Return each table's retention policy. Silver comes first because it may still need to be derived from bronze."""

    def derive_silver_since(cutoff: datetime) -> tuple[DataFrame, int]:
        return silver.build_silver_since(lake.bronze.read(), cutoff, lake.as_of)

    return {
        "silver": RetentionPolicy(
            lake.silver, "event_time", 3, derive_since=derive_silver_since
        ),
        "bronze": RetentionPolicy(lake.bronze, "ingested_at", 3),
        "sentiment": RetentionPolicy(
            lake.scores, "analyzed_at", 30, timedelta(weeks=1), "scorer = 'lexicon'"
        ),
        "forecasts": RetentionPolicy(
            lake.forecasts, "predicted_at", 30, timedelta(weeks=1)
        ),
    }


def purge_expired(lake: Warehouse) -> dict[str, int]:
    """Delete expired rows and return the deleted count per table. Rows with a null timestamp never expire."""
    deleted_counts = {}
    for table_name, policy in get_retention_policies(lake).items():
        if not policy.table.exists:
            log.warning("there is no %s table to purge", table_name)
            continue
        deleted_counts[table_name] = policy.purge(lake.as_of)
    log.info("purged rows: %s", deleted_counts)
    return deleted_counts


def seed_watchlist(lake: Warehouse, requests: DataFrame) -> int:
    """Add missing preset symbols to the watchlist, creating it if needed, and return the number added."""
    entries = materialize(
        watchlist.build_seed_entries(lake.watchlist.read(), requests, lake.as_of)
    )
    added_count = lake.watchlist.append(
        with_new_ids(entries, lake.watchlist, ["symbol"])
    )
    log.info("seeded the watchlist with %d symbols", added_count)
    return added_count


def merge_watchlist(lake: Warehouse, requests: DataFrame) -> int:
    """Apply add and deactivate requests to the watchlist.

    Overwrites ``refused_watchlist_requests`` with the rejected requests and returns their count.
    """
    current_entries = lake.watchlist.read()
    rejected_count = lake.table(REJECTED_REQUESTS).replace(
        watchlist.get_rejected_requests(current_entries, requests)
    )
    merged_entries = materialize(watchlist.apply_requests(current_entries, requests))
    new_entries = with_new_ids(
        merged_entries.filter("id IS NULL").drop("id"),
        lake.watchlist,
        ["added_at", "symbol"],
    )
    symbol_count = lake.watchlist.replace(
        merged_entries.filter("id IS NOT NULL").unionByName(new_entries)
    )
    log.info(
        "the watchlist has %d symbols; %d requests were refused",
        symbol_count,
        rejected_count,
    )
    return rejected_count


def refresh_database_table(
    spark: SparkSession, database: Database, source: str, target: str
) -> None:
    """Reload the ``target`` table with valid ticks from ``source``, preserving its definition and dependent views."""
    database.replace_rows(
        target, silver.filter_valid_ticks(database.read(spark, source))
    )


def _build_load_report(records: DataFrame) -> LoadReport:
    violation_aggs = [
        F.expr(f"count_if({condition}) AS {rule}")
        for rule, condition in bars.LOAD_RULES.items()
    ]
    report = LoadReport({}, {})
    for batch in sorted(
        records.groupBy("date")
        .agg(F.expr("count(*) AS records"), *violation_aggs)
        .collect()
    ):
        violation_counts = {
            rule: batch[rule] for rule in bars.LOAD_RULES if batch[rule]
        }
        if violation_counts:
            report.rejected[batch.date] = violation_counts
        else:
            report.loaded[batch.date] = batch.records
    return report


def get_symbols_to_poll(lake: Warehouse, fallback_symbols: Sequence[str]) -> DataFrame:
    """Return the active symbols. If a fallback is given, read the watchlist eagerly to check whether it is needed."""
    if not fallback_symbols:
        return watchlist.get_active_symbols(lake.watchlist.read())
    try:
        if lake.watchlist.exists:
            return materialize(watchlist.get_active_symbols(lake.watchlist.read()))
        log.warning("there is no watchlist; using the fallback symbols")
    except (PySparkException, Py4JJavaError):
        log.warning(
            "the watchlist is unreadable; using the fallback symbols", exc_info=True
        )
    return schemas.create_local_dataframe(
        lake.spark, [(symbol,) for symbol in fallback_symbols], {"symbol": "string"}
    )
