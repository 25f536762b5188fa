"""Entry points for the market data jobs. ``run`` options are passed to :class:`~tapeloom.warehouse.Warehouse`."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tapeloom.market import bars, charts, gold, jobs, marts, messages, silver, watchlist
from tapeloom.operators.spreading import repartition_for_parallelism
from tapeloom.sources.schemas import TICK_FIGURES
from tapeloom.sources.topics import FolderTopic, Topic
from tapeloom.sources.usage import storage_usage
from tapeloom.streaming.batches import MicroBatch, run_stream
from tapeloom.warehouse import ALL_FILES, TOPIC_FOLDER, Warehouse


def publish_ticks(
    spark: SparkSession,
    input_dir: str,
    topic: Topic | None = None,
    fallback_symbols: Sequence[str] = (),
    **run,
) -> DataFrame:
    """Publish each active symbol's latest minute bar as a JSON tick and return this run's messages."""
    warehouse = Warehouse(spark, input_dir, **run)
    return jobs.publish_ticks(
        warehouse,
        topic or FolderTopic(warehouse.output.path_of(TOPIC_FOLDER)),
        fallback_symbols,
    )


def rejected_messages(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Return the tick messages rejected by ingestion, with the rejection reason, so they can be repaired."""
    warehouse = Warehouse(spark, input_dir, **run)
    return messages.rejected_messages(
        messages.decode_ticks(
            repartition_for_parallelism(warehouse.landed("tick_messages"))
        )
    )


def bronze_to_silver(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Rebuild silver: drop invalid and duplicate ticks, then add moving averages and price changes."""
    warehouse = Warehouse(spark, input_dir, **run)
    jobs.rebuild_silver(warehouse)
    return warehouse.silver.read().drop("msg_offset")


def incremental_silver_merge(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Merge ticks from unprocessed messages into silver, updating only the affected rows."""
    warehouse = Warehouse(spark, input_dir, **run)
    if not warehouse.silver.is_written:
        jobs.rebuild_silver(warehouse)

    def merge_batch(batch: MicroBatch) -> None:
        jobs.merge_messages_into_silver(warehouse, batch.rows)

    # The stream's checkpoint tracks the files processed by earlier merges.
    run_stream(
        warehouse,
        "silver_merge",
        warehouse.landed_stream("tick_messages", ALL_FILES),
        merge_batch,
        parse=messages.decode_ticks,
    )
    columns = [
        *silver.TICK_KEY,
        "price",
        "volume",
        *TICK_FIGURES,
        "msg_offset IS NOT NULL AS is_new",
    ]
    return warehouse.silver.read().selectExpr(*columns)


def stage_ticks(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Publish silver as a view for analysts, with each tick's trade date and hour."""
    return jobs.publish_staged_ticks(Warehouse(spark, input_dir, **run))


def silver_to_gold(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Rebuild both gold tables from silver and return the daily metrics."""
    warehouse = Warehouse(spark, input_dir, **run)
    if not warehouse.silver.is_written:
        jobs.rebuild_silver(warehouse)
    jobs.rebuild_gold(warehouse)
    return warehouse.daily_metrics.read()


def gold_symbol_snapshot(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Rebuild only the snapshot table: each symbol's latest clean tick, moving averages and signal."""
    warehouse = Warehouse(spark, input_dir, **run)
    warehouse.snapshot.replace(
        silver.with_audit_columns(
            gold.build_snapshot_from_ticks(warehouse.ticks()), warehouse.as_of
        )
    )
    return warehouse.snapshot.read()


def layer_counts(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Count the rows in each layer and the rows dropped during cleaning."""
    return gold.layer_counts(Warehouse(spark, input_dir, **run).bronze.read())


def signal_hit_rate(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Measure how often the moving-average signal predicted the direction of the next tick."""
    return gold.signal_hit_rate(Warehouse(spark, input_dir, **run).ticks())


def reconcile_daily_lineages(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Reconcile daily closes aggregated from ticks against the separately fetched daily summary."""
    warehouse = Warehouse(spark, input_dir, **run)
    return gold.reconcile_daily_lineages(
        gold.aggregate_daily_ohlcv(silver.clean_ticks(warehouse.ticks())),
        warehouse.daily_summary.read(),
    )


def retention_cleanup(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Purge expired ticks, lexicon scores and forecasts, and return the retained rows."""
    warehouse = Warehouse(spark, input_dir, **run)
    jobs.purge_expired(warehouse)
    retained_dfs = [
        policy.table.read().selectExpr(
            f"'{name}' AS table_name", "id", f"{policy.time_column} AS row_time"
        )
        for name, policy in jobs.get_retention_policies(warehouse).items()
    ]
    return reduce(DataFrame.unionByName, retained_dfs)


def storage_report(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Report each table's row count and size in bytes, and the superseded directories that can be reclaimed."""
    return storage_usage(Warehouse(spark, input_dir, **run))


def deduplicate_bars(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Deduplicate the landed bars, keeping the latest fetch of each."""
    return bars.latest_fetches(Warehouse(spark, input_dir, **run).landed("quote_bars"))


def validate_daily(
    spark: SparkSession, input_dir: str, run_date: date | None = None, **run
) -> DataFrame:
    """Return all validation rule violations in the nightly batches of daily bars, without loading them."""
    warehouse = Warehouse(spark, input_dir, **run)
    symbols = watchlist.get_active_symbols(warehouse.watchlist.read())
    return bars.validate_daily(
        bars.build_daily_records(warehouse.landed("quote_bars"), symbols, run_date)
    )


def daily_summary_load(
    spark: SparkSession, input_dir: str, run_date: date | None = None, **run
) -> DataFrame:
    """Validate the nightly batches of daily bars, upsert the valid batches, and return the daily summary."""
    warehouse = Warehouse(spark, input_dir, **run)
    jobs.load_daily_summary(warehouse, run_date)
    return warehouse.daily_summary.read().drop("id")


def stage_daily(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Publish the daily summary as a view for analysts, with each day's category."""
    return jobs.publish_staged_daily(Warehouse(spark, input_dir, **run))


def stock_performance(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Rebuild both marts and return each day's category, cumulative return, trend and rank."""
    warehouse = Warehouse(spark, input_dir, **run)
    jobs.rebuild_marts(warehouse)
    return warehouse.performance.read()


def symbol_stats(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Rebuild only the statistics mart, which summarises daily returns per symbol."""
    warehouse = Warehouse(spark, input_dir, **run)
    warehouse.symbol_stats.replace(marts.symbol_stats(warehouse.daily_summary.read()))
    return warehouse.symbol_stats.read()


def daily_leaderboard(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Rank each day's symbols by return, with formatted values and flags for the best and worst performers."""
    return marts.build_daily_leaderboard(
        Warehouse(spark, input_dir, **run).daily_summary.read()
    )


def best_and_worst_symbols(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Return each day's best- and worst-performing symbols for the daily report footer."""
    return marts.get_best_and_worst_performers(
        Warehouse(spark, input_dir, **run).daily_summary.read()
    )


def intraday_bars(
    spark: SparkSession, input_dir: str, minutes: int = 15, **run
) -> DataFrame:
    """Resample clean ticks into bars of length ``minutes``, with the volume-weighted average price (VWAP)."""
    return charts.resample_intraday_bars(
        Warehouse(spark, input_dir, **run).ticks(), minutes
    )


def max_drawdown(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Compute each symbol's maximum drawdown from its daily closes."""
    return charts.max_drawdown(Warehouse(spark, input_dir, **run).daily_summary.read())


def active_symbols(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """List the active symbols with company and sector, in symbol order."""
    return watchlist.list_active(Warehouse(spark, input_dir, **run).watchlist.read())


def seed_watchlist(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Insert any missing preset symbols and return the watchlist."""
    warehouse = Warehouse(spark, input_dir, **run)
    jobs.seed_watchlist(warehouse, warehouse.landed("watchlist_requests"))
    return warehouse.watchlist.read().drop("id")


def watchlist_merge(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Apply add and deactivate requests in order and return the watchlist."""
    warehouse = Warehouse(spark, input_dir, **run)
    jobs.merge_watchlist(warehouse, warehouse.landed("watchlist_requests"))
    return warehouse.watchlist.read().drop("id")


def refused_watchlist_requests(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Return the requests a merge would reject, with the rejection reason, without modifying the watchlist."""
    warehouse = Warehouse(spark, input_dir, **run)
    return watchlist.get_rejected_requests(
        warehouse.watchlist.read(), warehouse.landed("watchlist_requests")
    )
