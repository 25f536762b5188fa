"""Entry points for the quality checks. ``run`` options are passed to :class:`~tapeloom.warehouse.Warehouse`."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapeloom.functions.times import utc_date
from tapeloom.market import jobs, watchlist
from tapeloom.quality import assertions, checks, coverage, report
from tapeloom.sources.schemas import STOCK_PRICES
from tapeloom.sources.scratch import materialize
from tapeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# Placeholder values that users enter when a company's sector is unknown.
PLACEHOLDER_SECTORS = ("N/A", "unknown", "TBD", "")


def mart_checks(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Run the 14 nightly assertions on the marts, building the marts first if needed."""
    lake = Warehouse(spark, input_dir, **run)
    if not (lake.performance.is_written and lake.symbol_stats.is_written):
        jobs.rebuild_marts(lake)
    return assertions.check_marts(lake).to_frame(spark)


def mart_gate_figures(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Return the metrics for the marts' recency and row-count checks, building the marts first if needed."""
    lake = Warehouse(spark, input_dir, **run)
    if not lake.performance.is_written:
        jobs.rebuild_marts(lake)
    return assertions.compute_gate_metrics(
        lake.daily_summary.read(), lake.performance.read(), lake.as_of
    )


def mart_violations(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """List the performance rows that violate the mart value rules."""
    return assertions.find_mart_violations(
        Warehouse(spark, input_dir, **run).performance.read()
    )


def quality_report(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Report counts and the latest rows of every layer and log, in 13 sections."""
    return report.quality_report(Warehouse(spark, input_dir, **run))


def calendar_coverage(
    spark: SparkSession,
    input_dir: str,
    start: date = date(2024, 12, 1),
    end: date = date(2025, 3, 15),
    period: str = "day",
    **run,
) -> DataFrame:
    """Show which periods from ``start`` up to ``end`` are missing or incomplete in the daily summary."""
    lake = Warehouse(spark, input_dir, **run)
    return coverage.calendar_coverage(
        lake.daily_summary.read(), lake.watchlist.read(), start, end, period
    )


def check_accepted_range(
    spark: SparkSession,
    input_dir: str,
    min_price: float | None = 0,
    max_price: float | None = 1000,
    **run,
) -> DataFrame:
    """Find ticks priced out of range, once with inclusive bounds and once with exclusive bounds."""
    ticks = _read_bronze(spark, input_dir, run).select("id", "symbol", "price")
    inclusive_violations = checks.accepted_range(
        ticks, "price", min_price, max_price
    ).selectExpr("true AS inclusive", "*")
    exclusive_violations = checks.accepted_range(
        ticks, "price", min_price, max_price, inclusive=False
    ).selectExpr("false AS inclusive", "*")
    return inclusive_violations.unionByName(exclusive_violations)


def check_expression(
    spark: SparkSession,
    input_dir: str,
    condition: str = "low <= price AND price <= high",
    where: str = "volume > 0",
    **run,
) -> DataFrame:
    """Find ticks for which a condition is false; by default, traded ticks priced outside their low-high range."""
    violations = checks.expression_is_true(
        _read_bronze(spark, input_dir, run), condition, where
    )
    return violations.select("id", "symbol", "price", "low", "high")


def check_not_null(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find ticks with a null ingestion timestamp, which the retention cleanup would never purge."""
    return checks.not_null(_read_bronze(spark, input_dir, run), "ingested_at").select(
        "id", "symbol", "event_time"
    )


def check_unique(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find headlines with duplicate model scores, which are overweighted in the sentiment summary."""
    return checks.unique(
        Warehouse(spark, input_dir, **run).scores.read().filter("scorer = 'model'"),
        "sentiment_id",
    )


def check_at_least_one(
    spark: SparkSession, input_dir: str, column: str = "high", **run
) -> DataFrame:
    """Find (symbol, date) groups in which a column is entirely null."""
    return checks.at_least_one(
        _read_bronze(spark, input_dir, run),
        column,
        ["symbol", utc_date("event_time").alias("date")],
    )


def check_not_constant(
    spark: SparkSession, input_dir: str, column: str = "open", **run
) -> DataFrame:
    """Find (symbol, date) groups in which a column is constant, indicating a stale feed."""
    return checks.not_constant(
        _read_bronze(spark, input_dir, run),
        column,
        ["symbol", utc_date("event_time").alias("date")],
    )


def check_not_null_proportion(
    spark: SparkSession,
    input_dir: str,
    column: str = "open",
    at_least: float = 0.99,
    **run,
) -> DataFrame:
    """Find symbols for which a tick column's non-null proportion is below ``at_least``."""
    return checks.not_null_proportion(
        _read_bronze(spark, input_dir, run), column, at_least, group_by=["symbol"]
    )


def check_not_accepted_values(
    spark: SparkSession,
    input_dir: str,
    forbidden: Sequence[str] = PLACEHOLDER_SECTORS,
    **run,
) -> DataFrame:
    """Find placeholder values among the watchlist's sectors."""
    return checks.not_accepted_values(
        Warehouse(spark, input_dir, **run).watchlist.read(), "sector", forbidden
    )


def check_not_empty_string(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find empty or blank strings in watchlist requests."""
    requests = Warehouse(spark, input_dir, **run).landed("watchlist_requests")
    violations = checks.not_empty_string(requests, list(watchlist.MAX_FIELD_LENGTHS))
    return violations.select("request_id", "column_name", "empty_untrimmed")


def check_recency(
    spark: SparkSession,
    input_dir: str,
    period: str = "day",
    num_periods: int = 1,
    **run,
) -> DataFrame:
    """Find symbols whose latest tick is more than ``num_periods`` periods old."""
    lake = Warehouse(spark, input_dir, **run)
    return checks.recency(
        lake.bronze.read(),
        "event_time",
        period,
        num_periods,
        lake.as_of,
        group_by=["symbol"],
    )


def check_unique_combination(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find duplicate (symbol, event_time) keys in bronze."""
    return checks.unique_combination(
        _read_bronze(spark, input_dir, run), ["symbol", "event_time"]
    )


def check_sequential_values(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find gaps in the bronze ID sequence, which indicate lost batches."""
    gaps = checks.sequential_values(_read_bronze(spark, input_dir, run), "id")
    return gaps.selectExpr("id", "previous_id", "id - previous_id - 1 AS missing")


def check_exclusive_ranges(
    spark: SparkSession,
    input_dir: str,
    gaps: str = "allowed",
    zero_length: bool = False,
    **run,
) -> DataFrame:
    """Find forecasts whose prediction-to-evaluation interval is invalid or overlaps the symbol's next interval."""
    forecasts = Warehouse(spark, input_dir, **run).forecasts.read()
    intervals = forecasts.filter("evaluated_at IS NOT NULL").select(
        "id", "symbol", "predicted_at", "evaluated_at"
    )
    return checks.exclusive_ranges(
        intervals, "predicted_at", "evaluated_at", ["symbol"], gaps, zero_length, ["id"]
    )


def check_relationships(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find ticks with a positive price whose symbol has no active watchlist entry."""
    lake = Warehouse(spark, input_dir, **run)
    ticks = lake.bronze.read().filter("price > 0").select("id", "symbol", "event_time")
    return checks.relationships(
        ticks, "symbol", watchlist.get_active_symbols(lake.watchlist.read()), "symbol"
    )


def check_cardinality_equality(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find symbols whose row counts differ between the forecast log and the direction log."""
    lake = Warehouse(spark, input_dir, **run)
    return checks.cardinality_equality(
        lake.forecasts.read(), "symbol", lake.direction_calls.read(), "symbol"
    )


def check_row_counts(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Compare model and lexicon score counts per symbol, and log the failure counts of both row-count checks."""
    scores = (
        Warehouse(spark, input_dir, **run).scores.read().filter("symbol IS NOT NULL")
    )
    counts = checks.compare_row_counts(
        scores.filter("scorer = 'model'"),
        scores.filter("scorer = 'lexicon'"),
        ["symbol"],
    )
    counts = materialize(counts)
    log.info("row count failures: %s", checks.count_row_count_failures(counts))
    return counts


def check_equality(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Find headlines scored by only one of the two scorers, and log the failure count."""
    scores = Warehouse(spark, input_dir, **run).scores.read()
    scorer_dfs = scores.filter("scorer = 'lexicon'"), scores.filter("scorer = 'model'")
    differences = materialize(checks.equality(*scorer_dfs, ["symbol", "headline"]))
    log.info("equality failures: %d", checks.count_equality_failures(differences))
    return differences


def _read_bronze(spark: SparkSession, input_dir: str, run: dict) -> DataFrame:
    return Warehouse(spark, input_dir, **run).bronze.read()
