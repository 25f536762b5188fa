"""Gold layer: daily tick aggregates, per-symbol snapshots and reconciliation metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom import settings
from tapeloom.functions.arithmetic import percent_change, rounded_mean, rounded_stddev
from tapeloom.functions.times import utc_date
from tapeloom.market.silver import (
    AVERAGE_SIZES,
    IS_VALID,
    LOOKBACK,
    TICK_KEY,
    enrich_ticks,
    with_audit_columns,
)
from tapeloom.operators.spreading import estimate_size_bytes
from tapeloom.sources.schemas import LATEST_TICK

MA5_SIGNAL_EXPR = "IF(price > ma5, 'BULLISH', 'BEARISH') AS ma5_signal"

_IDS_PER_TASK = 2**20
_DAILY_AGGREGATES = (
    "min_by(price, event_time) AS open",
    "max(high) AS high",
    "min(low) AS low",
    "max_by(price, event_time) AS close",
    "sum(volume) AS total_volume",
    "count(*) AS tick_count",
)


def aggregate_daily_ohlcv(cleaned_ticks: DataFrame) -> DataFrame:
    """Aggregate cleaned ticks into OHLCV values and a tick count per symbol and UTC date."""
    return cleaned_ticks.groupBy("symbol", utc_date("event_time").alias("date")).agg(
        *map(F.expr, _DAILY_AGGREGATES)
    )


def daily_metrics(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Compute daily OHLCV aggregates with mean percent change, price volatility and closing moving averages."""
    metrics = silver.groupBy("symbol", utc_date("event_time").alias("date")).agg(
        *map(F.expr, _DAILY_AGGREGATES),
        rounded_mean("pct_change", 23).alias("avg_pct_change"),
        rounded_stddev("price").cast("double").alias("price_volatility"),
        F.expr("max_by(ma5, event_time) AS ma5"),
        F.expr("max_by(ma20, event_time) AS ma20"),
    )
    return with_audit_columns(metrics, as_of)


def build_symbol_snapshot(silver: DataFrame) -> DataFrame:
    """Return the latest silver row for each symbol, with its MA5 signal."""
    latest_exprs = [
        F.expr(f"max_by({name}, event_time) AS {name}")
        for name in list(LATEST_TICK)[1:-1]
    ]
    return silver.groupBy("symbol").agg(*latest_exprs).selectExpr("*", MA5_SIGNAL_EXPR)


def get_recent_ticks(ticks: DataFrame, limit: int = LOOKBACK + 1) -> DataFrame:
    """Return each symbol's latest ``limit`` valid, deduplicated ticks, with ``position`` 1 for the most recent.

    The default limit covers the ticks needed for the snapshot. Duplicates share a dense rank, so each task can prune
    to its latest event times before the shuffle. In a large table, one tick may have too many duplicates for a single
    task, so ticks are first deduplicated within id ranges.
    """

    def get_latest_distinct(df: DataFrame, *extra_keys: str) -> DataFrame:
        position = F.dense_rank().over(
            Window.partitionBy("symbol", *extra_keys).orderBy(F.desc("event_time"))
        )
        recent_ticks = df.withColumn("position", position).filter(
            f"position <= {limit:d}"
        )
        dedup_exprs = [
            F.expr(f"min_by({name}, id) AS {name}")
            for name in ("id", "price", "volume")
        ]
        return (
            recent_ticks.groupBy(*TICK_KEY, *extra_keys, "position")
            .agg(*dedup_exprs)
            .drop(*extra_keys)
        )

    valid_ticks = ticks.filter(IS_VALID).select("id", *TICK_KEY, "price", "volume")
    if estimate_size_bytes(valid_ticks) > settings.max_broadcast_bytes(
        ticks.sparkSession
    ):
        valid_ticks = get_latest_distinct(
            valid_ticks.withColumn("_id_range", F.expr(f"id DIV {_IDS_PER_TASK}")),
            "_id_range",
        )
    return get_latest_distinct(valid_ticks)


def build_snapshot_from_recent_ticks(
    recent_ticks: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build the snapshot from the output of :func:`get_recent_ticks`, including any ``extra_aggs``."""
    snapshot = recent_ticks.groupBy("symbol").agg(
        *(
            F.expr(f"min_by({name}, position) AS {name}")
            for name in ("price", "volume", "event_time")
        ),
        *(
            rounded_mean(f"IF(position <= {n}, price, NULL)", 13).alias(f"ma{n}")
            for n in AVERAGE_SIZES
        ),
        percent_change(
            "max(IF(position = 2, price, NULL))", "min_by(price, position)"
        ).alias("pct_change"),
        *extra_aggs,
    )
    return snapshot.selectExpr("*", MA5_SIGNAL_EXPR)


def build_snapshot_from_ticks(ticks: DataFrame) -> DataFrame:
    """Build the snapshot directly from raw ticks, without computing metrics for the full history."""
    return build_snapshot_from_recent_ticks(get_recent_ticks(ticks))


def layer_counts(bronze: DataFrame) -> DataFrame:
    """Return one row of bronze, invalid, duplicate, silver and gold row counts, computed in a single scan."""
    tick_counts = bronze.groupBy(*TICK_KEY).agg(
        F.expr("count(*) AS stored"), F.expr(f"count_if({IS_VALID}) AS valid")
    )
    sum_exprs = [F.expr("sum(stored) AS stored"), F.expr("sum(valid) AS valid")]
    daily_counts = tick_counts.groupBy("symbol", utc_date("event_time")).agg(
        *sum_exprs, F.expr("count_if(valid > 0) AS clean")
    )
    symbol_counts = daily_counts.groupBy("symbol").agg(
        *sum_exprs, F.expr("sum(clean) AS clean"), F.expr("count_if(clean > 0) AS days")
    )
    return symbol_counts.selectExpr(
        "coalesce(sum(stored), 0) AS bronze_rows",
        "coalesce(sum(stored - valid), 0) AS invalid_rows",
        "coalesce(sum(valid - clean), 0) AS repeated_rows",
        "coalesce(sum(clean), 0) AS silver_rows",
        "coalesce(sum(days), 0) AS daily_rows",
        "count_if(clean > 0) AS snapshot_rows",
    )


def signal_hit_rate(ticks: DataFrame) -> DataFrame:
    """Compute how often each signal predicts the next tick's direction, per symbol. A flat price counts as down."""
    signals = enrich_ticks(
        ticks.select("id", *TICK_KEY, "price", "volume"), next_price=True
    )
    return (
        signals.filter("next_price IS NOT NULL")
        .groupBy("symbol", F.expr(MA5_SIGNAL_EXPR))
        .agg(
            F.expr("count(*) AS ticks"),
            F.expr("count_if((price > ma5) = (next_price > price)) AS hits"),
        )
        .selectExpr("*", "hits / ticks AS hit_rate")
    )


def reconcile_daily_lineages(daily_ohlcv: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare tick-derived closes with separately fetched daily closes for every symbol and date in either source."""
    tick_closes = daily_ohlcv.selectExpr(
        "symbol", "date", "close AS tick_close", "tick_count"
    )
    summary_closes = summary.selectExpr(
        "symbol", "date", "close AS summary_close", "true AS _fetched"
    )
    status_expr = "CASE WHEN _fetched IS NULL THEN 'ticks_only' WHEN tick_count IS NULL THEN 'summary_only' ELSE 'both' END"
    comparison_columns = {
        "close_gap": F.expr("CAST(tick_close - summary_close AS decimal(14,4))"),
        "gap_pct": percent_change("summary_close", "tick_close"),
        "status": F.expr(status_expr),
    }
    return (
        tick_closes.join(summary_closes, ["symbol", "date"], "full")
        .withColumns(comparison_columns)
        .drop("_fetched")
    )
