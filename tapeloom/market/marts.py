"""Data marts built on the daily summary: daily returns, trends and ranks, and per-symbol statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.arithmetic import (
    DECIMAL_SCALE_FACTOR,
    to_fixed_point,
    rounded_mean,
    rounded_stddev,
)
from tapeloom.functions.text import (
    format_signed_percent,
    format_thousands,
    format_two_decimals,
)
from tapeloom.operators.slicing import Slicing
from tapeloom.operators.windows import (
    group_min,
    row_number,
    with_window_metrics,
    with_rank,
)
from tapeloom.sources.schemas import DAILY_PRICES, PERCENT, STOCK_PERFORMANCE

TRAILING_DAYS = 5

_STAGED_DAILY_COLUMNS = (
    *DAILY_PRICES,
    "volume",
    "daily_return",
    """CASE WHEN daily_return > 2 THEN 'strong_up'
            WHEN daily_return > 0 THEN 'up'
            WHEN daily_return = 0 THEN 'flat'
            WHEN daily_return > -2 THEN 'down'
            ELSE 'strong_down' END AS day_category""",
)
STAGED_DAILY_QUERY = f"SELECT {', '.join(_STAGED_DAILY_COLUMNS)} FROM {{source}}"


def stage_daily(summary: DataFrame) -> DataFrame:
    """Categorize daily bars by return. A null return is categorized as ``strong_down``."""
    return summary.selectExpr(*_STAGED_DAILY_COLUMNS)


def stock_performance(staged: DataFrame) -> DataFrame:
    """Add the cumulative sum, rolling mean and rolling standard deviation of returns, and each symbol's daily rank."""
    # Date partitions contain every symbol, so they are sliced. Symbol partitions have one row per day and fit in a task.
    ranked = with_rank(
        staged, Slicing.fit(staged, ["date"], ["-daily_return"]), "daily_rank"
    )
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    cumulative_window = symbol_window.rowsBetween(Window.unboundedPreceding, 0)
    rolling_window = symbol_window.rowsBetween(1 - TRAILING_DAYS, 0)
    trend_columns = {
        "cumulative_return": F.sum("daily_return")
        .over(cumulative_window)
        .cast(PERCENT),
        "avg_return_5d": F.avg("_units").over(rolling_window) / DECIMAL_SCALE_FACTOR,
        "volatility_5d": F.stddev_samp("_units").over(rolling_window)
        / DECIMAL_SCALE_FACTOR,
    }
    return (
        ranked.withColumn("_units", to_fixed_point("daily_return"))
        .withColumns(trend_columns)
        .selectExpr(*STOCK_PERFORMANCE)
    )


def symbol_stats(staged: DataFrame) -> DataFrame:
    """Compute return statistics per symbol. ``best_day`` and ``worst_day`` are returns, not dates."""
    return staged.groupBy("symbol").agg(
        F.expr("count(*) AS total_days"),
        rounded_mean("daily_return", 18).alias("avg_daily_return"),
        F.expr("max(daily_return) AS best_day"),
        F.expr("min(daily_return) AS worst_day"),
        F.zeroifnull(rounded_stddev("daily_return")).alias("volatility"),
        F.expr(f"CAST(sum(daily_return) AS {PERCENT}) AS total_return"),
        F.expr("count_if(daily_return > 0) AS positive_days"),
        F.expr("count_if(daily_return < 0) AS negative_days"),
        F.expr("max(date) AS last_updated"),
    )


def build_daily_leaderboard(summary: DataFrame) -> DataFrame:
    """Rank each day's symbols by descending return and format their metrics for the daily report."""
    slicing = Slicing.fit(summary, ["date"], ["-daily_return", "symbol"])
    sort_key = "struct(daily_return, symbol)"
    window_metrics = {"position": row_number(), "_worst": group_min(sort_key)}
    return with_window_metrics(
        summary.filter("daily_return IS NOT NULL"), slicing, window_metrics
    ).select(
        "date",
        "symbol",
        "position",
        "daily_return",
        F.expr("IF(daily_return >= 0, 'up', 'down') AS direction"),
        format_two_decimals("close").alias("close_text"),
        format_signed_percent("daily_return").alias("return_text"),
        format_thousands("volume").alias("volume_text"),
        F.expr("position = 1 AS is_best"),
        F.expr(f"{sort_key} = _worst AS is_worst"),
    )


def get_best_and_worst_performers(summary: DataFrame) -> DataFrame:
    """Find each day's best and worst symbol by return, breaking ties alphabetically."""
    return (
        summary.filter("daily_return IS NOT NULL")
        .groupBy("date")
        .agg(
            F.expr("min_by(symbol, struct(-daily_return, symbol)) AS best_symbol"),
            F.expr("max(daily_return) AS best_return"),
            F.expr("min_by(symbol, struct(daily_return, symbol)) AS worst_symbol"),
            F.expr("min(daily_return) AS worst_return"),
        )
    )
