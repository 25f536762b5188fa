"""Transform raw bars from the quote service into ticks and daily records."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.times import timestamp_literal, utc_date
from tapeloom.operators.joins import lookup_join
from tapeloom.operators.topk import deduplicate
from tapeloom.quality.checks import find_rule_violations
from tapeloom.sources.schemas import MONEY, WIDE_PERCENT

PRICE_COLUMNS = ("open", "high", "low", "close")
# An absolute daily return above this percentage is treated as a data error.
RETURN_LIMIT = 50
# The whole batch is rejected if any record matches one of these conditions.
LOAD_RULES = {
    "close_not_positive": "close <= 0",
    "high_below_low": "high < low",
    "extreme_return": f"abs(daily_return) > {RETURN_LIMIT}",
    "zero_volume": "volume = 0",
}
# Columns updated when an upsert matches an existing row. The others keep their original values.
UPSERT_COLUMNS = ("close", "volume", "daily_return")


def latest_fetches(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the most recently fetched version of each."""
    return deduplicate(bars, ["symbol", "bar_size", "bar_time"], [F.desc("fetched_at")])


def bars_to_ticks(bars: DataFrame, symbols: DataFrame, as_of: datetime) -> DataFrame:
    """Build one tick per listed symbol from its latest minute bar. Skip the symbol if that bar is invalid."""
    latest_bars = _get_latest_bars(bars.filter("bar_size = '1m'"), ["symbol"]).join(
        symbols, "symbol", "left_semi"
    )
    return _as_ticks(
        _round_and_filter_bars(latest_bars).withColumn(
            "event_time", timestamp_literal(as_of)
        )
    )


def polls_to_ticks(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Build one tick per listed symbol and fetch time from the latest valid minute bar in that fetch."""
    valid_bars = lookup_join(
        _round_and_filter_bars(bars.filter("bar_size = '1m'")),
        symbols,
        "symbol",
        "left_semi",
    )
    return _as_ticks(
        _get_latest_bars(valid_bars, ["symbol", "fetched_at"]).withColumnRenamed(
            "fetched_at", "event_time"
        )
    )


def clean_daily_bars(bars: DataFrame) -> DataFrame:
    """Return valid daily bars with rounded prices and an open-to-close return computed before rounding."""
    daily_return = f"try_cast(try_divide(close - open, open) * 100 AS {WIDE_PERCENT}) AS daily_return"
    return _round_and_filter_bars(
        bars.filter("bar_size = '1d'").selectExpr("*", daily_return)
    ).filter("open != 0")


def build_daily_records(
    bars: DataFrame, symbols: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Build one record per listed symbol and nightly batch, optionally limited to ``run_date``.

    A batch contains the bars fetched on one UTC date. Each record is the symbol's latest daily bar in the batch,
    labeled with the batch date.
    """
    daily_bars = bars.filter("bar_size = '1d'")
    if run_date is not None:
        day_start = datetime.combine(run_date, time())
        fetched_at = F.col("fetched_at")
        daily_bars = daily_bars.filter(
            (fetched_at >= timestamp_literal(day_start))
            & (fetched_at < timestamp_literal(day_start + timedelta(days=1)))
        )
    latest_bars = _get_latest_bars(
        daily_bars.withColumn("date", utc_date("fetched_at")), ["symbol", "date"]
    )
    valid_bars = clean_daily_bars(latest_bars.join(symbols, "symbol", "left_semi"))
    return valid_bars.select("symbol", "date", *PRICE_COLUMNS, "volume", "daily_return")


def validate_daily(records: DataFrame) -> DataFrame:
    """Return one row per record and violated load rule."""
    violations = find_rule_violations(records, LOAD_RULES, "rule")
    return violations.select(
        "date", "symbol", "rule", "close", "high", "low", "volume", "daily_return"
    )


def upsert_daily(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert daily records by symbol and date, updating only ``UPSERT_COLUMNS`` on a match."""
    value_columns = [name for name in stored.columns if name not in ("symbol", "date")]
    target = stored.selectExpr(
        "symbol", "date", f"struct({', '.join(value_columns)}) AS old"
    )
    source = incoming.selectExpr(
        "symbol", "date", f"struct({', '.join(value_columns)}) AS new"
    )
    merge_exprs = [
        f"coalesce({'new, old' if name in UPSERT_COLUMNS else 'old, new'}).{name} AS {name}"
        for name in value_columns
    ]
    return target.join(source, ["symbol", "date"], "full").selectExpr(
        "symbol", "date", *merge_exprs
    )


def upsert_dates(
    stored: DataFrame, incoming: DataFrame, dates: list[date]
) -> DataFrame:
    """Apply :func:`upsert_daily` to records for the given dates. Other stored rows pass through without a shuffle."""
    is_affected = F.col("date").isin(dates)
    return upsert_daily(stored.filter(is_affected), incoming).unionByName(
        stored.filter(~is_affected | F.isnull("date"))
    )


def _as_ticks(bars: DataFrame) -> DataFrame:
    value_exprs = [
        "close AS price",
        "open",
        "high",
        "low",
        "volume",
        "0L AS market_cap",
    ]
    return bars.selectExpr(
        "symbol", *value_exprs, "event_time", "bar_time AS last_market_time"
    )


def _get_latest_bars(bars: DataFrame, keys: list[str]) -> DataFrame:
    return deduplicate(bars, keys, [F.desc("bar_time"), F.desc("fetched_at")])


def _round_and_filter_bars(bars: DataFrame) -> DataFrame:
    """Round prices and drop bars with a null volume or a null, NaN or out-of-range price."""
    rounded = bars.withColumns(
        {name: F.expr(f"try_cast({name} AS {MONEY})") for name in PRICE_COLUMNS}
    )
    return rounded.dropna(subset=[*PRICE_COLUMNS, "volume"])
