"""Price chart data: resampled intraday bars and maximum drawdown per symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.arithmetic import percent_change, rounded_ratio
from tapeloom.market.silver import TICK_KEY, clean_ticks

_MINUTES_PER_DAY = 24 * 60
_MICROSECONDS_PER_MINUTE = 60 * 10**6


def resample_intraday_bars(ticks: DataFrame, minutes: int = 15) -> DataFrame:
    """Resample each symbol's cleaned ticks into bars of length ``minutes``, aligned to midnight UTC.

    OHLC values come from traded prices, and ``vwap`` is the volume-weighted average price. Empty intervals have no bar.
    Cleaning and resampling both use partial aggregation, so a skewed symbol is never shuffled to a single task.
    """
    if minutes < 1 or _MINUTES_PER_DAY % minutes:
        raise ValueError("minutes must divide a day")
    interval_micros = minutes * _MICROSECONDS_PER_MINUTE
    bar_start = F.expr(
        f"timestamp_micros(unix_micros(event_time) - pmod(unix_micros(event_time), {interval_micros}L)) AS bar_start"
    )
    cleaned_ticks = clean_ticks(ticks.select("id", *TICK_KEY, "price", "volume"))
    return cleaned_ticks.groupBy("symbol", bar_start).agg(
        F.expr("min_by(price, event_time) AS open"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr("max_by(price, event_time) AS close"),
        rounded_ratio("sum(price * volume)", "sum(volume)", 12).alias("vwap"),
        F.expr("sum(volume) AS total_volume"),
        F.expr("count(*) AS tick_count"),
    )


def max_drawdown(summary: DataFrame) -> DataFrame:
    """Compute each symbol's maximum percentage drawdown from daily closes, with the peak and trough dates.

    Only positive closes are used, deduplicated per date by highest id, so each symbol's window has at most one row
    per calendar day. Ties resolve to the earliest date. A symbol with no drawdown reports 0 on its first day.
    """
    closes = (
        summary.filter("close > 0")
        .groupBy("symbol", "date")
        .agg(F.expr("max_by(close, id) AS close"))
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("date")
    running_peak = F.min(F.expr("struct(-close AS negated, date, close)")).over(
        cumulative_window
    )
    drawdowns = closes.withColumn("peak", running_peak).withColumn(
        "drawdown_pct", percent_change("peak.close", "close")
    )
    max_drawdowns = drawdowns.groupBy("symbol").agg(
        F.expr("min(struct(drawdown_pct, date, close, peak)) AS fall")
    )
    return max_drawdowns.selectExpr(
        "symbol",
        "fall.peak.date AS peak_date",
        "fall.peak.close AS peak_close",
        "fall.date AS trough_date",
        "fall.close AS trough_close",
        "fall.drawdown_pct",
    )
