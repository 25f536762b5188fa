"""DuckDB reference queries over the input tables, used by tests to verify the streaming jobs' final output."""

from tapeloom.market.sql import (
    ACCEPTED_TICKS,
    DAILY_METRICS,
    ENRICHED_TICKS,
    IS_ACTIVE,
    clean_ticks_sql,
    utc_date_sql,
    enrich_ticks_sql,
    latest_tick_sql,
    bar_returns_sql,
)

MOVING_AVERAGES = f"SELECT symbol, event_time, id, price, ma5, ma20, price_change, pct_change FROM ({ENRICHED_TICKS})"

DAILY_TOTALS = f"SELECT symbol, date, open, high, low, close, total_volume, tick_count FROM ({DAILY_METRICS})"

LIVE_SNAPSHOT = latest_tick_sql(
    enrich_ticks_sql(clean_ticks_sql(f"({ACCEPTED_TICKS})", "msg_offset"))
)

REVISED_DAILY_BARS = f"""
SELECT symbol, {utc_date_sql("bar_time")} AS date, arg_min(open, reading) AS open, arg_min(high, reading) AS high,
       arg_min(low, reading) AS low, arg_max(close, reading) AS close, arg_max(volume, reading) AS volume,
       arg_max(daily_return, reading) AS daily_return
FROM ({bar_returns_sql("SELECT *, [fetched_at, bar_time] AS reading FROM quote_bars WHERE bar_size = '1d'")})
GROUP BY 1, 2
"""

POLLED_TICKS = f"""
WITH rounded AS (
    SELECT symbol AS msg_key, symbol, TRY_CAST(close AS DECIMAL(12,4)) AS price,
           TRY_CAST(open AS DECIMAL(12,4)) AS open, TRY_CAST(high AS DECIMAL(12,4)) AS high,
           TRY_CAST(low AS DECIMAL(12,4)) AS low, volume, 0::BIGINT AS market_cap, fetched_at AS event_time,
           bar_time AS last_market_time
    FROM quote_bars WHERE bar_size = '1m' AND {IS_ACTIVE}
)
SELECT * FROM rounded WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY last_market_time DESC) = 1
"""
