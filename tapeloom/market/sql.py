"""Reference market data queries in DuckDB SQL over the input tables. Tests compare the Spark jobs against these."""

from datetime import datetime, timezone

# The run timestamp assumed by the reference queries.
FIXED_RUN_TIME = datetime(2025, 3, 14, 21, 30, tzinfo=timezone.utc)
RUN_TIME = f"TIMESTAMPTZ '{FIXED_RUN_TIME.isoformat()}'"


def exact_ratio_sql(
    numerator: str, denominator: str, precision: int, scale: int = 4
) -> str:
    """Return SQL that divides scale-4 decimals using integer arithmetic, rounding half away from zero."""
    dividend = f"(({numerator})::DECIMAL(30,4) * 10000)::HUGEINT"
    divisor = f"(({denominator}) * 10000)::HUGEINT"
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    quotient = f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(30,0)"
    return f"({quotient} * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def exact_stddev_sql(value: str) -> str:
    """Return SQL for the sample standard deviation of scale-4 decimals, rounded to four decimal places."""
    scaled_value = f"({value} * 10000)::HUGEINT"
    variance_numerator = f"count({value}) * sum({scaled_value} * {scaled_value}) - sum({scaled_value}) * sum({scaled_value})"
    return f"(round(sqrt(({variance_numerator}) / nullif(count({value}) * (count({value}) - 1), 0))) / 10000)::DECIMAL(18,4)"


def utc_date_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def days_ago_sql(days: int) -> str:
    """Return SQL for the run timestamp minus the given number of days."""
    return f"({RUN_TIME} - INTERVAL {24 * days} HOUR)"


def clean_ticks_sql(source: str, order_by: str = "id") -> str:
    """Return SQL that drops invalid ticks and deduplicates by symbol and event time."""
    return f"""
        SELECT * FROM {source} WHERE price > 0 AND volume > 0
        QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY {order_by}) = 1"""


def enrich_ticks_sql(clean_ticks_query: str) -> str:
    """Return SQL that adds moving averages, price changes and the next price to clean ticks."""
    return f"""
        SELECT * EXCLUDE (previous, seen, sum5, sum20),
               {exact_ratio_sql("sum5", "least(seen, 5)", 13)} AS ma5,
               {exact_ratio_sql("sum20", "least(seen, 20)", 13)} AS ma20,
               (price - previous)::DECIMAL(14,4) AS price_change,
               {exact_ratio_sql("(price - previous) * 100", "previous", 22)} AS pct_change
        FROM (SELECT *, lag(price) OVER w AS previous, lead(price) OVER w AS next_price, row_number() OVER w AS seen,
                     sum(price) OVER (w ROWS 4 PRECEDING) AS sum5, sum(price) OVER (w ROWS 19 PRECEDING) AS sum20
              FROM ({clean_ticks_query}) WINDOW w AS (PARTITION BY symbol ORDER BY event_time))"""


def latest_tick_sql(silver_query: str) -> str:
    """Return SQL for each symbol's latest enriched tick and its signal."""
    return f"""
        SELECT symbol, price, ma5, ma20, pct_change, volume, event_time,
               IF(price > ma5, 'BULLISH', 'BEARISH') AS ma5_signal
        FROM ({silver_query}) WHERE next_price IS NULL"""


def bar_returns_sql(bars_query: str) -> str:
    """Return SQL that rounds prices, adds the daily return, and drops bars with null OHLCV values or a zero open."""
    return f"""
        SELECT * FROM (
            SELECT * REPLACE (TRY_CAST(open AS DECIMAL(12,4)) AS open, TRY_CAST(high AS DECIMAL(12,4)) AS high,
                              TRY_CAST(low AS DECIMAL(12,4)) AS low, TRY_CAST(close AS DECIMAL(12,4)) AS close),
                   TRY_CAST((bar.close - bar.open) / bar.open * 100 AS DECIMAL(22,4)) AS daily_return
            FROM ({bars_query}) bar)
        WHERE open + high + low + close + volume IS NOT NULL AND open != 0"""


IS_ACTIVE = "symbol IN (SELECT symbol FROM watched_symbols WHERE is_active)"
CLEAN_TICKS = clean_ticks_sql("stock_prices")
ENRICHED_TICKS = enrich_ticks_sql(CLEAN_TICKS)

SILVER_TICKS = f"SELECT * EXCLUDE (next_price), {RUN_TIME} AS processed_at, 'silver' AS layer FROM ({ENRICHED_TICKS})"

STAGED_TICKS = f"""
SELECT symbol, price, open, high, low, volume, ma5, ma20, price_change, pct_change, event_time,
       {utc_date_sql("event_time")} AS trade_date, hour(event_time AT TIME ZONE 'UTC')::INT AS trade_hour
FROM ({ENRICHED_TICKS})
"""

DAILY_METRICS = f"""
SELECT symbol, {utc_date_sql("event_time")} AS date, arg_min(price, event_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(price, event_time) AS close, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count,
       {exact_ratio_sql("sum(pct_change)", "count(pct_change)", 23)} AS avg_pct_change,
       {exact_stddev_sql("price")}::DOUBLE AS price_volatility,
       arg_max(ma5, event_time) AS ma5, arg_max(ma20, event_time) AS ma20, {RUN_TIME} AS processed_at
FROM ({ENRICHED_TICKS})
GROUP BY 1, 2
"""

SYMBOL_SNAPSHOT = (
    f"SELECT *, {RUN_TIME} AS processed_at FROM ({latest_tick_sql(ENRICHED_TICKS)})"
)

LAYER_COUNTS = f"""
SELECT (SELECT count(*) FROM stock_prices) AS bronze_rows,
       (SELECT count(*) FROM stock_prices WHERE (price > 0 AND volume > 0) IS NOT TRUE) AS invalid_rows,
       (SELECT count(*) FROM stock_prices WHERE price > 0 AND volume > 0) - count(*) AS repeated_rows,
       count(*) AS silver_rows, count(DISTINCT (symbol, {utc_date_sql("event_time")})) AS daily_rows,
       count(DISTINCT symbol) AS snapshot_rows
FROM ({CLEAN_TICKS})
"""

SIGNAL_HIT_RATE = f"""
SELECT symbol, IF(price > ma5, 'BULLISH', 'BEARISH') AS ma5_signal, count(*) AS ticks,
       count(*) FILTER (IF(price > ma5, next_price > price, next_price <= price)) AS hits, hits / ticks AS hit_rate
FROM ({ENRICHED_TICKS})
WHERE next_price IS NOT NULL
GROUP BY 1, 2
"""

DAILY_RECONCILIATION = f"""
SELECT symbol, date, tick_close, tick_count, close AS summary_close, (tick_close - close)::DECIMAL(14,4) AS close_gap,
       {exact_ratio_sql("(tick_close - close) * 100", "close", 22)} AS gap_pct,
       CASE WHEN id IS NULL THEN 'ticks_only' WHEN tick_count IS NULL THEN 'summary_only' ELSE 'both' END AS status
FROM (SELECT symbol, date, close AS tick_close, tick_count FROM ({DAILY_METRICS}))
FULL JOIN daily_stock_summary USING (symbol, date)
"""

RETAINED_ROWS = f"""
SELECT 'bronze' AS table_name, id, ingested_at AS row_time FROM stock_prices
WHERE (ingested_at < {days_ago_sql(3)}) IS NOT TRUE
UNION ALL SELECT 'silver', id, event_time FROM ({CLEAN_TICKS}) WHERE event_time >= {days_ago_sql(3)}
UNION ALL SELECT 'sentiment', id, analyzed_at FROM sentiment_scores
WHERE (scorer = 'lexicon' AND analyzed_at < {days_ago_sql(30)}) IS NOT TRUE
UNION ALL SELECT 'forecasts', id, predicted_at FROM price_predictions WHERE (predicted_at < {days_ago_sql(30)}) IS NOT TRUE
"""

LATEST_BAR_FETCHES = """
SELECT * FROM quote_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_size, bar_time ORDER BY fetched_at DESC) = 1
"""

_DAILY_RECORDS = bar_returns_sql(
    f"""FROM (SELECT *, {utc_date_sql("fetched_at")} AS date FROM quote_bars WHERE bar_size = '1d' AND {IS_ACTIVE})
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_time DESC, fetched_at DESC) = 1"""
)

LOAD_RULE_VIOLATIONS = f"""
SELECT * FROM (
    SELECT date, symbol,
           unnest([IF(close <= 0, 'close_not_positive', NULL), IF(high < low, 'high_below_low', NULL),
                   IF(abs(daily_return) > 50, 'extreme_return', NULL), IF(volume = 0, 'zero_volume', NULL)]) AS rule,
           close, high, low, volume, daily_return
    FROM ({_DAILY_RECORDS}))
WHERE rule IS NOT NULL
"""

LOADED_DAILY_SUMMARY = f"""
SELECT symbol, date, IF(id IS NULL, n.open, s.open) AS open, IF(id IS NULL, n.high, s.high) AS high,
       IF(id IS NULL, n.low, s.low) AS low, coalesce(n.close, s.close) AS close, coalesce(n.volume, s.volume) AS volume,
       coalesce(n.daily_return, s.daily_return)::DECIMAL(18,4) AS daily_return,
       IF(id IS NULL, {RUN_TIME}, created_at) AS created_at
FROM daily_stock_summary s
FULL JOIN (FROM ({_DAILY_RECORDS}) WHERE date NOT IN (SELECT date FROM ({LOAD_RULE_VIOLATIONS}))) n USING (symbol, date)
"""

STAGED_DAILY = """
SELECT symbol, date, open, high, low, close, volume, daily_return::DECIMAL(18,4) AS daily_return,
       CASE WHEN daily_return > 2 THEN 'strong_up' WHEN daily_return > 0 THEN 'up' WHEN daily_return = 0 THEN 'flat'
            WHEN daily_return > -2 THEN 'down' ELSE 'strong_down' END AS day_category
FROM daily_stock_summary
"""

STOCK_PERFORMANCE = f"""
SELECT *, (sum(daily_return) OVER w)::DECIMAL(18,4) AS cumulative_return,
       avg(daily_return) OVER (w ROWS 4 PRECEDING) AS avg_return_5d,
       stddev_samp(daily_return) OVER (w ROWS 4 PRECEDING) AS volatility_5d,
       rank() OVER (PARTITION BY date ORDER BY daily_return DESC NULLS FIRST) AS daily_rank
FROM ({STAGED_DAILY})
WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

SYMBOL_STATS = f"""
SELECT symbol, count(*) AS total_days,
       {exact_ratio_sql("sum(daily_return)", "count(daily_return)", 18)} AS avg_daily_return,
       max(daily_return) AS best_day, min(daily_return) AS worst_day,
       coalesce({exact_stddev_sql("daily_return")}, 0) AS volatility, sum(daily_return)::DECIMAL(18,4) AS total_return,
       count(*) FILTER (daily_return > 0) AS positive_days, count(*) FILTER (daily_return < 0) AS negative_days,
       max(date) AS last_updated
FROM ({STAGED_DAILY})
GROUP BY symbol
"""

DAILY_LEADERBOARD = f"""
SELECT date, symbol, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, symbol) AS position, daily_return,
       IF(daily_return >= 0, 'up', 'down') AS direction, round(close, 2)::VARCHAR AS close_text,
       IF(daily_return < 0, '-', '+') || round(abs(daily_return), 2) || '%' AS return_text,
       format('{{:,}}', volume) AS volume_text, position = 1 AS is_best,
       row_number() OVER (PARTITION BY date ORDER BY daily_return, symbol) = 1 AS is_worst
FROM ({STAGED_DAILY})
WHERE daily_return IS NOT NULL
"""

BEST_AND_WORST = f"""
SELECT date, max(symbol) FILTER (is_best) AS best_symbol, max(daily_return) AS best_return,
       max(symbol) FILTER (is_worst) AS worst_symbol, min(daily_return) AS worst_return
FROM ({DAILY_LEADERBOARD})
GROUP BY date
"""

ACTIVE_SYMBOLS = """
SELECT symbol, company, sector, is_active, row_number() OVER (ORDER BY symbol) AS position
FROM watched_symbols WHERE is_active
"""

_WITHIN_LENGTH_LIMITS = (
    "(length(symbol) > 10 OR length(company) > 100 OR length(sector) > 50) IS NOT TRUE"
)

SEEDED_WATCHLIST = f"""
SELECT * EXCLUDE (id) FROM watched_symbols
UNION ALL
SELECT symbol, company, sector, true, {RUN_TIME} FROM watchlist_requests
WHERE request_type = 'preset' AND {_WITHIN_LENGTH_LIMITS} AND symbol NOT IN (SELECT symbol FROM watched_symbols)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at, request_id) = 1
"""

_REQUESTS = f"""
WITH requests AS (
    SELECT * REPLACE (upper(symbol) AS symbol), row_number() OVER (ORDER BY requested_at, request_id) AS turn
    FROM watchlist_requests),
adds AS (FROM requests WHERE request_type = 'add' AND {_WITHIN_LENGTH_LIMITS}),
deactivations AS (FROM requests WHERE request_type = 'deactivate')"""

MERGED_WATCHLIST = f"""{_REQUESTS},
entries AS (
    SELECT * EXCLUDE (id) FROM watched_symbols
    UNION ALL
    SELECT symbol, company, sector, true, requested_at FROM adds ANTI JOIN watched_symbols USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY turn) = 1),
last_words AS (
    SELECT symbol, arg_max(request_type, turn) AS word FROM (FROM adds UNION ALL FROM deactivations) GROUP BY symbol)
SELECT symbol, company, sector, coalesce(word = 'add', is_active) AS is_active, added_at
FROM entries LEFT JOIN last_words USING (symbol)
"""

REJECTED_REQUESTS = f"""{_REQUESTS}
SELECT request_id, requested_at, request_type, symbol, 'too_long' AS reason
FROM requests WHERE request_type = 'add' AND NOT ({_WITHIN_LENGTH_LIMITS})
UNION ALL
SELECT request_id, requested_at, request_type, symbol, 'not_found' FROM deactivations d
WHERE symbol NOT IN (SELECT symbol FROM watched_symbols)
  AND NOT EXISTS (FROM adds WHERE adds.symbol = d.symbol AND adds.turn < d.turn)
"""


def _json_field_sql(name: str, json_types: str, sql_type: str) -> str:
    return f"IF(json_type(doc, '$.{name}') IN ({json_types}), TRY_CAST(doc ->> '$.{name}' AS {sql_type}), NULL) AS {name}"


_INTEGER = "'BIGINT', 'UBIGINT'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_HAS_INVALID_OPTIONAL_FIELD = " OR ".join(
    f"({name} IS NULL AND json_type(doc, '$.{name}') != 'NULL')"
    for name in "open high low volume market_cap".split()
)

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so check for them outside string literals.
_DECODED_MESSAGES = rf"""
WITH documents AS (
    SELECT *, IF(json_valid(msg_value) AND NOT regexp_matches(
                     regexp_replace(msg_value, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}}]'),
                 msg_value, '[]')::JSON AS doc
    FROM tick_messages WHERE msg_value IS NOT NULL),
fields AS (
    SELECT *, {_json_field_sql("symbol", "'VARCHAR'", "VARCHAR")},
           {", ".join(_json_field_sql(name, _NUMBER, "DECIMAL(12,4)") for name in ("price", "open", "high", "low"))},
           {_json_field_sql("volume", _INTEGER, "BIGINT")}, {_json_field_sql("market_cap", _INTEGER, "BIGINT")},
           IF(regexp_full_match(doc ->> '$.event_time', '[\d-]{{10}}T[\d:]{{8}}(\.\d+)?(Z|[+-][\d:]+)'),
              TRY_CAST(doc ->> '$.event_time' AS TIMESTAMPTZ), NULL) AS event_time
    FROM documents WHERE json_type(doc) != 'NULL')
SELECT *, CASE WHEN json_type(doc) != 'OBJECT' THEN 'malformed'
               WHEN symbol IS NULL OR length(symbol) > 10 THEN 'symbol'
               WHEN price IS NULL THEN 'price'
               WHEN event_time IS NULL THEN 'event_time'
               WHEN {_HAS_INVALID_OPTIONAL_FIELD} THEN 'other_field' END AS reason
FROM fields
"""

REJECTED_MESSAGES = f"SELECT msg_offset, msg_key, msg_value, reason FROM ({_DECODED_MESSAGES}) WHERE reason IS NOT NULL"

ACCEPTED_TICKS = f"""
SELECT msg_offset, symbol, price, open, high, low, volume, market_cap, event_time, {RUN_TIME} AS ingested_at
FROM ({_DECODED_MESSAGES}) WHERE reason IS NULL
"""

_OLD_AND_NEW_TICKS = f"""(
    SELECT id, symbol, event_time, price, volume, false AS is_new FROM stock_prices
    UNION ALL SELECT msg_offset, symbol, event_time, price, volume, true FROM ({ACCEPTED_TICKS}))"""

MERGED_SILVER = f"""
SELECT symbol, event_time, price, volume, ma5, ma20, price_change, pct_change, is_new
FROM ({enrich_ticks_sql(clean_ticks_sql(_OLD_AND_NEW_TICKS, "is_new, id"))})
"""

INTRADAY_BARS = f"""
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, event_time, 'UTC') AS bar_start,
           arg_min(price, event_time) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, event_time) AS close,
           {exact_ratio_sql("sum(price::DECIMAL(19,4) * volume)", "sum(volume)", 12)} AS vwap,
           sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
    FROM ({clean_ticks_sql("stock_prices")})
    GROUP BY symbol, bar_start"""

MAX_DRAWDOWNS = f"""
    WITH closes AS (
        SELECT symbol, date, arg_max(close, id) AS close FROM daily_stock_summary WHERE close > 0 GROUP BY symbol, date
    ), falls AS (
        SELECT trough.symbol, peak.date AS peak_date, peak.close AS peak_close,
               trough.date AS trough_date, trough.close AS trough_close,
               {exact_ratio_sql("(trough.close - peak.close) * 100", "peak.close", 22)} AS drawdown_pct
        FROM closes trough JOIN closes peak ON peak.symbol = trough.symbol AND peak.date <= trough.date
        QUALIFY row_number() OVER (PARTITION BY trough.symbol, trough.date ORDER BY peak.close DESC, peak.date) = 1
    )
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown_pct, trough_date) = 1"""
