"""Reference DuckDB SQL for the quality checks over the input tables. Tests compare the Spark jobs against it."""

from tapeloom.forecasting.sql import ACCURACY_REPORT
from tapeloom.market.sql import (
    CLEAN_TICKS,
    DAILY_METRICS,
    IS_ACTIVE,
    STAGED_DAILY,
    STOCK_PERFORMANCE,
    SYMBOL_SNAPSHOT,
    SYMBOL_STATS,
    utc_date_sql,
    days_ago_sql,
)

MART_CHECKS = f"""
WITH performance AS ({STOCK_PERFORMANCE}), stats AS ({SYMBOL_STATS})
SELECT *, failures = 0 AS passed FROM (
    SELECT 'performance_symbol_not_null' AS check_name, count(*) AS failures FROM performance WHERE symbol IS NULL
    UNION ALL SELECT 'performance_date_not_null', count(*) FROM performance WHERE date IS NULL
    UNION ALL SELECT 'performance_close_not_null', count(*) FROM performance WHERE close IS NULL
    UNION ALL SELECT 'performance_close_positive', count(*) FROM performance WHERE close <= 0
    UNION ALL SELECT 'performance_volume_positive', count(*) FROM performance WHERE volume <= 0
    UNION ALL SELECT 'price_positive', count(*) FROM performance WHERE close <= 0
    UNION ALL SELECT 'high_low', count(*) FROM performance WHERE high < low
    UNION ALL SELECT 'daily_return', count(*) FROM performance WHERE abs(daily_return) > 50
    UNION ALL SELECT 'recency', IF(max(date) < {utc_date_sql(days_ago_sql(7))}, 1, 0) FROM performance
    UNION ALL SELECT 'equal_rowcount', IF(count(*) = (SELECT count(*) FROM daily_stock_summary), 0, 1) FROM performance
    UNION ALL SELECT 'stats_symbol_not_null', count(*) FROM stats WHERE symbol IS NULL
    UNION ALL SELECT 'stats_volatility_not_null', count(*) FROM stats WHERE volatility IS NULL
    UNION ALL SELECT 'stats_total_days_positive', count(*) FROM stats WHERE total_days <= 0
    UNION ALL SELECT 'stats_symbol_unique', count(*) FROM (SELECT symbol FROM stats GROUP BY 1 HAVING count(*) > 1))
"""

MART_VIOLATIONS = f"""
SELECT * FROM (
    SELECT unnest([IF(close IS NULL, 'close_not_null', NULL), IF(close <= 0, 'price_positive', NULL),
                   IF(volume <= 0, 'volume_positive', NULL), IF(high < low, 'high_low', NULL),
                   IF(abs(daily_return) > 50, 'daily_return', NULL)]) AS check_name,
           symbol, date, close, high, low, volume, daily_return
    FROM ({STAGED_DAILY}))
WHERE check_name IS NOT NULL
"""


def _section_sql(
    name: str,
    source: str,
    order: str,
    metric: str,
    limit: int | None = None,
    preview: str = "NULL",
) -> str:
    return f"""
        SELECT '{name}' AS section, row_number() OVER (ORDER BY {order}) AS position, symbol,
               {metric}::DOUBLE AS figure, {preview}::VARCHAR AS preview
        FROM {source} {f"QUALIFY row_number() OVER (ORDER BY {order}) <= {limit}" if limit else ""}"""


def _latest_section_sql(
    name: str,
    source: str,
    time_column: str,
    metric: str,
    limit: int,
    preview: str = "NULL",
) -> str:
    return _section_sql(
        name, source, f"{time_column} DESC NULLS FIRST, id DESC", metric, limit, preview
    )


# The quality report without its free-form JSON column.
REPORT_METRICS = " UNION ALL ".join(
    [
        _section_sql(
            "bronze",
            "(SELECT NULL::VARCHAR AS symbol, count(*) AS n FROM stock_prices)",
            "n",
            "n",
        ),
        _section_sql(
            "silver",
            f"(SELECT NULL::VARCHAR AS symbol, count(*) AS n FROM ({CLEAN_TICKS}))",
            "n",
            "n",
        ),
        _section_sql("snapshot", f"({SYMBOL_SNAPSHOT})", "symbol", "price"),
        _section_sql("stats", f"({SYMBOL_STATS})", "symbol", "total_days"),
        _section_sql("accuracy", f"({ACCURACY_REPORT})", "symbol", "total_predictions"),
        _section_sql("metrics", f"({DAILY_METRICS})", "date DESC, symbol", "close", 5),
        _section_sql(
            "performance",
            f"({STOCK_PERFORMANCE})",
            "date DESC, daily_rank, symbol",
            "cumulative_return",
            5,
        ),
        _latest_section_sql("summary", "daily_stock_summary", "created_at", "close", 5),
        _latest_section_sql(
            "lexicon",
            "sentiment_scores WHERE scorer = 'lexicon'",
            "analyzed_at",
            "confidence",
            10,
        ),
        _latest_section_sql(
            "model",
            "sentiment_scores WHERE scorer = 'model'",
            "analyzed_at",
            "confidence",
            10,
        ),
        _latest_section_sql(
            "forecasts", "price_predictions", "predicted_at", "predicted_price", 5
        ),
        _latest_section_sql(
            "directions",
            "price_direction_predictions",
            "predicted_at",
            "confidence",
            10,
        ),
        _latest_section_sql(
            "reports", "llm_reports", "generated_at", "NULL", 6, "report[:150]"
        ),
    ]
)

CALENDAR_COVERAGE = f"""
WITH spine AS (SELECT DATE '2024-12-01' + i::INT AS date_day, i::INT + 1 AS day_number FROM range(104) days(i)),
expected AS (
    SELECT date_day AS date, symbol FROM spine JOIN watched_symbols
    ON is_active AND (added_at IS NULL OR {utc_date_sql("added_at")} <= date_day))
SELECT *, (SELECT count(*) FROM daily_stock_summary WHERE date = date_day) AS stored_rows,
       (SELECT count(*) FROM expected WHERE date = date_day) AS expected_symbols,
       (SELECT count(*) FROM expected ANTI JOIN daily_stock_summary USING (symbol, date)
        WHERE date = date_day) AS missing_symbols
FROM spine
"""

RETURN_HISTOGRAM = """
WITH buckets AS (
    SELECT i::INT AS bucket, IF(i > 0, (i - 11) / 2, NULL) AS lower_bound, IF(i < 21, (i - 10) / 2, NULL) AS upper_bound
    FROM range(22) numbers(i))
SELECT *, (SELECT count(daily_return) FROM daily_stock_summary
           WHERE (daily_return < lower_bound OR daily_return >= upper_bound) IS NOT TRUE) AS row_count
FROM buckets
"""

BUSIEST_SYMBOLS = """
SELECT symbol, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, symbol)::INT AS position
FROM stock_prices WHERE volume > 0 GROUP BY symbol QUALIFY position <= 50
"""

PRICES_OUT_OF_RANGE = """
SELECT true AS inclusive, id, symbol, price FROM stock_prices WHERE price < 0 OR price > 1000
UNION ALL SELECT false, id, symbol, price FROM stock_prices WHERE price <= 0 OR price >= 1000
"""

PRICES_OUTSIDE_BAR = """
SELECT id, symbol, price, low, high FROM stock_prices WHERE volume > 0 AND (price < low OR price > high)
"""

TICKS_MISSING_INGESTED_AT = (
    "SELECT id, symbol, event_time FROM stock_prices WHERE ingested_at IS NULL"
)

DUPLICATE_MODEL_SCORES = """
SELECT sentiment_id, count(*) AS row_count FROM sentiment_scores WHERE scorer = 'model'
GROUP BY sentiment_id HAVING count(sentiment_id) > 1
"""

DAYS_WITHOUT_HIGH = f"""
SELECT symbol, {utc_date_sql("event_time")} AS date, count(*) AS row_count FROM stock_prices
GROUP BY 1, 2 HAVING count(high) = 0
"""

DAYS_WITH_CONSTANT_OPEN = f"""
SELECT symbol, {utc_date_sql("event_time")} AS date, max(open) AS only_value, count(*) AS row_count FROM stock_prices
GROUP BY 1, 2 HAVING count(DISTINCT open) = 1
"""

SYMBOLS_MISSING_OPENS = """
SELECT symbol, count(*) AS row_count, count(open) / count(*) AS not_null_proportion FROM stock_prices
GROUP BY symbol HAVING 100 * count(open) < 99 * count(*)
"""

PLACEHOLDER_SECTORS = """
SELECT sector, count(*) AS row_count FROM watched_symbols WHERE sector IN ('N/A', 'unknown', 'TBD', '') GROUP BY sector
"""

BLANK_REQUEST_FIELDS = """
SELECT request_id, column_name, text = '' AS empty_untrimmed
FROM (UNPIVOT watchlist_requests ON symbol, company, sector INTO NAME column_name VALUE text)
WHERE replace(text, ' ', '') = ''
"""

STALE_SYMBOLS = f"""
SELECT symbol, max(event_time) AS most_recent, {days_ago_sql(1)} AS threshold FROM stock_prices
GROUP BY symbol HAVING most_recent < threshold
"""

DUPLICATE_TICK_KEYS = """
SELECT symbol, event_time, count(*) AS row_count FROM stock_prices GROUP BY 1, 2 HAVING count(*) > 1
"""

ID_GAPS = """
SELECT id, lag(id) OVER (ORDER BY id) AS previous_id, id - previous_id - 1 AS missing FROM stock_prices
QUALIFY missing != 0
"""

FORECAST_RANGE_VIOLATIONS = """
SELECT id, symbol, predicted_at AS lower_bound, evaluated_at AS upper_bound,
       lead(predicted_at) OVER w AS next_lower_bound, coalesce(predicted_at < evaluated_at, false) AS bounds_ok,
       coalesce(evaluated_at <= next_lower_bound, lead(id) OVER w IS NULL) AS gap_ok
FROM price_predictions WHERE evaluated_at IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY predicted_at NULLS LAST, evaluated_at, id)
QUALIFY NOT (bounds_ok AND gap_ok)
"""

UNWATCHED_TICKS = f"SELECT id, symbol, event_time FROM stock_prices WHERE price > 0 AND NOT {IS_ACTIVE}"

LOG_COUNT_MISMATCHES = """
WITH a AS (SELECT symbol, count(*) AS num_rows FROM price_predictions GROUP BY symbol),
     b AS (SELECT symbol, count(*) AS num_rows FROM price_direction_predictions GROUP BY symbol)
SELECT 'a' AS side, * FROM (FROM a EXCEPT FROM b) UNION ALL SELECT 'b', * FROM (FROM b EXCEPT FROM a)
"""

SCORE_COUNTS = """
WITH a AS (SELECT symbol, count(*) AS count_a FROM sentiment_scores WHERE scorer = 'model' GROUP BY symbol),
     b AS (SELECT symbol, count(*) AS count_b FROM sentiment_scores WHERE scorer = 'lexicon' GROUP BY symbol)
SELECT symbol, count_a, count_b, abs(count_a - count_b) AS diff_count,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS row_count_delta
FROM a FULL JOIN b USING (symbol) WHERE symbol IS NOT NULL
"""

UNMATCHED_HEADLINES = """
WITH a AS (SELECT symbol, headline FROM sentiment_scores WHERE scorer = 'lexicon'),
     b AS (SELECT symbol, headline FROM sentiment_scores WHERE scorer = 'model')
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
"""

GATE_METRICS = f"""
SELECT max(date) AS last_date, ({utc_date_sql(days_ago_sql(0))} - last_date)::INT AS days_since_last_update,
       coalesce(days_since_last_update <= 7, true) AS recency_passed,
       (SELECT count(*) FROM daily_stock_summary) AS source_rows, count(*) AS mart_rows,
       count(*) = (SELECT count(*) FROM daily_stock_summary) AS rowcount_passed
FROM ({STOCK_PERFORMANCE})
"""
