"""DuckDB reference queries for model inputs and evaluations. Tests compare the Spark jobs' output against these."""

from tapeloom.forecasting.features import FEATURES
from tapeloom.market.sql import (
    CLEAN_TICKS,
    ENRICHED_TICKS,
    IS_ACTIVE,
    RUN_TIME,
    utc_date_sql,
    days_ago_sql,
    exact_ratio_sql,
)


def matched(predictions_sql: str) -> str:
    """Return SQL that inner joins each prediction to the first clean tick in the following 48 hours."""
    return f"""
        SELECT p.*, t.event_time AS tick_time, t.price AS tick_price,
               IF(t.price > p.current_price, 'UP', 'DOWN') AS tick_direction
        FROM ({predictions_sql}) p JOIN ({CLEAN_TICKS}) t USING (symbol)
        WHERE t.event_time > p.predicted_at AND t.event_time < p.predicted_at + INTERVAL 48 HOUR
        QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY t.event_time) = 1"""


DIRECTION_FEATURES = f"""
SELECT symbol, event_time, price_change::DOUBLE AS price_change, pct_change::DOUBLE AS pct_change,
       ma5 / price AS ma5_ratio, ma20 / price AS ma20_ratio, volume / 1e6 AS volume_m, (ma5 - ma20) / ma20 AS ma_gap,
       (next_price > price)::INT AS label
FROM ({ENRICHED_TICKS})
WHERE price_change IS NOT NULL AND next_price IS NOT NULL AND {IS_ACTIVE}
"""

_Z_SCORES = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS z_{name}"
    for name in FEATURES
)
STANDARDIZED_FEATURES = (
    f"SELECT symbol, event_time, {_Z_SCORES} FROM ({DIRECTION_FEATURES})"
)

_HISTORY = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY event_time)::INT AS position, event_time, price,
       count(*) OVER (PARTITION BY symbol) AS tick_count
FROM ({CLEAN_TICKS}) WHERE {IS_ACTIVE}
QUALIFY tick_count >= 70
"""

HISTORY_WINDOW = f"SELECT * FROM ({_HISTORY}) WHERE position <= 4000"

PRICE_SEQUENCES = f"""
WITH scaled AS (
    SELECT *, coalesce((price - min(price) OVER s) / nullif(max(price) OVER s - min(price) OVER s, 0), 0) AS target
    FROM ({_HISTORY}) WINDOW s AS (PARTITION BY symbol))
SELECT symbol, position::BIGINT - 20 AS sequence_no,
       list(target) OVER (PARTITION BY symbol ORDER BY position ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS inputs,
       target, event_time AS target_time, price::DOUBLE AS target_price,
       IF(5 * (position - 20) <= 4 * (tick_count - 20), 'train', 'test') AS split
FROM scaled
QUALIFY position > 20
"""

FORECAST_OUTCOMES = f"""
SELECT id, symbol, tick_time AS actual_time, tick_price AS actual_price, tick_direction AS actual_direction,
       abs(tick_price - predicted_price)::DECIMAL(18,4) AS price_error,
       (predicted_direction = tick_direction) IS TRUE AS direction_correct
FROM ({matched("FROM price_predictions WHERE evaluated_at IS NULL")})
"""

EVALUATED_FORECASTS = f"""
SELECT p.id, p.symbol, current_price, predicted_price, predicted_direction, predicted_at,
       coalesce(o.actual_price, p.actual_price) AS actual_price,
       coalesce(o.actual_direction, p.actual_direction) AS actual_direction,
       coalesce(o.price_error, p.price_error) AS price_error,
       coalesce(o.direction_correct, p.direction_correct) AS direction_correct,
       IF(o.id IS NULL, evaluated_at, {RUN_TIME}) AS evaluated_at,
       {exact_ratio_sql("o.price_error * 100", "o.actual_price", 22)} AS pct_error
FROM price_predictions p LEFT JOIN ({FORECAST_OUTCOMES}) o ON o.id = p.id AND predicted_at < {days_ago_sql(1)}
"""

BATCH_ACCURACY = f"""
SELECT count(*) AS evaluated, count(*) FILTER (direction_correct) AS correct,
       {exact_ratio_sql("correct * 100", "evaluated", 4, 1)} AS accuracy_pct
FROM ({EVALUATED_FORECASTS}) WHERE pct_error IS NOT NULL
HAVING count(*) > 0
"""

ACCURACY_REPORT = f"""
SELECT symbol, count(*) AS total_predictions, nullif(count(*) FILTER (direction_correct), 0) AS correct,
       {exact_ratio_sql("sum(price_error)", "count(price_error)", 18)} AS avg_price_error,
       {exact_ratio_sql("correct * 100", "total_predictions", 4, 1)} AS direction_accuracy_pct,
       row_number() OVER (ORDER BY direction_accuracy_pct DESC NULLS FIRST, symbol) AS position
FROM price_predictions WHERE evaluated_at IS NOT NULL
GROUP BY symbol
"""

DIRECTION_CALL_ACCURACY = f"""
WITH due AS (
    FROM price_direction_predictions
    WHERE symbol IS NOT NULL AND current_price IS NOT NULL AND predicted_dir IS NOT NULL
      AND predicted_at < {days_ago_sql(1)})
SELECT due.symbol, count(*) AS calls, count(tick_time) AS matched,
       count(*) FILTER (due.predicted_dir = tick_direction) AS correct,
       {exact_ratio_sql("correct * 100", "count(tick_time)", 4, 1)} AS accuracy_pct
FROM due LEFT JOIN ({matched("FROM due")}) USING (id)
GROUP BY 1
"""

# Expected backtest output, excluding the model predictions.
REPLAYED_NIGHTS = f"""
WITH clean AS (SELECT * FROM ({CLEAN_TICKS}) WHERE {IS_ACTIVE}), nights AS (
    SELECT DISTINCT symbol, ({utc_date_sql("event_time")} + TIME '21:30') AT TIME ZONE 'UTC' AS predicted_at
    FROM clean WHERE isodow({utc_date_sql("event_time")}) <= 5
)
SELECT symbol, predicted_at, count(*) FILTER (event_time <= predicted_at) AS history_ticks,
       arg_max(price, event_time) FILTER (event_time <= predicted_at) AS current_price,
       arg_min(price, event_time) FILTER (event_time > predicted_at) AS actual_price
FROM nights JOIN clean USING (symbol)
WHERE event_time < predicted_at + INTERVAL 48 HOUR
GROUP BY symbol, predicted_at
HAVING history_ticks >= 70
"""
