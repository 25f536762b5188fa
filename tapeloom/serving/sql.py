"""Reference DuckDB SQL for the serving views. Tests run it on the input tables to validate the Spark jobs."""

from tapeloom.market.sql import SYMBOL_SNAPSHOT, days_ago_sql, exact_ratio_sql


def _latest_rows_sql(
    source: str, time_col: str, limit: int = 1, keys: str = "symbol"
) -> str:
    row_number_sql = f"row_number() OVER (PARTITION BY {keys} ORDER BY {time_col} DESC NULLS FIRST, id DESC)"
    return f"(SELECT *, {row_number_sql}::INT AS position FROM {source} QUALIFY {row_number_sql} <= {limit})"


_LEXICON_SCORES = "sentiment_scores WHERE scorer = 'lexicon'"
_LATEST_FORECAST = _latest_rows_sql("price_predictions", "predicted_at")
_LATEST_DIRECTION_PREDICTION = _latest_rows_sql(
    "price_direction_predictions WHERE symbol IS NOT NULL", "predicted_at"
)

DASHBOARD = f"""
SELECT symbol, price, ma5, ma20, ma5_signal, pct_change, sentiment, score.confidence AS sentiment_confidence,
       predicted_direction AS lstm_direction, predicted_change::DECIMAL(18,4) AS lstm_change,
       predicted_dir AS nn_direction, report AS llm_report
FROM ({SYMBOL_SNAPSHOT})
LEFT JOIN {_latest_rows_sql(_LEXICON_SCORES, "analyzed_at")} score USING (symbol)
LEFT JOIN {_LATEST_FORECAST} USING (symbol)
LEFT JOIN {_LATEST_DIRECTION_PREDICTION} USING (symbol)
LEFT JOIN {_latest_rows_sql("llm_reports", "generated_at")} USING (symbol)
"""

PRICES_VIEW = f"""
SELECT symbol, position, id, t.price, open, high, low, t.volume, t.event_time, ingested_at,
       s.event_time AS snapshot_time, s.volume AS snapshot_volume, s.price AS snapshot_price,
       ma5, ma20, pct_change, ma5_signal
FROM {_latest_rows_sql("stock_prices", "ingested_at", 10)} t LEFT JOIN ({SYMBOL_SNAPSHOT}) s USING (symbol)
"""

SENTIMENT_VIEW = f"""
SELECT symbol, scorer, position, id, headline, sentiment, confidence, analyzed_at
FROM {_latest_rows_sql("sentiment_scores", "analyzed_at", 5, "symbol, scorer")}
WHERE symbol IS NOT NULL AND scorer IN ('lexicon', 'model')
"""

PREDICTIONS_VIEW = f"""
WITH accuracy AS (
    SELECT symbol, count(*) AS total, nullif(count(*) FILTER (direction_correct), 0) AS correct,
           {exact_ratio_sql("sum(price_error)", "count(price_error)", 18, 2)} AS avg_error
    FROM price_predictions WHERE evaluated_at IS NOT NULL GROUP BY symbol)
SELECT symbol, coalesce(f.position, 0) AS position, f.current_price, predicted_price,
       predicted_change::DECIMAL(18,4) AS predicted_change, predicted_direction, actual_price, direction_correct,
       f.predicted_at, evaluated_at, predicted_dir, confidence, prob_up, prob_down, c.predicted_at AS called_at,
       coalesce(total, 0) AS total, correct, avg_error
FROM {_latest_rows_sql("price_predictions", "predicted_at", 5)} f
FULL JOIN {_LATEST_DIRECTION_PREDICTION} c USING (symbol)
LEFT JOIN accuracy USING (symbol)
"""

LATEST_REPORT = f"SELECT symbol, report, model, generated_at FROM {_latest_rows_sql('llm_reports', 'generated_at')}"

SENTIMENT_SUMMARY = f"""
SELECT symbol, {exact_ratio_sql("sum(score_pos)", "count(score_pos)", 6, 3)} AS avg_positive,
       {exact_ratio_sql("sum(score_neg)", "count(score_neg)", 6, 3)} AS avg_negative,
       {exact_ratio_sql("sum(confidence)", "count(confidence)", 6, 3)} AS avg_confidence,
       first(sentiment ORDER BY votes DESC, sentiment) AS dominant
FROM (SELECT *, count(sentiment) OVER (PARTITION BY symbol, sentiment) AS votes FROM sentiment_scores
      WHERE scorer = 'model' AND symbol IS NOT NULL AND analyzed_at > {days_ago_sql(1)})
GROUP BY symbol
"""

SCORER_AGREEMENT = f"""
SELECT coalesce(l.sentiment, 'NONE') AS lexicon_sentiment, coalesce(m.sentiment, 'NONE') AS model_sentiment,
       count(*) AS headlines, avg(m.confidence) AS avg_model_confidence
FROM (FROM {_LEXICON_SCORES}) l
LEFT JOIN {_latest_rows_sql("sentiment_scores WHERE scorer = 'model'", "analyzed_at", 1, "sentiment_id")} m
       ON m.sentiment_id = l.id
GROUP BY 1, 2
"""

SYMBOL_CONTEXT = f"""
WITH news AS (
    SELECT symbol, list(headline ORDER BY position) AS texts, list(sentiment ORDER BY position) AS sentiments,
           list(confidence ORDER BY position) AS confidences
    FROM {_latest_rows_sql(_LEXICON_SCORES, "analyzed_at", 3)} GROUP BY symbol)
SELECT symbol, price, ma5, ma20, ma5_signal, IF(price IS NOT NULL, coalesce(pct_change, 0), NULL) AS pct_change,
       s.volume, date AS last_date,
       IF(date IS NOT NULL, coalesce(daily_return, 0), NULL)::DECIMAL(18,4) AS daily_return,
       nullif(close, 0) AS daily_close, coalesce(texts, []) AS headlines,
       coalesce(sentiments, []) AS headline_sentiments, coalesce(confidences, []) AS headline_confidences,
       avg_positive, avg_negative, avg_confidence, dominant, f.current_price, predicted_price,
       predicted_change::DECIMAL(18,4) AS predicted_change, predicted_direction,
       predicted_dir, confidence, prob_up, prob_down
FROM (SELECT symbol FROM watched_symbols WHERE is_active)
LEFT JOIN ({SYMBOL_SNAPSHOT}) s USING (symbol)
LEFT JOIN {_latest_rows_sql("daily_stock_summary", "date")} USING (symbol)
LEFT JOIN news USING (symbol)
LEFT JOIN (FROM ({SENTIMENT_SUMMARY}) WHERE avg_positive IS NOT NULL) USING (symbol)
LEFT JOIN {_LATEST_FORECAST} f USING (symbol)
LEFT JOIN {_LATEST_DIRECTION_PREDICTION} USING (symbol)
"""
