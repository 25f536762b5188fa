"""Reference DuckDB SQL for the reshaping queries. Tests run it on the input tables to validate the Spark jobs."""

SECTOR_VOLUMES = """
SELECT date, coalesce(sum(volume) FILTER (sector = 'Technology'), 0)::BIGINT AS technology,
       coalesce(sum(volume) FILTER (sector = 'Health Care'), 0)::BIGINT AS health_care,
       coalesce(sum(volume) FILTER (sector = 'Oil & Gas'), 0)::BIGINT AS oil__gas,
       coalesce(sum(volume) FILTER (sector = 'E-Commerce'), 0)::BIGINT AS e_commerce,
       coalesce(sum(volume) FILTER (sector = '3D Printing'), 0)::BIGINT AS _3d_printing
FROM daily_stock_summary LEFT JOIN watched_symbols USING (symbol)
GROUP BY date
"""

TIDY_REQUESTS = """
SELECT request_id AS src_request_id, nullif(request_type, '') AS src_request_type, nullif(symbol, '') AS src_symbol,
       nullif(company, '') AS src_company, nullif(sector, '') AS src_sector
FROM watchlist_requests
"""

UNIONED_PREDICTIONS = """
SELECT 'price_predictions' AS source_table, * EXCLUDE (model_type)
       REPLACE (predicted_change::DECIMAL(18,4) AS predicted_change, price_error::DECIMAL(18,4) AS price_error)
FROM price_predictions
UNION ALL BY NAME
SELECT 'price_direction_predictions' AS source_table, * FROM price_direction_predictions
"""

FORECAST_FIELDS = " UNION ALL ".join(
    f"SELECT id, symbol, '{name}' AS field_name, {name}::VARCHAR AS value FROM price_predictions"
    for name in """current_price predicted_price predicted_change predicted_direction
                   actual_price actual_direction price_error direction_correct""".split()
)

DAILY_KEYS = """
SELECT id, md5(concat(symbol, '-', date)) AS day_key, md5(concat(symbol, '-', date, '-', volume)) AS version_key
FROM daily_stock_summary
"""

DAILY_ARITHMETIC = """
SELECT id, (ifnull(open, 0) + ifnull(high, 0) + ifnull(low, 0) + ifnull(close, 0))::DECIMAL(18,4) AS price_sum,
       (ifnull(high, 0) - ifnull(low, 0))::DECIMAL(18,4) AS day_range, close / nullif(volume, 0) AS close_per_volume
FROM daily_stock_summary
"""

FEED_URL_PARTS = """
SELECT feed_id, split_part(split_part(replace(address, 'android-app://', ''), '/', 1), '?', 1) AS host,
       CASE WHEN contains(address, '/') THEN split_part(address[strpos(address, '/') + 1:], '?', 1)
            WHEN contains(address, '?') THEN '' ELSE address END AS path,
       nullif(split_part(split_part(url, 'region=', 2), '&', 1), '') AS region
FROM (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS address FROM news_feeds WHERE url IS NOT NULL)
UNION ALL SELECT feed_id, NULL, NULL, NULL FROM news_feeds WHERE url IS NULL
"""
