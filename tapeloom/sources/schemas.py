"""Explicit schemas for all input tables and the main output tables. Schemas are never inferred from data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, str]

MONEY = "decimal(12,4)"
PROBABILITY = "decimal(6,4)"
# Files store percentages as decimal(8,4). Read them with higher precision so that a price spike cannot overflow.
PERCENT = "decimal(18,4)"
WIDE_PERCENT = "decimal(22,4)"

STOCK_PRICES = {
    "id": "bigint",
    "symbol": "string",
    **dict.fromkeys(["price", "open", "high", "low"], MONEY),
    "volume": "bigint",
    "market_cap": "bigint",
    "event_time": "timestamp",
    "ingested_at": "timestamp",
}
TICK_MESSAGES = {
    "msg_offset": "bigint",
    "msg_key": "string",
    "msg_value": "string",
    "received_at": "timestamp",
}
QUOTE_BARS = {
    "symbol": "string",
    "bar_size": "string",
    "bar_time": "timestamp",
    **dict.fromkeys(["open", "high", "low", "close"], "double"),
    "volume": "bigint",
    "fetched_at": "timestamp",
}
DAILY_PRICES = {
    "symbol": "string",
    "date": "date",
    **dict.fromkeys(["open", "high", "low", "close"], MONEY),
}
DAILY_STOCK_SUMMARY = {
    "id": "bigint",
    **DAILY_PRICES,
    "volume": "bigint",
    "daily_return": PERCENT,
    "created_at": "timestamp",
}
WATCHED_SYMBOLS = {
    "id": "bigint",
    **dict.fromkeys(["symbol", "company", "sector"], "string"),
    "is_active": "boolean",
    "added_at": "timestamp",
}
WATCHLIST_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    **dict.fromkeys(["request_type", "symbol", "company", "sector"], "string"),
}
NEWS_FEEDS = {
    "feed_id": "bigint",
    "symbol": "string",
    "url": "string",
    "fetched_at": "timestamp",
    "xml": "string",
}
LABELLED_HEADLINES = {"id": "bigint", "text": "string", "label": "int"}
SENTIMENT_SCORES = {
    "id": "bigint",
    "scorer": "string",
    "sentiment_id": "bigint",
    **dict.fromkeys(["symbol", "headline", "sentiment"], "string"),
    **dict.fromkeys(["score_neg", "score_neu", "score_pos", "confidence"], PROBABILITY),
    "analyzed_at": "timestamp",
}
PRICE_PREDICTIONS = {
    "id": "bigint",
    "symbol": "string",
    "current_price": MONEY,
    "predicted_price": MONEY,
    "predicted_change": PERCENT,
    "predicted_direction": "string",
    "actual_price": MONEY,
    "actual_direction": "string",
    "price_error": PERCENT,
    "direction_correct": "boolean",
    "model_type": "string",
    "predicted_at": "timestamp",
    "evaluated_at": "timestamp",
}
PRICE_DIRECTION_PREDICTIONS = {
    "id": "bigint",
    "symbol": "string",
    "current_price": MONEY,
    "predicted_dir": "string",
    **dict.fromkeys(["confidence", "prob_up", "prob_down"], PROBABILITY),
    "predicted_at": "timestamp",
}
LLM_REPORTS = {
    "id": "bigint",
    **dict.fromkeys(["symbol", "report", "model", "data_snapshot"], "string"),
    "generated_at": "timestamp",
}

# Lineage columns: the message offset for ticks ingested from the topic, and the headline origin for lexicon scores.
BRONZE = {**STOCK_PRICES, "msg_offset": "bigint"}
SCORE_LOG = {**SENTIMENT_SCORES, "position": "int", "source": "string"}

AVERAGES = {"ma5": "decimal(13,4)", "ma20": "decimal(13,4)"}
TICK_FIGURES = {**AVERAGES, "price_change": "decimal(14,4)", "pct_change": WIDE_PERCENT}
SILVER = {**BRONZE, **TICK_FIGURES, "processed_at": "timestamp", "layer": "string"}
DAILY_TOTALS = {**DAILY_PRICES, "total_volume": "bigint", "tick_count": "bigint"}
DAILY_METRICS = {
    **DAILY_TOTALS,
    "avg_pct_change": "decimal(23,4)",
    "price_volatility": "double",
    **AVERAGES,
    "processed_at": "timestamp",
}
LATEST_TICK = {
    "symbol": "string",
    "price": MONEY,
    **AVERAGES,
    "pct_change": WIDE_PERCENT,
    "volume": "bigint",
    "event_time": "timestamp",
    "ma5_signal": "string",
}
SYMBOL_SNAPSHOT = {**LATEST_TICK, "processed_at": "timestamp"}
STOCK_PERFORMANCE = {
    **DAILY_PRICES,
    "volume": "bigint",
    "daily_return": PERCENT,
    "day_category": "string",
    "cumulative_return": PERCENT,
    "avg_return_5d": "double",
    "volatility_5d": "double",
    "daily_rank": "bigint",
}
SYMBOL_STATS = {
    "symbol": "string",
    "total_days": "bigint",
    **dict.fromkeys(
        ["avg_daily_return", "best_day", "worst_day", "volatility", "total_return"],
        PERCENT,
    ),
    "positive_days": "bigint",
    "negative_days": "bigint",
    "last_updated": "date",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def build_cast_exprs(columns: Columns, source_columns: Iterable[str]) -> list[str]:
    """Build select expressions that cast to the target schema, filling missing columns with null."""
    quoted = {name: f"`{name}`" for name in source_columns}
    return [
        f"CAST({quoted.get(name, 'NULL')} AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast columns to match the target schema, filling missing columns with null."""
    return df.selectExpr(*build_cast_exprs(columns, df.columns))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
