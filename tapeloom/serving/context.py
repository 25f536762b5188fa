"""Per-symbol report context, rendered as a flat row, a JSON document or a prompt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import (
    format_dollars,
    format_signed_percent,
    format_thousands,
    format_two_decimals,
)
from tapeloom.market.watchlist import get_active_symbols
from tapeloom.operators.topk import latest, latest_n
from tapeloom.serving.views import left_join_all, sentiment_summary
from tapeloom.sources.schemas import PROBABILITY
from tapeloom.warehouse import Warehouse

CONTEXT_HEADLINES = 3
MISSING = "N/A"
REQUEST = (
    "Using only these figures, write exactly three sentences: the first on the price trend, the second on the news "
    "sentiment and the third on the short-term outlook. Stay within 100 words."
)

_HEADLINES_TYPE = (
    f"array<struct<text: string, sentiment: string, confidence: {PROBABILITY}>>"
)


def build_context(warehouse: Warehouse) -> DataFrame:
    """Build one row per active symbol, with a ``headlines`` array and a struct per other source (null if missing)."""
    snapshot = warehouse.snapshot.read().selectExpr(
        "symbol",
        "struct(price, ma5, ma20, ma5_signal, coalesce(pct_change, 0) AS pct_change, volume) AS snapshot",
    )
    daily = latest(warehouse.daily_summary.read(), "date").selectExpr(
        "symbol",
        """struct(date AS last_date, coalesce(daily_return, 0) AS daily_return,
                  nullif(close, 0) AS daily_close) AS daily""",
    )
    headlines = (
        latest_n(
            warehouse.scores.read().filter("scorer = 'lexicon'"),
            "analyzed_at",
            CONTEXT_HEADLINES,
        )
        .selectExpr(
            "symbol",
            "position",
            "struct(headline AS text, sentiment, confidence) AS item",
        )
        .groupBy("symbol")
        .agg(
            F.expr("sort_array(collect_list(struct(position, item))).item AS headlines")
        )
    )
    sentiment = (
        sentiment_summary(warehouse.scores.read(), warehouse.as_of)
        .filter("avg_positive IS NOT NULL")
        .selectExpr(
            "symbol",
            "struct(avg_positive, avg_negative, avg_confidence, dominant) AS sentiment",
        )
    )
    forecast = latest(warehouse.forecasts.read(), "predicted_at").selectExpr(
        "symbol",
        "struct(current_price, predicted_price, predicted_change, predicted_direction AS direction) AS forecast",
    )
    direction = latest(warehouse.direction_calls.read(), "predicted_at").selectExpr(
        "symbol",
        "struct(predicted_dir AS direction, confidence, prob_up, prob_down) AS call",
    )
    symbols = get_active_symbols(warehouse.watchlist.read())
    context = left_join_all(
        symbols, snapshot, daily, headlines, sentiment, forecast, direction
    )
    return context.withColumn(
        "headlines", F.expr(f"coalesce(headlines, CAST(array() AS {_HEADLINES_TYPE}))")
    )


def flatten_context(context: DataFrame) -> DataFrame:
    """Flatten the context's struct fields into top-level columns."""
    return context.selectExpr(
        "symbol",
        "snapshot.*",
        "daily.*",
        "headlines.text AS headlines",
        "headlines.sentiment AS headline_sentiments",
        "headlines.confidence AS headline_confidences",
        "sentiment.*",
        "forecast.current_price",
        "forecast.predicted_price",
        "forecast.predicted_change",
        "forecast.direction AS predicted_direction",
        "call.direction AS predicted_dir",
        "call.confidence",
        "call.prob_up",
        "call.prob_down",
    )


def with_json(context: DataFrame) -> DataFrame:
    """Add ``data_snapshot``, the context serialized as JSON. Keys for missing sources are omitted."""
    struct_expr = """struct(symbol, snapshot.*, daily.*, headlines AS sentiment_headlines, sentiment AS nn_sentiment,
                         forecast AS lstm_prediction, call AS nn_direction)"""
    return context.selectExpr(
        "*", f"to_json({struct_expr}, map('ignoreNullFields', 'true')) AS data_snapshot"
    )


def with_prompt(context: DataFrame, request: str = REQUEST) -> DataFrame:
    """Add six formatted metric columns and a ``prompt`` containing the context followed by ``request``."""
    formatted_cols = {
        "price_text": _fill_missing(format_dollars("snapshot.price")),
        "ma5_text": _fill_missing(format_dollars("snapshot.ma5")),
        "ma20_text": _fill_missing(format_dollars("snapshot.ma20")),
        "signal_text": _fill_missing("snapshot.ma5_signal"),
        "return_text": format_signed_percent("coalesce(daily.daily_return, 0)"),
        "volume_text": format_thousands("coalesce(snapshot.volume, 0)"),
    }
    header_template = (
        "Market briefing for the stock %s.\n"
        "Last price %s, against averages of %s (5 ticks) and %s (20 ticks); signal %s.\n"
        "Latest daily return %s; latest volume %s."
    )
    lines = [
        F.format_string(header_template, "symbol", *formatted_cols),
        *(
            _format_headline(f"get(headlines, {index})")
            for index in range(CONTEXT_HEADLINES)
        ),
        _format_line(
            "sentiment",
            "Model sentiment: mostly %s (positive %s, negative %s).",
            "sentiment.dominant",
            format_two_decimals("sentiment.avg_positive"),
            format_two_decimals("sentiment.avg_negative"),
        ),
        _format_line(
            "forecast",
            "Price forecast: %s (%s, %s).",
            format_dollars("forecast.predicted_price"),
            format_signed_percent("forecast.predicted_change"),
            "forecast.direction",
        ),
        _format_line(
            "call",
            "Direction call: %s (confidence %s, chance of a rise %s).",
            "call.direction",
            format_two_decimals("call.confidence"),
            format_two_decimals("call.prob_up"),
        ),
    ]
    return context.withColumns(formatted_cols).withColumn(
        "prompt", F.concat_ws("\n", *lines, F.lit(request))
    )


def _format_headline(item: str) -> Column:
    text = F.expr(f"{item}.text")
    sentiment = F.expr(f"{item}.sentiment")
    confidence = format_two_decimals(f"{item}.confidence")
    return _format_line(
        f"{item}.text", "Headline: %s (%s, confidence %s)", text, sentiment, confidence
    )


def _format_line(required_expr: str, template: str, *values: Column | str) -> Column:
    """Render the template, or return null to omit the line if ``required_expr`` is null."""
    return F.when(
        F.expr(f"{required_expr} IS NOT NULL"),
        F.format_string(template, *map(_fill_missing, values)),
    )


def _fill_missing(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(MISSING))
