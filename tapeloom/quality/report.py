"""The nightly end-of-run quality report: counts and the latest rows of every layer and log, as one table."""

from functools import reduce

from pyspark.sql import DataFrame

from tapeloom.forecasting.evaluation import accuracy_by_symbol
from tapeloom.operators.slicing import Slicing
from tapeloom.operators.windows import row_number, with_window_metrics
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec
from tapeloom.warehouse import Warehouse

PREVIEW_CHARACTERS = 150

QUALITY_REPORT = TableSpec(
    "quality_report",
    {
        "section": "string",
        "position": "bigint",
        "symbol": "string",
        "figure": "double",
        "preview": "string",
        "row_json": "string",
    },
)

_LINE_ORDER = ("_age", "_rank", "symbol")


def quality_report(lake: Warehouse) -> DataFrame:
    """Build the 13-section quality report.

    Each row has a 1-based position in its section, a key metric in ``figure`` and its main fields as JSON.
    """
    sections = [
        lines.selectExpr(f"'{name}' AS section", "*")
        for name, lines in _build_sections(lake).items()
    ]
    lines = materialize(reduce(DataFrame.unionByName, sections))
    numbered = with_window_metrics(
        lines, Slicing.fit(lines, ["section"], _LINE_ORDER), {"position": row_number()}
    )
    return numbered.select(*QUALITY_REPORT.columns)


def _build_sections(lake: Warehouse) -> dict[str, DataFrame]:
    lexicon_scores, model_scores = (
        lake.scores.read().filter(f"scorer = '{scorer}'")
        for scorer in ("lexicon", "model")
    )
    forecasts = lake.forecasts.read()
    directions = lake.direction_calls.read()
    reports = lake.reports.read().selectExpr(
        "*", f"left(report, {PREVIEW_CHARACTERS}) AS preview"
    )
    metrics = lake.daily_metrics.read()
    silver_count_line = None
    if not (lake.silver.is_written or lake.daily_metrics.is_written):
        # The metrics already require computing silver, so reuse their tick counts for its row count.
        metrics = materialize(
            metrics.select("symbol", "date", "close", "price_volatility", "tick_count")
        )
        silver_count_line = _row_count_line(metrics, "coalesce(sum(tick_count), 0)")
    return {
        "bronze": _row_count_line(lake.bronze.read()),
        "silver": silver_count_line or _row_count_line(lake.silver.read()),
        "snapshot": _to_report_lines(
            lake.snapshot.read(), "price", "price, ma5, ma20, ma5_signal, pct_change"
        ),
        "stats": _to_report_lines(
            lake.symbol_stats.read(),
            "total_days",
            "total_days, avg_daily_return, volatility",
        ),
        "accuracy": _to_report_lines(
            accuracy_by_symbol(forecasts), "total", "total, correct, avg_error"
        ),
        "metrics": _latest_daily_lines(
            metrics, 5, "close", "close, price_volatility, tick_count"
        ),
        "performance": _latest_daily_lines(
            lake.performance.read(),
            5,
            "cumulative_return",
            "close, cumulative_return, daily_rank",
            rank="daily_rank",
        ),
        "summary": _latest_log_lines(
            lake.daily_summary.read(),
            5,
            "created_at",
            "close",
            "date, close, daily_return",
        ),
        "lexicon": _latest_log_lines(
            lexicon_scores, 10, "analyzed_at", "confidence", "sentiment, confidence"
        ),
        "model": _latest_log_lines(
            model_scores, 10, "analyzed_at", "confidence", "sentiment, confidence"
        ),
        "forecasts": _latest_log_lines(
            forecasts,
            5,
            "predicted_at",
            "predicted_price",
            "current_price, predicted_price",
        ),
        "directions": _latest_log_lines(
            directions,
            10,
            "predicted_at",
            "confidence",
            "current_price, predicted_dir, confidence",
        ),
        "reports": _latest_log_lines(reports, 6, "generated_at", "NULL", "model"),
    }


def _to_report_lines(
    df: DataFrame, metric: str, fields: str, age: str = "0", rank: str = "0"
) -> DataFrame:
    """Convert rows to report lines, with age, rank and symbol as sort keys."""
    return df.selectExpr(
        "symbol",
        f"double({metric}) AS figure",
        "preview" if "preview" in df.columns else "string(NULL) AS preview",
        f"to_json(struct(symbol, {fields})) AS row_json",
        f"bigint({age}) AS _age",
        f"bigint({rank}) AS _rank",
    )


def _row_count_line(df: DataFrame, count_sql: str = "count(*)") -> DataFrame:
    return _to_report_lines(
        df.selectExpr("string(NULL) AS symbol", f"{count_sql} AS total_rows"),
        "total_rows",
        "total_rows",
    )


def _latest_daily_lines(
    df: DataFrame, limit: int, metric: str, fields: str, rank: str = "0"
) -> DataFrame:
    return _top_n_lines(df, limit, metric, f"date, {fields}", "-unix_date(date)", rank)


def _latest_log_lines(
    df: DataFrame, limit: int, time_column: str, metric: str, fields: str
) -> DataFrame:
    return _top_n_lines(
        df,
        limit,
        metric,
        f"{fields}, {time_column}",
        f"-unix_micros({time_column})",
        "-id",
    )


def _top_n_lines(
    df: DataFrame, limit: int, metric: str, fields: str, age: str, rank: str
) -> DataFrame:
    top_rows = (
        df.selectExpr("*", f"{age} AS _age", f"{rank} AS _rank")
        .orderBy(*_LINE_ORDER)
        .limit(limit)
    )
    return _to_report_lines(top_rows, metric, fields, "_age", "_rank")
