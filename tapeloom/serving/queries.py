"""Entry points for the views and reports. ``run`` options are passed to :class:`~tapeloom.warehouse.Warehouse`.

Where accepted, ``symbol`` is case-insensitive and filters the result to that symbol.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.serving import context, reports, views
from tapeloom.serving.clients import OfflineClient, TextClient
from tapeloom.serving.views import filter_by_symbol
from tapeloom.warehouse import Warehouse


def dashboard(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Return each symbol's latest price, signal, sentiment, forecast, direction prediction and report."""
    warehouse = Warehouse(spark, input_dir, **run)
    sources = (
        warehouse.snapshot,
        warehouse.scores,
        warehouse.forecasts,
        warehouse.direction_calls,
        warehouse.reports,
    )
    return views.dashboard(*(table.read() for table in sources))


def prices_view(
    spark: SparkSession,
    input_dir: str,
    symbol: str | None = None,
    limit: int = 10,
    **run,
) -> DataFrame:
    """Return each symbol's most recently ingested raw ticks, joined with the gold snapshot."""
    warehouse = Warehouse(spark, input_dir, **run)
    return views.prices_view(
        filter_by_symbol(warehouse.bronze.read(), symbol),
        filter_by_symbol(warehouse.snapshot.read(), symbol),
        limit,
    )


def sentiment_view(
    spark: SparkSession, input_dir: str, symbol: str | None = None, **run
) -> DataFrame:
    """Return each symbol's five latest lexicon scores and five latest model scores."""
    return views.sentiment_view(
        filter_by_symbol(Warehouse(spark, input_dir, **run).scores.read(), symbol)
    )


def predictions_view(
    spark: SparkSession, input_dir: str, symbol: str | None = None, **run
) -> DataFrame:
    """Return each symbol's five latest forecasts with outcomes, latest direction prediction and accuracy to date."""
    warehouse = Warehouse(spark, input_dir, **run)
    forecasts, directions = (
        filter_by_symbol(table.read(), symbol)
        for table in (warehouse.forecasts, warehouse.direction_calls)
    )
    return views.predictions_view(forecasts, directions)


def latest_report(
    spark: SparkSession, input_dir: str, symbol: str | None = None, **run
) -> DataFrame:
    """Return the latest generated report for each symbol."""
    return views.latest_report(
        filter_by_symbol(Warehouse(spark, input_dir, **run).reports.read(), symbol)
    )


def sentiment_summary(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Aggregate each symbol's model sentiment over the last day."""
    warehouse = Warehouse(spark, input_dir, **run)
    return views.sentiment_summary(warehouse.scores.read(), warehouse.as_of)


def scorer_agreement(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Cross-tabulate lexicon sentiment against the latest model sentiment for the same headlines."""
    return views.scorer_agreement(Warehouse(spark, input_dir, **run).scores.read())


def symbol_context(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Return the report context as one flat row per active symbol."""
    return context.flatten_context(
        context.build_context(Warehouse(spark, input_dir, **run))
    )


def context_json(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Serialize each active symbol's report context to JSON, with counts of populated sections and headlines."""
    return context.with_json(
        context.build_context(Warehouse(spark, input_dir, **run))
    ).selectExpr(
        "symbol",
        "data_snapshot",
        "int(sentiment IS NOT NULL) + int(forecast IS NOT NULL) + int(call IS NOT NULL) AS nested_sections",
        "size(headlines) AS headline_count",
    )


def report_prompts(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Render each active symbol's context as a prompt for a three-sentence analysis."""
    context_df = context.build_context(Warehouse(spark, input_dir, **run))
    return context.with_prompt(context_df).drop(*context_df.columns[1:])


def generate_reports(
    spark: SparkSession,
    input_dir: str,
    client: TextClient | None = None,
    concurrency: int = reports.DEFAULT_CONCURRENCY,
    **run,
) -> DataFrame:
    """Generate a short LLM report per active symbol and append it to the report log. The default client is a stub."""
    warehouse = Warehouse(spark, input_dir, **run)
    return reports.generate_reports(
        warehouse, client or OfflineClient(), concurrency=concurrency
    ).drop("id")
