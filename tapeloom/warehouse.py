"""Access to the input and output tables of a pipeline run."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeloom.functions.times import to_utc
from tapeloom.market import gold, marts, silver
from tapeloom.settings import default_run_time, parallelism
from tapeloom.sources import schemas
from tapeloom.sources.catalog import create_view
from tapeloom.sources.files import Folder
from tapeloom.sources.scratch import new_scratch_path
from tapeloom.sources.table import TableSpec, Table, by_day, by_week

BATCH_BYTES_PER_TASK = 256 * 2**20
# Pass as ``files_per_batch`` to process all available files in a single batch.
ALL_FILES = 2**31 - 1
# Output subdirectory that ticks are published to when the caller specifies no topic.
TOPIC_FOLDER = "tick_topic"

INPUTS = {
    "stock_prices": schemas.STOCK_PRICES,
    "tick_messages": schemas.TICK_MESSAGES,
    "quote_bars": schemas.QUOTE_BARS,
    "watchlist_requests": schemas.WATCHLIST_REQUESTS,
    "news_feeds": schemas.NEWS_FEEDS,
    "labelled_headlines": schemas.LABELLED_HEADLINES,
}

BRONZE = TableSpec("stock_prices", schemas.BRONZE, by_day("ingested_at"))
DAILY_SUMMARY = TableSpec(
    "daily_stock_summary", schemas.DAILY_STOCK_SUMMARY, "trunc(date, 'month')"
)
WATCHLIST = TableSpec("watched_symbols", schemas.WATCHED_SYMBOLS)
SCORES = TableSpec("sentiment_scores", schemas.SCORE_LOG, by_week("analyzed_at"))
FORECASTS = TableSpec(
    "price_predictions", schemas.PRICE_PREDICTIONS, by_week("predicted_at")
)
DIRECTION_CALLS = TableSpec(
    "price_direction_predictions", schemas.PRICE_DIRECTION_PREDICTIONS
)
REPORTS = TableSpec("llm_reports", schemas.LLM_REPORTS)

SILVER = TableSpec("stock_prices_silver", schemas.SILVER, by_day("event_time"))
DAILY_METRICS = TableSpec("gold_daily_metrics", schemas.DAILY_METRICS)
SNAPSHOT = TableSpec("gold_symbol_snapshot", schemas.SYMBOL_SNAPSHOT)
PERFORMANCE = TableSpec("stock_performance", schemas.STOCK_PERFORMANCE)
SYMBOL_STATS = TableSpec("symbol_stats", schemas.SYMBOL_STATS)


class Warehouse:
    """Provides the tables for a given input directory, output directory and run time.

    The input directory is read-only and contains ``<table>.parquet`` files or directories. For tables that jobs
    maintain, such as bronze and the logs, these are referenced in place as the initial state. All writes go to the
    output directory, by default a new one under ``spark.checkpoint.dir``. A layer that is not yet materialized is
    derived from its sources on read, so every job can run standalone. If ``adopt`` is false, all tables start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        as_of: datetime | None = None,
        catalog_schema: str | None = None,
        adopt: bool = True,
    ) -> None:
        self.spark = spark
        self.as_of = to_utc(as_of or default_run_time())
        self.input = Folder(spark, input_dir)
        self.output = Folder(spark, output_dir or new_scratch_path(spark, "warehouse"))
        if not self.input.exists():
            raise FileNotFoundError(f"there is no input folder {self.input.path}")
        self.catalog_schema = (
            catalog_schema
            or f"tapeloom_{hashlib.sha1(self.output.path.encode()).hexdigest()[:12]}"
        )
        self._adopts = adopt
        self._tables: dict[str, Table] = {}

    def landed(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(INPUTS[name])).parquet(
            self.input.path_of(f"{name}.parquet")
        )

    def landed_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream, limiting batch size so that a backlog cannot overload the cluster."""
        reader = self.spark.readStream.schema(schemas.to_ddl(INPUTS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * parallelism(self.spark)
            )
        # The file stream source accepts a single file only if the path is a glob pattern.
        return reader.parquet(self.input.path_of(f"{{{name}.parquet}}"))

    def table(self, layout: TableSpec, **table_options) -> Table:
        """Return a cached handle to a table in the output directory."""
        if layout.name not in self._tables:
            self._tables[layout.name] = Table(
                self.spark, self.output.path, layout, **table_options
            )
        return self._tables[layout.name]

    def run_name(self, job: str) -> str:
        """Return the idempotency key that a job records when it appends this run's rows."""
        return f"{job}@{self.as_of.isoformat()}"

    def publish_view(self, name: str, source: Table, query: str) -> DataFrame:
        """Register ``query``, which reads ``{source}``, as a view that reflects all later changes to that table."""
        # Dropping a schema deletes its location, so use a directory that contains no tables.
        location = self.output.path_of("_catalog")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.catalog_schema} LOCATION ?", [location]
        )
        source_name = f"{self.catalog_schema}.{source.layout.name}"
        view_name = f"{self.catalog_schema}.{name}"
        source.publish(source_name)
        create_view(self.spark, view_name, query.format(source=source_name))
        return self.spark.table(view_name)

    def ticks(self) -> DataFrame:
        """Read ticks for time series calculations from silver if it is materialized, otherwise from bronze."""
        return (self.silver if self.silver.is_written else self.bronze).read()

    @property
    def bronze(self) -> Table:
        """Raw ticks, one row per poll."""
        return self._adopted(BRONZE)

    @property
    def daily_summary(self) -> Table:
        """Fetched daily bars, one row per symbol and date."""
        return self._adopted(DAILY_SUMMARY)

    @property
    def watchlist(self) -> Table:
        """Watched symbols, with soft deletes."""
        return self._adopted(WATCHLIST)

    @property
    def scores(self) -> Table:
        """Log of headline sentiment scores from the lexicon and the model."""
        return self._adopted(SCORES)

    @property
    def forecasts(self) -> Table:
        """Log of price forecasts and their outcomes."""
        return self._adopted(FORECASTS)

    @property
    def direction_calls(self) -> Table:
        """Log of price direction predictions."""
        return self._adopted(DIRECTION_CALLS)

    @property
    def reports(self) -> Table:
        """Log of generated reports."""
        return self._adopted(REPORTS)

    @property
    def silver(self) -> Table:
        """Cleaned ticks with moving averages and price changes."""
        return self.table(
            SILVER, derive=lambda: silver.build_silver(self.bronze.read(), self.as_of)
        )

    @property
    def daily_metrics(self) -> Table:
        """Ticks aggregated by symbol and day."""
        return self.table(
            DAILY_METRICS,
            derive=lambda: gold.daily_metrics(self.silver.read(), self.as_of),
        )

    @property
    def snapshot(self) -> Table:
        """Latest cleaned tick and signal for each symbol."""
        return self.table(
            SNAPSHOT,
            derive=lambda: silver.with_audit_columns(
                gold.build_snapshot_from_ticks(self.ticks()), self.as_of
            ),
        )

    @property
    def performance(self) -> Table:
        """Data mart of daily returns, trends and ranks."""
        return self.table(
            PERFORMANCE, derive=lambda: marts.stock_performance(self._staged_daily())
        )

    @property
    def symbol_stats(self) -> Table:
        """Data mart of return statistics per symbol."""
        return self.table(
            SYMBOL_STATS, derive=lambda: marts.symbol_stats(self._staged_daily())
        )

    def _staged_daily(self) -> DataFrame:
        return marts.stage_daily(self.daily_summary.read())

    def _adopted(self, layout: TableSpec) -> Table:
        filename = f"{layout.name}.parquet"
        should_adopt = self._adopts and self.input.exists(filename)
        return self.table(
            layout, adopt=self.input.path_of(filename) if should_adopt else None
        )
