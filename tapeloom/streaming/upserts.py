"""Micro-batch upserts for the daily bar, sentiment aggregate and forecast outcome tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.forecasting.evaluation import HORIZON, compute_forecast_outcomes
from tapeloom.functions.times import utc_date
from tapeloom.market.bars import UPSERT_COLUMNS, clean_daily_bars
from tapeloom.news.feeds import extract_headlines
from tapeloom.news.lexicon import lexicon_sentiment
from tapeloom.sources import schemas
from tapeloom.sources.ranges import Extent
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec, Table, by_week
from tapeloom.streaming.batches import MicroBatch

_READING_TYPE = "struct<fetched_at: timestamp, bar_time: timestamp>"
_SENTIMENT_AGG_COLUMNS = {
    **dict.fromkeys(["headlines", "positive", "neutral", "negative"], "bigint"),
    "confidence_sum": "decimal(28,4)",
}

LIVE_DAILY_BARS = TableSpec(
    "live_daily_bars",
    {
        **schemas.DAILY_PRICES,
        "volume": "bigint",
        "daily_return": schemas.WIDE_PERCENT,
        "first_reading": _READING_TYPE,
        "last_reading": _READING_TYPE,
    },
    "date",
)
SENTIMENT_TALLY = TableSpec(
    "live_sentiment_tally",
    {"symbol": "string", "date": "date", **_SENTIMENT_AGG_COLUMNS},
    "date",
)
FORECAST_OUTCOMES = TableSpec(
    "live_forecast_outcomes",
    {
        "id": "bigint",
        "symbol": "string",
        "actual_time": "timestamp",
        "actual_price": schemas.MONEY,
        "actual_direction": "string",
        "price_error": schemas.PERCENT,
        "direction_correct": "boolean",
        "predicted_at": "timestamp",
        "tick_id": "bigint",
    },
    by_week("predicted_at"),
)


def prepare_bar_readings(bars: DataFrame) -> DataFrame:
    """Conform valid daily bars to the live table schema, using each bar as its own first and last reading."""
    reading = F.struct("fetched_at", "bar_time")
    time_columns = {
        "date": utc_date("bar_time"),
        "first_reading": reading,
        "last_reading": reading,
    }
    return schemas.conform_to_schema(
        clean_daily_bars(bars).withColumns(time_columns), LIVE_DAILY_BARS.columns
    )


def merge_bar_readings(readings: DataFrame, daily_bars: Table) -> None:
    """Upsert readings in any order, taking ``UPSERT_COLUMNS`` from the latest and the rest from the earliest."""
    agg_exprs = [
        *(
            f"min_by({name}, first_reading) AS {name}"
            for name in ("open", "high", "low", "first_reading")
        ),
        *(
            f"max_by({name}, last_reading) AS {name}"
            for name in (*UPSERT_COLUMNS, "last_reading")
        ),
    ]
    daily_bars.merge(
        readings,
        lambda existing, updates: _aggregate_by_symbol_day(
            existing, updates, agg_exprs
        ),
    )


def headline_tallies(feeds: DataFrame) -> DataFrame:
    """Return one row of sentiment counts per headline, dated by its UTC fetch date."""
    scored = lexicon_sentiment(extract_headlines(feeds)).withColumn(
        "date", utc_date("fetched_at")
    )
    indicator_exprs = [
        f"int(sentiment = '{name.upper()}') AS {name}"
        for name in ("positive", "neutral", "negative")
    ]
    return scored.selectExpr(
        "symbol",
        "date",
        "1 AS headlines",
        *indicator_exprs,
        "confidence AS confidence_sum",
    )


def add_tallies(batch: MicroBatch, tally: Table) -> None:
    """Add a batch's sentiment counts to the stored totals, skipping batches already committed before a restart."""
    if not batch.is_in(tally):
        sum_exprs = [f"sum({name}) AS {name}" for name in _SENTIMENT_AGG_COLUMNS]
        tally.merge(
            batch.rows,
            lambda existing, updates: _aggregate_by_symbol_day(
                existing, updates, sum_exprs
            ),
            batch.notes,
        )


def merge_outcomes(ticks: DataFrame, forecasts: Table, outcomes: Table) -> None:
    """Evaluate pending forecasts against the ticks and upsert their outcomes.

    A match replaces an existing outcome if its tick is earlier, or has the same time and a lower ID. Only forecasts
    whose horizon contains a tick for their symbol are read, and new outcomes are appended.
    """
    extent = Extent.of(ticks)
    if extent is None:
        return
    candidate_forecasts = extent.read(
        forecasts, before=HORIZON, time="predicted_at", period=timedelta(weeks=1)
    )
    existing = extent.read(
        outcomes, before=HORIZON, time="predicted_at", period=timedelta(weeks=1)
    )
    matches = schemas.conform_to_schema(
        compute_forecast_outcomes(candidate_forecasts.drop("_start", "_end"), ticks),
        outcomes.layout.columns,
    )
    joined = matches.join(
        existing.selectExpr("id", "struct(actual_time, tick_id) AS _stored"),
        "id",
        "left",
    )
    changes = materialize(
        joined.filter("_stored IS NULL OR struct(actual_time, tick_id) < _stored")
    )
    if not changes.isEmpty():
        partitions_to_rewrite = outcomes.partitions_of(
            changes.filter("_stored IS NOT NULL")
        )
        upserts = changes.drop("_stored")
        outcomes.rewrite(
            partitions_to_rewrite,
            lambda target: target.join(upserts, "id", "left_anti").unionByName(upserts),
        )
        outcomes.compact()


def _aggregate_by_symbol_day(
    existing: DataFrame, updates: DataFrame, agg_exprs: list[str]
) -> DataFrame:
    return (
        existing.unionByName(updates)
        .groupBy("symbol", "date")
        .agg(*map(F.expr, agg_exprs))
    )
