"""Evaluate price forecasts and direction predictions against the next observed price."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.arithmetic import rounded_mean, rounded_ratio
from tapeloom.functions.times import timestamp_literal, utc_date
from tapeloom.market.silver import filter_valid_ticks
from tapeloom.operators.joins import lookup_join, forward_asof_join
from tapeloom.operators.topk import deduplicate
from tapeloom.operators.windows import with_row_number
from tapeloom.sources.schemas import PERCENT
from tapeloom.sources.scratch import materialize

# Predictions older than EVALUATION_DELAY are evaluated against the next tick within HORIZON.
EVALUATION_DELAY = timedelta(days=1)
HORIZON = timedelta(days=2)


def filter_due_predictions(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the predictions that are due for evaluation."""
    return predictions.filter(
        F.col("predicted_at") < timestamp_literal(as_of - EVALUATION_DELAY)
    )


def match_actuals(predictions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join each prediction to its symbol's earliest valid tick strictly within the horizon.

    Adds ``actual_time``, ``actual_price``, ``actual_direction`` and ``tick_id``, all null if no tick matches.
    ``predictions`` is read more than once, so it should be materialized or cheap to recompute.
    """
    candidates = materialize(_filter_candidate_ticks(predictions, ticks))
    horizon_us = HORIZON // timedelta(microseconds=1)
    joined_df = forward_asof_join(
        predictions, candidates, "symbol", "predicted_at", "event_time", "_tick"
    )
    in_horizon = (
        f"unix_micros(_tick.event_time) - unix_micros(predicted_at) < {horizon_us}"
    )
    actual_exprs = {
        "actual_time": "_tick.event_time",
        "actual_price": "_tick.price",
        "actual_direction": "IF(_tick.price > current_price, 'UP', 'DOWN')",
        "tick_id": "_tick.id",
    }
    actual_columns = {
        name: F.expr(f"IF({in_horizon}, {expr}, NULL)")
        for name, expr in actual_exprs.items()
    }
    return joined_df.withColumns(actual_columns).drop("_tick")


def compute_forecast_outcomes(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute price errors and direction correctness for unevaluated forecasts that have a matching tick."""
    matched_df = match_actuals(forecasts.filter("evaluated_at IS NULL"), ticks).filter(
        "actual_time IS NOT NULL"
    )
    abs_error_sql = "abs(actual_price - predicted_price)"
    return matched_df.withColumns(
        {
            "price_error": F.expr(f"CAST({abs_error_sql} AS {PERCENT})"),
            "pct_error": rounded_ratio(f"{abs_error_sql} * 100", "actual_price", 22),
            "direction_correct": F.expr("predicted_direction <=> actual_direction"),
        }
    )


def batch_accuracy(outcomes: DataFrame) -> DataFrame:
    """Return one row with the evaluated count, correct count and accuracy, or no rows if the input is empty."""
    return outcomes.agg(
        F.expr("count(*) AS evaluated"),
        F.expr("count_if(direction_correct) AS correct"),
        rounded_ratio("count_if(direction_correct) * 100", "count(*)", 4, 1).alias(
            "accuracy_pct"
        ),
    ).filter("evaluated > 0")


def accuracy_by_symbol(forecasts: DataFrame, places: int = 2) -> DataFrame:
    """Aggregate evaluated forecasts by symbol into ``total``, ``correct`` (null if none) and ``avg_error``."""
    return (
        forecasts.filter("evaluated_at IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("sum(IF(direction_correct, 1, NULL)) AS correct"),
            rounded_mean("price_error", 18, places).alias("avg_error"),
        )
    )


def accuracy_report(forecasts: DataFrame) -> DataFrame:
    """Rank symbols by directional accuracy. Symbols with no correct predictions have null accuracy and sort first."""
    accuracy = accuracy_by_symbol(forecasts, places=4).select(
        "symbol",
        F.expr("total AS total_predictions"),
        "correct",
        F.expr("avg_error AS avg_price_error"),
        rounded_ratio("correct * 100", "total", 4, 1).alias("direction_accuracy_pct"),
    )
    return with_row_number(materialize(accuracy), ["-direction_accuracy_pct", "symbol"])


def direction_prediction_accuracy(
    predictions: DataFrame, ticks: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute per-symbol match counts and accuracy for due direction predictions, ignoring incomplete rows."""
    due_df = filter_due_predictions(predictions, as_of).select(
        "id", "symbol", "current_price", "predicted_dir", "predicted_at"
    )
    counts = (
        match_actuals(due_df.dropna(), ticks)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count(actual_time) AS matched"),
            F.expr("count_if(predicted_dir = actual_direction) AS correct"),
        )
    )
    return counts.withColumn(
        "accuracy_pct", rounded_ratio("correct * 100", "matched", 4, 1)
    )


def _filter_candidate_ticks(predictions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Keep only valid ticks that could be the first after a prediction. The rest are pruned before the shuffle.

    A candidate falls on a day covered by a prediction horizon for its symbol. It is that day's first tick, the first
    tick after the day's last prediction, or a tick between two of the day's predictions.
    """
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(HORIZON.days + bool(HORIZON.seconds)))
    )
    days_df = predictions.filter("predicted_at IS NOT NULL").select(
        "symbol", "predicted_at", day_offsets.alias("later")
    )
    bounds_df = days_df.groupBy(
        F.xxhash64("symbol", F.date_add(utc_date("predicted_at"), "later")).alias(
            "_day"
        )
    ).agg(
        F.expr("min(predicted_at) FILTER (WHERE later = 0) AS _first"),
        F.expr("max(predicted_at) FILTER (WHERE later = 0) AS _last"),
    )
    columns = ["symbol", "event_time", "id", "price"]
    keyed_ticks = filter_valid_ticks(ticks).select(
        *columns, F.xxhash64("symbol", utc_date("event_time")).alias("_day")
    )
    time_bucket = F.expr(
        "IF(event_time > _first, least(unix_micros(event_time), unix_micros(_last) + 1), NULL)"
    )
    horizon_ticks = lookup_join(keyed_ticks, bounds_df, "_day", "inner")
    return deduplicate(
        horizon_ticks, ["_day", "symbol", time_bucket], ["event_time", "id"]
    ).select(*columns)
