"""Walk-forward backtest of the nightly train, forecast and evaluate cycle over the full tick history.

Each nightly run fits its own ridge model on the data available at that time, without rescanning the history. The model
depends only on sums over its training sequences and is invariant to price scale. Each sequence is therefore aggregated
once, for the first run that trains on it, and each run uses the cumulative sum.
"""

from collections.abc import Iterator
from datetime import time
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.forecasting.autoregression import (
    PRODUCT_COUNT,
    RidgeForecaster,
    solve,
    step_products,
)
from tapeloom.forecasting.evaluation import match_actuals
from tapeloom.forecasting.forecasts import as_price, with_change
from tapeloom.forecasting.sequences import (
    BLOCK_SEQUENCES,
    MIN_TICKS,
    STEPS,
    TRAIN_PERCENT,
    price_blocks,
)
from tapeloom.functions.arithmetic import rounded_mean, rounded_ratio
from tapeloom.functions.times import utc_date
from tapeloom.operators.pieces import in_pieces, pieces
from tapeloom.sources.schemas import MONEY, PERCENT
from tapeloom.sources.scratch import materialize

NIGHTLY_RUN_TIME = time(21, 30)


def replay_forecasts(
    history: DataFrame, forecaster: RidgeForecaster, run_time: time = NIGHTLY_RUN_TIME
) -> DataFrame:
    """Compute each symbol's point-in-time forecast at ``run_time`` (UTC) for every weekday on which it has ticks."""
    history = materialize(history)
    unscaled = history.withColumns({"lowest": F.lit(0), "highest": F.lit(1)})
    blocks = materialize(price_blocks(unscaled).select("symbol", "block", "values"))
    runs = materialize(_build_nightly_runs(history, run_time))
    inputs = _join_latest_prices(runs, blocks).join(
        _sum_incremental_products(runs, blocks), ["symbol", "night"], "left"
    )
    schema = "symbol string, night bigint, history_ticks bigint, current double, predicted double"
    # Each symbol has one row per night regardless of tick count, so partitioning by symbol is safe.
    sorted_inputs = inputs.repartition("symbol").sortWithinPartitions("symbol", "night")
    predictions = sorted_inputs.mapInArrow(
        partial(_forecast_nightly_runs, forecaster), schema
    )
    prices = F.col("current").cast(MONEY).alias("current_price"), as_price(
        F.col("predicted")
    ).alias("predicted_price")
    predicted_at = F.timestamp_seconds("night").alias("predicted_at")
    return with_change(
        predictions.select("symbol", predicted_at, "history_ticks", *prices)
    )


def score_backtest(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join backtest forecasts to actuals and compute their errors alongside those of a naive no-change baseline."""
    return match_actuals(materialize(forecasts), ticks).selectExpr(
        "symbol",
        "predicted_at",
        "history_ticks",
        "current_price",
        "predicted_price",
        "predicted_direction",
        "actual_price",
        "actual_direction",
        f"CAST(abs(actual_price - predicted_price) AS {PERCENT}) AS price_error",
        "predicted_direction = actual_direction AS direction_correct",
        f"CAST(abs(actual_price - current_price) AS {PERCENT}) AS naive_error",
    )


def summarize_backtest_accuracy(scored_forecasts: DataFrame) -> DataFrame:
    """Aggregate directional accuracy and the model and baseline mean absolute errors by symbol."""
    return scored_forecasts.groupBy("symbol").agg(
        F.expr("count(*) AS forecasts"),
        F.expr("count(actual_price) AS matched"),
        rounded_ratio(
            "count_if(direction_correct) * 100", "count(actual_price)", 4, 1
        ).alias("direction_accuracy_pct"),
        rounded_mean("price_error", 18).alias("avg_price_error"),
        rounded_mean("naive_error", 18).alias("avg_naive_error"),
    )


def _forecast_nightly_runs(
    forecaster: RidgeForecaster, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit and forecast runs sorted by symbol and time, carrying only one symbol's running total across batches."""
    current_symbol = running_total = None
    for chunk in pieces(batches):
        runs, running_totals = chunk.to_pandas(use_threads=False), []
        for symbol, increment in zip(runs.symbol, runs.products):
            if symbol != current_symbol:
                current_symbol = symbol
                running_total = np.zeros(PRODUCT_COUNT)
            running_total = (
                running_total if increment is None else running_total + increment
            )
            running_totals.append(running_total)
        run_weights = solve(
            pd.Series(running_totals), forecaster.prior_sequences / runs.train_sequences
        )
        predictions = [
            forecaster.predict(weights, prices[None])[0]
            for weights, prices in zip(run_weights, runs.latest)
        ]
        columns = {name: chunk[name] for name in ("symbol", "night", "history_ticks")}
        yield pa.record_batch(
            columns
            | {
                "current": [prices[-1] for prices in runs.latest],
                "predicted": predictions,
            }
        )


def _build_nightly_runs(history: DataFrame, run_time: time) -> DataFrame:
    """Return each run's time in epoch seconds, tick count, and current and previous training sequence counts."""
    run_epoch_sql = f"unix_date(date) * 86400L + {run_time.hour * 3600 + run_time.minute * 60 + run_time.second}"
    tick_count_sql = f"min(position) - 1 + count_if(event_time <= timestamp_seconds({run_epoch_sql})) AS history_ticks"
    return (
        history.withColumn("date", utc_date("event_time"))
        .where("weekday(date) < 5")
        .groupBy("symbol", "date")
        .agg(F.expr(tick_count_sql))
        .where(f"history_ticks >= {MIN_TICKS}")
        .selectExpr("* EXCEPT (date)", f"{run_epoch_sql} AS night")
        .selectExpr(
            "*",
            f"(history_ticks - {STEPS}) * {TRAIN_PERCENT} DIV 100 AS train_sequences",
        )
        .selectExpr(
            "*",
            "lag(train_sequences, 1, 0) OVER (PARTITION BY symbol ORDER BY night) AS trained_before",
        )
    )


def _join_latest_prices(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    runs_with_block = runs.selectExpr(
        "*", f"(history_ticks - {STEPS + 1}) DIV {BLOCK_SEQUENCES} AS block"
    )
    latest_sql = f"slice(values, int(history_ticks - {STEPS - 1} - block * {BLOCK_SEQUENCES}), {STEPS}) AS latest"
    return runs_with_block.join(blocks, ["symbol", "block"]).selectExpr(
        *runs.columns, latest_sql
    )


def _sum_incremental_products(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each run, sum the Gram matrix entries of the training sequences added since the previous run."""
    block_range_sql = f"sequence(trained_before DIV {BLOCK_SEQUENCES}, (train_sequences - 1) DIV {BLOCK_SEQUENCES})"
    block_slices = (
        runs.where("train_sequences > trained_before")
        .selectExpr("*", f"explode({block_range_sql}) AS block")
        .selectExpr(
            "*",
            f"int(greatest(trained_before - block * {BLOCK_SEQUENCES}, 0)) AS first",
            f"int(least(train_sequences - block * {BLOCK_SEQUENCES}, {BLOCK_SEQUENCES})) AS stop",
        )
        .join(blocks, ["symbol", "block"])
    )
    products = in_pieces(
        step_products,
        "array<double>",
        F.expr(f"slice(values, first + 1, stop - first + {STEPS})"),
    )
    vectors = block_slices.select(
        "symbol", "night", array_to_vector(products).alias("products")
    )
    return vectors.groupBy("symbol", "night").agg(
        vector_to_array(Summarizer.sum(F.col("products"))).alias("products")
    )
