"""Jobs that train the price models, append their predictions to the log tables and evaluate them."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tapeloom.forecasting import backtest, evaluation, forecasts
from tapeloom.forecasting.autoregression import RidgeForecaster
from tapeloom.forecasting.direction import (
    MIN_SAMPLES,
    DirectionModel,
    get_model_layout,
    split_samples,
)
from tapeloom.forecasting.features import (
    FeatureScaler,
    compute_tick_features,
    filter_labelled_samples,
    compute_latest_features,
)
from tapeloom.forecasting.forecasts import RECURRENT_MODELS, Forecaster
from tapeloom.forecasting.network import EPOCHS, train_network
from tapeloom.forecasting.recurrent import RecurrentForecaster
from tapeloom.forecasting.sequences import price_blocks, price_history
from tapeloom.functions.times import timestamp_literal
from tapeloom.market.watchlist import get_active_symbols
from tapeloom.operators.holdout import accuracy_by_split, with_class_weights
from tapeloom.operators.joins import lookup_join
from tapeloom.sources.logs import append_run
from tapeloom.sources.schemas import PERCENT, create_local_dataframe
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec
from tapeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_FORECASTER = RidgeForecaster()

FORECAST_TRAINING = TableSpec(
    "forecast_training",
    {
        "symbol": "string",
        "is_skipped": "boolean",
        "mae": "double",
        "is_clamped": "boolean",
    },
)
RECURRENT_TRAINING = TableSpec("recurrent_training", FORECAST_TRAINING.columns)
BACKTEST_ACCURACY = TableSpec(
    "backtest_accuracy",
    {
        "symbol": "string",
        "forecasts": "bigint",
        "matched": "bigint",
        "direction_accuracy_pct": "decimal(4,1)",
        "avg_price_error": PERCENT,
        "avg_naive_error": PERCENT,
    },
)
FORECAST_ACCURACY = TableSpec(
    "forecast_accuracy",
    {
        "symbol": "string",
        "total_predictions": "bigint",
        "correct": "bigint",
        "avg_price_error": PERCENT,
        "direction_accuracy_pct": "decimal(4,1)",
        "position": "bigint",
    },
)


def build_direction_samples(lake: Warehouse) -> DataFrame:
    """Build labelled feature rows for all active symbols."""
    return filter_labelled_samples(
        compute_tick_features(lake.ticks(), lake.watchlist.read())
    )


def predict_directions(lake: Warehouse, learner: str = "logistic") -> DataFrame:
    """Predict each active symbol's next price direction and return the rows appended to the log.

    Reuses the learner's saved model if one exists, in which case only each symbol's most recent ticks are shuffled.
    Otherwise a model is trained and saved first. In either case, no predictions are made if there are too few samples.
    """
    ticks = lake.ticks()
    watchlist = lake.watchlist.read()
    model_table = lake.table(get_model_layout(learner))
    model = DirectionModel.load(model_table)
    if model is None:
        observation = Observation()
        features_df = materialize(
            compute_tick_features(ticks, watchlist).observe(
                observation, F.count("label").alias("samples")
            )
        )
        latest_features = features_df.filter("label IS NULL")
        sample_count = observation.get.get("samples", 0)
    else:
        latest_features = materialize(compute_latest_features(ticks, watchlist))
        sample_count = _count_samples(latest_features)
        if sample_count < MIN_SAMPLES:
            sample_count = _count_samples(
                compute_latest_features(ticks, watchlist, MIN_SAMPLES + 2)
            )
    if sample_count < MIN_SAMPLES:
        log.warning("too few samples for direction calls")
        return lake.direction_calls.read().limit(0)
    if model is None:
        samples = split_samples(filter_labelled_samples(features_df))
        model = DirectionModel.fit(samples, learner)
        model.save(model_table)
        log.info(
            "direction model accuracy in percent: %s",
            accuracy_by_split(model.score(samples)),
        )
    predictions = model.calls(latest_features).withColumn(
        "predicted_at", timestamp_literal(lake.as_of)
    )
    return append_run(
        lake.direction_calls,
        lake.run_name(f"direction_calls/{learner}"),
        predictions,
        ["symbol"],
    )


def train_direction_network(lake: Warehouse, epochs: int = EPOCHS) -> DataFrame:
    """Train the network on all samples, save it as the ``network`` learner's model, and return the loss per epoch."""
    samples = materialize(build_direction_samples(lake))
    sample_count, positive_count = samples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    losses = []
    if sample_count >= MIN_SAMPLES and 0 < positive_count < sample_count:
        scaler = FeatureScaler.fit(samples)
        weighted_samples = with_class_weights(
            split_samples(samples, test_share=0), [sample_count, positive_count]
        )
        weights, losses = train_network(scaler.apply(weighted_samples), epochs)
        DirectionModel("network", weights, scaler).save(
            lake.table(get_model_layout("network"))
        )
    rows = [(epoch, loss, sample_count) for epoch, loss in enumerate(losses, start=1)]
    return create_local_dataframe(
        lake.spark, rows, {"epoch": "int", "loss": "double", "samples": "bigint"}
    )


def build_active_price_blocks(lake: Warehouse) -> DataFrame:
    """Build price blocks for all active symbols with enough ticks."""
    return price_blocks(price_history(lake.ticks(), lake.watchlist.read()))


def train_and_predict(
    lake: Warehouse, forecaster: Forecaster, layout: TableSpec | None = None
) -> DataFrame:
    """Retrain every symbol's model, overwrite the forecaster's model table, and return the blocks with predictions."""
    blocks = materialize(build_active_price_blocks(lake))
    model_table = lake.table(layout or forecasts.retrained_models(forecaster))
    model_count = model_table.replace(forecasts.fit_models(blocks, forecaster))
    log.info("trained %d %s models", model_count, forecaster.name)
    return materialize(forecasts.predict_blocks(blocks, model_table.read(), forecaster))


def forecast_prices(
    lake: Warehouse, forecaster: Forecaster = DEFAULT_FORECASTER
) -> DataFrame:
    """Retrain and forecast each active symbol's next price, and return the rows appended to the log."""
    return _log_forecasts(
        lake, train_and_predict(lake, forecaster), forecaster, FORECAST_TRAINING
    )


def forecast_from_stored_networks(
    lake: Warehouse, forecaster: RecurrentForecaster
) -> DataFrame:
    """Log each active symbol's next-price forecast from its saved network, and return it with the holdout forecasts.

    Networks are trained first only for symbols that have no saved network of the expected size.
    """
    blocks = materialize(build_active_price_blocks(lake))
    model_table = lake.table(RECURRENT_MODELS)
    trained_symbols = (
        model_table.read()
        .filter(f"size(weights) = {forecaster.network.weight_count}")
        .select("symbol")
    )
    blocks_to_train = (
        lookup_join(blocks, materialize(trained_symbols), "symbol", "left_anti")
        if model_table.exists
        else blocks
    )
    if not blocks_to_train.isEmpty():
        model_table.upsert(
            materialize(forecasts.fit_models(blocks_to_train, forecaster)), ["symbol"]
        )
    predictions = materialize(
        forecasts.predict_blocks(blocks, model_table.read(), forecaster)
    )
    _log_forecasts(lake, predictions, forecaster, RECURRENT_TRAINING)
    return _add_prediction_metadata(
        forecasts.priced_forecasts(predictions).drop("is_clamped"), lake, forecaster
    )


def backtest_forecasts(lake: Warehouse) -> DataFrame:
    """Replay and score all nightly forecasts. Only the ``backtest_accuracy`` table is written."""
    predictions = backtest.replay_forecasts(
        price_history(lake.ticks(), lake.watchlist.read()), DEFAULT_FORECASTER
    )
    scored_forecasts = materialize(backtest.score_backtest(predictions, lake.ticks()))
    lake.table(BACKTEST_ACCURACY).replace(
        backtest.summarize_backtest_accuracy(scored_forecasts)
    )
    return scored_forecasts


def compute_due_forecast_outcomes(lake: Warehouse) -> DataFrame:
    """Return the forecasts that can be evaluated in this run, with their outcomes."""
    outcomes = evaluation.compute_forecast_outcomes(
        evaluation.filter_due_predictions(lake.forecasts.read(), lake.as_of),
        lake.ticks(),
    )
    return outcomes.withColumn("evaluated_at", timestamp_literal(lake.as_of))


def evaluate_forecasts(lake: Warehouse) -> DataFrame:
    """Upsert due forecast outcomes into the log, refresh ``forecast_accuracy``, and return the newly evaluated rows."""
    outcomes = materialize(compute_due_forecast_outcomes(lake))
    summary = evaluation.batch_accuracy(outcomes).first()
    if summary:
        lake.forecasts.upsert(outcomes, ["id"])
        log.info("evaluated %d forecasts, %d right (%s%%)", *summary)
    lake.table(FORECAST_ACCURACY).replace(
        evaluation.accuracy_report(lake.forecasts.read())
    )
    return outcomes


def _count_samples(latest_features: DataFrame) -> int:
    return latest_features.selectExpr("coalesce(sum(samples), 0)").first()[0]


def _log_forecasts(
    lake: Warehouse,
    predictions: DataFrame,
    forecaster: Forecaster,
    report_spec: TableSpec,
) -> DataFrame:
    """Append next-price forecasts to the log, and report each symbol's holdout error or mark it as skipped."""
    next_prices = forecasts.next_prices(predictions)
    metrics = forecasts.holdout_errors(predictions).join(
        next_prices.select("symbol", "is_clamped"), "symbol"
    )
    report_df = get_active_symbols(lake.watchlist.read()).join(
        metrics, "symbol", "left"
    )
    lake.table(report_spec).replace(
        report_df.selectExpr("*", "mae IS NULL AS is_skipped")
    )
    run_name = lake.run_name(f"{report_spec.name}/{forecaster.name}")
    return append_run(
        lake.forecasts,
        run_name,
        _add_prediction_metadata(next_prices, lake, forecaster),
        ["symbol"],
    )


def _add_prediction_metadata(
    df: DataFrame, lake: Warehouse, forecaster: Forecaster
) -> DataFrame:
    return df.withColumns(
        {
            "model_type": F.lit(forecaster.name),
            "predicted_at": timestamp_literal(lake.as_of),
        }
    )
