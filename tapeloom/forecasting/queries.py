"""Entry points for the price models. ``run`` holds options passed to :class:`~tapeloom.warehouse.Warehouse`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.forecasting import evaluation, jobs
from tapeloom.forecasting.direction import DirectionModel, split_samples
from tapeloom.forecasting.features import FEATURE_SCALING, Z_FEATURES, FeatureScaler
from tapeloom.market.silver import TICK_KEY
from tapeloom.operators.holdout import accuracy_by_split, with_class_weights
from tapeloom.operators.joins import lookup_join
from tapeloom.sources.schemas import WIDE_PERCENT
from tapeloom.sources.scratch import materialize
from tapeloom.warehouse import Warehouse


def direction_features(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Build the direction model's samples: six features per tick, labelled by whether the next price is higher."""
    return jobs.build_direction_samples(Warehouse(spark, input_dir, **run))


def standardize_features(
    spark: SparkSession, input_dir: str, refit: bool = True, **run
) -> DataFrame:
    """Standardise features across all symbols and save the scaler; if ``refit`` is false, reuse any saved scaler."""
    warehouse = Warehouse(spark, input_dir, **run)
    samples = jobs.build_direction_samples(warehouse)
    scaler_table = warehouse.table(FEATURE_SCALING)
    if refit or not scaler_table.exists:
        samples = materialize(samples)
        FeatureScaler.fit(samples).save(scaler_table)
    return (
        FeatureScaler.load(scaler_table).apply(samples).select(*TICK_KEY, *Z_FEATURES)
    )


def weighted_holdout_split(
    spark: SparkSession, input_dir: str, seed: int = 42, **run
) -> DataFrame:
    """Create a random 80/20 train/test split with balanced class weights for the training set."""
    labels = jobs.build_direction_samples(Warehouse(spark, input_dir, **run)).select(
        *TICK_KEY, "label"
    )
    return with_class_weights(split_samples(materialize(labels), seed=seed))


def direction_holdout(
    spark: SparkSession, input_dir: str, learner: str = "logistic", **run
) -> DataFrame:
    """Train the direction classifier on an 80/20 split and evaluate it on the holdout set."""
    samples = split_samples(
        materialize(jobs.build_direction_samples(Warehouse(spark, input_dir, **run)))
    )
    scored_df = DirectionModel.fit(samples, learner).score(samples)
    accuracy = F.lit(accuracy_by_split(scored_df).get("test")).cast("double")
    return scored_df.select(
        *TICK_KEY,
        "label",
        "split",
        "prob_up",
        "predicted",
        accuracy.alias("accuracy_pct")
    )


def direction_network_training(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Train the direction network from deterministic initial weights, save it, and report the loss per epoch."""
    return jobs.train_direction_network(Warehouse(spark, input_dir, **run))


def direction_calls(
    spark: SparkSession, input_dir: str, learner: str = "logistic", **run
) -> DataFrame:
    """Train or load the direction classifier, predict each active symbol's next move, and log the predictions."""
    return jobs.predict_directions(Warehouse(spark, input_dir, **run), learner).drop(
        "id"
    )


def forecast_backtest(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Backtest nightly training, forecasting and evaluation over the full history, without look-ahead."""
    return jobs.backtest_forecasts(Warehouse(spark, input_dir, **run))


def evaluate_predictions(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Evaluate due forecasts against the next actual price, and return the updated log with this run's errors."""
    warehouse = Warehouse(spark, input_dir, **run)
    errors = jobs.evaluate_forecasts(warehouse).select("id", "pct_error")
    forecast_columns = [
        "id",
        "symbol",
        "current_price",
        "predicted_price",
        "predicted_direction",
        "predicted_at",
    ]
    outcome_columns = [
        "actual_price",
        "actual_direction",
        "price_error",
        "direction_correct",
        "evaluated_at",
    ]
    return (
        warehouse.forecasts.read()
        .selectExpr(*forecast_columns, *outcome_columns)
        .join(errors, "id", "left")
    )


def batch_accuracy(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Dry-run an evaluation: report how many forecasts would be evaluated and how many are correct."""
    return evaluation.batch_accuracy(
        jobs.compute_due_forecast_outcomes(Warehouse(spark, input_dir, **run))
    )


def accuracy_report(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Rank symbols by the directional accuracy of their evaluated forecasts."""
    return evaluation.accuracy_report(
        Warehouse(spark, input_dir, **run).forecasts.read()
    )


def direction_call_accuracy(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Evaluate stored direction predictions against actual prices, using the same rule as for forecasts."""
    warehouse = Warehouse(spark, input_dir, **run)
    return evaluation.direction_prediction_accuracy(
        warehouse.direction_calls.read(), warehouse.ticks(), warehouse.as_of
    )
