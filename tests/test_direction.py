"""Tests for the price direction classifier."""

import random
from unittest import mock

import numpy as np
import pytest

from tapeloom.forecasting import direction, jobs, queries, sql
from tapeloom.forecasting.direction import DirectionModel, get_model_layout
from tapeloom.forecasting.features import FEATURES
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    records,
    run_sql,
    tick,
    values,
    make_watchlist_rows,
)


def make_trending_ticks(symbol, count, first_id=0):
    """Generate ticks from a random walk that keeps its previous direction with probability 0.8."""
    rng = random.Random(symbol)
    price = 500
    step = 1
    ticks = []
    for n in range(count):
        step = step if rng.random() < 0.8 else -step
        price += step * rng.randint(1, 3)
        ticks.append(
            tick(first_id + n, symbol, n, price / 10, volume=rng.randint(1, 999))
        )
    return ticks


def balanced_accuracy(pdf):
    test_pdf = pdf[pdf.split == "test"]
    return (test_pdf.predicted == test_pdf.label).groupby(test_pdf.label).mean().mean()


def test_holdout_split_is_uniform_and_class_weights_are_balanced(spark, samples):
    input_dir = samples / "sf0.01"
    split_df = queries.weighted_holdout_split(spark, str(input_dir))
    labels = run_sql(
        input_dir, f"SELECT symbol, event_time, label FROM ({sql.DIRECTION_FEATURES})"
    )
    assert_same_rows(split_df.drop("split", "weight"), labels)

    pdf = split_df.toArrow().to_pandas()
    for _, group in [
        (None, pdf),
        *pdf.groupby("label"),
        *pdf.groupby(pdf.event_time.dt.date),
    ]:
        assert abs((group.split == "test").mean() - 0.2) <= 2 / len(group) ** 0.5
    train_pdf = pdf[pdf.split == "train"]
    assert np.allclose(
        train_pdf.weight,
        len(train_pdf) / (2 * train_pdf.groupby("label").label.transform("size")),
        1e-12,
    )
    assert pdf[pdf.split == "test"].weight.isna().all()


def test_classifier_beats_random_baseline_on_holdout_set(spark, samples):
    pdf = (
        queries.direction_holdout(spark, str(samples / "sf0.01")).toArrow().to_pandas()
    )
    test_pdf = pdf[pdf.split == "test"]
    assert balanced_accuracy(pdf) >= 0.6
    assert (pdf.predicted == (pdf.prob_up > 0.5)).all()
    assert np.allclose(
        pdf.accuracy_pct, 100 * (test_pdf.predicted == test_pdf.label).mean()
    )


def test_classifier_is_robust_to_price_outliers(spark, tmp_path):
    ticks = make_trending_ticks("A", 3000)
    for outlier in ticks[500::1500]:
        outlier["price"] = round(outlier["price"] * 120, 4)
    site = Site(
        spark, tmp_path, stock_prices=ticks, watched_symbols=make_watchlist_rows("A")
    )
    assert (
        balanced_accuracy(site.run(queries.direction_holdout).toArrow().to_pandas())
        >= 0.7
    )


def test_standardization_reuses_saved_statistics_and_maps_constant_feature_to_zero(
    spark, tmp_path
):
    ticks = [{**row, "volume": 100_000} for row in make_trending_ticks("A", 30)]
    site = Site(
        spark,
        tmp_path,
        stock_prices=ticks,
        watched_symbols=make_watchlist_rows("A", "B"),
    )
    first_df = site.run(queries.standardize_features)
    assert set(values(first_df, "z_volume_m")) == {0}
    site.land(
        stock_prices=[
            {**row, "volume": 2_100_000}
            for row in make_trending_ticks("B", 3, first_id=30)
        ]
    )
    second_df = site.run(queries.standardize_features, refit=False)
    assert_same_rows(second_df.where("symbol = 'A'"), first_df)
    assert values(second_df.where("symbol = 'B'"), "z_volume_m") == [pytest.approx(2)]


def compute_reference_losses(features, labels, epochs):
    """Yield the loss per epoch from a NumPy reference implementation with one array per parameter."""
    parameters = []
    for layer, (fan_in, fan_out) in enumerate([(6, 64), (64, 32), (32, 2)], start=1):
        products = np.outer(np.arange(1, fan_in + 1), np.arange(1, fan_out + 1))
        parameters += [np.sin(layer + products) / np.sqrt(fan_in), np.zeros(fan_out)]
    moment1, moment2 = [0] * 6, [0] * 6
    sample_weights = 0.5 / np.bincount(labels)[labels]
    for step in range(1, epochs + 1):
        w1, b1, w2, b2, w3, b3 = parameters
        h1 = np.maximum(features @ w1 + b1, 0)
        h2 = np.maximum(h1 @ w2 + b2, 0)
        exp_logits = np.exp(h2 @ w3 + b3)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        yield -(
            sample_weights * np.log(probabilities[np.arange(len(labels)), labels])
        ).sum()
        d3 = (probabilities - np.eye(2)[labels]) * sample_weights[:, None]
        d2 = d3 @ w3.T * (h2 > 0)
        d1 = d2 @ w2.T * (h1 > 0)
        for i, grad in enumerate(
            [features.T @ d1, d1.sum(0), h1.T @ d2, d2.sum(0), h2.T @ d3, d3.sum(0)]
        ):
            moment1[i], moment2[i] = (
                0.9 * moment1[i] + 0.1 * grad,
                0.999 * moment2[i] + 0.001 * grad**2,
            )
            update = (
                moment1[i]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[i] / (1 - 0.999**step)) + 1e-8)
            )
            parameters[i] = parameters[i] - 0.001 * update


def test_distributed_training_matches_single_node_reference(spark, samples, tmp_path):
    site = Site.on(spark, samples / "sf0.1", tmp_path)
    pdf = run_sql(site.input, sql.DIRECTION_FEATURES).to_pandas()
    features = pdf[list(FEATURES)].to_numpy()
    losses = compute_reference_losses(
        (features - features.mean(0)) / features.std(0), pdf.label.to_numpy(), 20
    )
    expected = [
        (epoch, pytest.approx(loss, rel=1e-9), len(pdf))
        for epoch, loss in enumerate(losses, start=1)
    ]
    assert (
        values(site.run(queries.direction_network_training), "epoch", "loss", "samples")
        == expected
    )

    model = DirectionModel.load(site.open().table(get_model_layout("network")))
    assert model.learner == "network"
    assert np.allclose(
        [model.scaling.statistics[name] for name in FEATURES],
        np.c_[features.mean(0), features.std(0)],
    )


@pytest.mark.parametrize("learner", ["logistic", "network"])
def test_predictions_are_consistent_and_reproducible_after_model_reload(
    spark, tmp_path, learner
):
    ticks = (
        make_trending_ticks("A", 102)
        + make_trending_ticks("TWO", 2, 200)
        + make_trending_ticks("ONE", 1, 300)
    )
    site = Site(
        spark,
        tmp_path,
        stock_prices=ticks,
        watched_symbols=make_watchlist_rows("A", "TWO", "ONE"),
    )
    predictions_df = site.run(queries.direction_calls, learner=learner)
    assert values(predictions_df, "symbol", "current_price") == [
        ("A", ticks[101]["price"]),
        ("TWO", ticks[103]["price"]),
    ]
    for row in records(predictions_df):
        assert row["prob_up"] + row["prob_down"] == 1
        assert row["confidence"] == max(row["prob_up"], row["prob_down"])
        assert row["predicted_dir"] == (
            "UP" if row["prob_up"] > row["prob_down"] else "DOWN"
        )
        assert row["predicted_at"] == NOW

    with mock.patch.object(DirectionModel, "fit", None):
        assert_same_rows(
            site.run(queries.direction_calls, learner=learner), predictions_df
        )
        next_day_df = site.run(
            queries.direction_calls, learner=learner, as_of=ago(days=-1)
        )
    assert_same_rows(
        next_day_df.drop("predicted_at"), predictions_df.drop("predicted_at")
    )
    assert values(site.open().direction_calls.read(), "id") == [1, 2, 3, 4]


def test_training_is_skipped_with_too_few_samples(spark, tmp_path):
    site = Site(
        spark,
        tmp_path,
        stock_prices=make_trending_ticks("A", 101),
        watched_symbols=make_watchlist_rows("A"),
    )
    assert (
        site.run(queries.direction_calls).count()
        == site.run(queries.direction_network_training).count()
        == 0
    )
    assert not any(
        site.open().table(get_model_layout(learner)).exists
        for learner in direction.LEARNERS
    )


def test_constant_prices_skip_network_training_and_predict_down(spark, tmp_path):
    site = Site(
        spark,
        tmp_path,
        stock_prices=[tick(n, "A", n, 5) for n in range(120)],
        watched_symbols=make_watchlist_rows("A"),
    )
    assert jobs.train_direction_network(site.open()).count() == 0
    assert values(site.run(queries.direction_calls), "predicted_dir", "prob_down") == [
        ("DOWN", 1)
    ]


def test_models_are_saved_per_learner_and_still_require_minimum_samples(
    spark, tmp_path
):
    site = Site(
        spark,
        tmp_path,
        stock_prices=make_trending_ticks("A", 150),
        watched_symbols=make_watchlist_rows("A"),
    )
    jobs.train_direction_network(site.open(), epochs=1)
    site.run(queries.direction_calls, learner="logistic")
    saved_learners = [
        DirectionModel.load(site.open().table(get_model_layout(learner))).learner
        for learner in direction.LEARNERS
    ]
    assert saved_learners == ["logistic", "network"]
    bronze = site.open().bronze
    bronze.replace(bronze.read().where("id < 101"))
    assert site.run(queries.direction_calls, as_of=ago(days=-1)).count() == 0


def test_fit_raises_when_not_converged(spark, tmp_path, monkeypatch):
    site = Site(
        spark,
        tmp_path,
        stock_prices=make_trending_ticks("A", 150),
        watched_symbols=make_watchlist_rows("A"),
    )
    monkeypatch.setattr(direction, "ITERATION_LIMIT", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        site.run(queries.direction_holdout)
