"""Binary price direction classifier shared by all symbols.

Two learners are supported. ``logistic`` regression runs entirely in the JVM and is the default. ``network`` is the
fully connected network from :mod:`tapeloom.forecasting.network`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.forecasting.features import (
    FEATURE_BASELINES,
    FEATURES,
    Z_FEATURES,
    FeatureScaler,
)
from tapeloom.forecasting.network import network_probability_up, train_network
from tapeloom.functions.keys import holdout_split
from tapeloom.market.silver import TICK_KEY
from tapeloom.operators.holdout import CLASS_COUNTS, with_class_weights
from tapeloom.sources.schemas import PROBABILITY, create_local_dataframe
from tapeloom.sources.table import TableSpec, Table

# Minimum number of samples required to train a model.
MIN_SAMPLES = 100
LEARNERS = ("logistic", "network")
# Convergence settings for logistic regression. Reaching the iteration limit raises an error.
TOLERANCE, ITERATION_LIMIT = 1e-6, 1000


def get_model_layout(learner: str) -> TableSpec:
    """Return the spec of the table that stores the learner's model."""
    _validate_learner(learner)
    columns = {
        "learner": "string",
        "weights": "array<double>",
        "scaling": "map<string, array<double>>",
    }
    return TableSpec(f"direction_model_{learner}", columns)


def split_samples(
    samples: DataFrame, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column that randomly assigns each sample to ``train`` or ``test``."""
    return samples.withColumn("split", holdout_split(TICK_KEY, test_share, seed))


@dataclass(frozen=True)
class DirectionModel:
    """A learner's fitted weights and the feature scaler used during training."""

    learner: str
    weights: np.ndarray
    scaling: FeatureScaler

    @classmethod
    def fit(cls, samples: DataFrame, learner: str = "logistic") -> DirectionModel:
        """Fit the scaler on all rows from :func:`split_samples`, and the learner on the training split."""
        _validate_learner(learner)
        deviations_sql = ", ".join(
            f"coalesce(exp(avg(ln(abs({name} - {FEATURE_BASELINES.get(name, 0)}))) FILTER (WHERE split = 'train')), 1)"
            for name in FEATURES
        )
        statistics, class_counts, deviations = samples.selectExpr(
            FeatureScaler.aggregate(), CLASS_COUNTS, f"array({deviations_sql})"
        ).first()
        scaler = FeatureScaler.of(statistics)
        train_df = scaler.apply(
            with_class_weights(samples, class_counts).filter("split = 'train'")
        )
        if learner == "network":
            return cls(learner, train_network(train_df)[0], scaler)
        asinh_params = [
            ((FEATURE_BASELINES.get(name, 0) - mean) / scale, deviation / scale)
            for (name, (mean, scale)), deviation in zip(
                scaler.statistics.items(), deviations
            )
        ]
        intercept, coefs = (
            _fit_logistic(train_df, asinh_params)
            if class_counts[0]
            else (0, np.zeros(len(asinh_params)))
        )
        return cls(
            learner,
            np.append(intercept, np.column_stack([asinh_params, coefs])),
            scaler,
        )

    @classmethod
    def load(cls, table: Table) -> DirectionModel | None:
        """Load the saved model, or return ``None`` if the table does not exist."""
        if not table.exists:
            return None
        row = table.read().first()
        scaler = FeatureScaler(
            {name: tuple(stats) for name, stats in row.scaling.items()}
        )
        return cls(row.learner, np.array(row.weights), scaler)

    def save(self, table: Table) -> None:
        """Save the weights and scaler in a single row so that they are written atomically."""
        row = (
            self.learner,
            self.weights.tolist(),
            list(self.scaling.statistics.items()),
        )
        table.replace(create_local_dataframe(table.spark, [row], table.layout.columns))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``prob_up``, the probability that the next price is higher, and the ``predicted`` label."""
        probability_fn = (
            _logistic_probability_up
            if self.learner == "logistic"
            else network_probability_up
        )
        scored_df = self.scaling.apply(features_df).withColumn(
            "prob_up", probability_fn(self.weights)
        )
        return scored_df.selectExpr(
            *features_df.columns, "prob_up", "int(prob_up > 0.5) AS predicted"
        )

    def calls(self, latest_features: DataFrame) -> DataFrame:
        """Predict each symbol's direction from its latest tick's features. A probability of 0.5 maps to ``DOWN``."""
        scored_df = self.score(latest_features).withColumn(
            "prob_up", F.col("prob_up").cast(PROBABILITY)
        )
        return scored_df.selectExpr(
            "symbol",
            "price AS current_price",
            "IF(prob_up > 0.5, 'UP', 'DOWN') AS predicted_dir",
            "greatest(prob_up, 1 - prob_up) AS confidence",
            "prob_up",
            "1 - prob_up AS prob_down",
        )


def _validate_learner(learner: str) -> None:
    if learner not in LEARNERS:
        raise ValueError(
            f"learner must be one of {', '.join(LEARNERS)}, not {learner!r}"
        )


def _fit_logistic(
    train_df: DataFrame, asinh_params: list[tuple[float, float]]
) -> tuple[float, np.ndarray]:
    """Fit logistic regression given each feature's ``(baseline, scale)``, and return the intercept and coefficients.

    Features are transformed as ``asinh((x - baseline) / scale)``, where ``scale`` is the geometric mean of the absolute
    deviations from the baseline. The transform is linear for ordinary moves and logarithmic for price spikes, which
    would otherwise dominate the fit.
    """
    features = array_to_vector(
        F.expr(f"array({', '.join(map(_asinh_scale_sql, Z_FEATURES, asinh_params))})")
    )
    learner = LogisticRegression(
        weightCol="weight", regParam=1e-4, tol=TOLERANCE, maxIter=ITERATION_LIMIT
    )
    model = learner.fit(train_df.withColumn("features", features))
    if model.summary.totalIterations >= ITERATION_LIMIT:
        raise RuntimeError(
            f"the direction model did not converge in {ITERATION_LIMIT} iterations"
        )
    return model.intercept, model.coefficients.toArray()


def _logistic_probability_up(weights: np.ndarray) -> Column:
    """Compute ``prob_up``. ``weights`` holds the intercept, then each feature's baseline, scale and coefficient."""
    feature_params = zip(Z_FEATURES, weights[1:].reshape(-1, 3).tolist())
    terms = [
        f"{coefficient!r}D * {_asinh_scale_sql(name, shape)}"
        for name, (*shape, coefficient) in feature_params
    ]
    return 1 / (1 + F.exp(-(F.expr(" + ".join(terms)) + float(weights[0]))))


def _asinh_scale_sql(name: str, shape: Sequence[float]) -> str:
    """Build the SQL for a feature's asinh transform, where ``shape`` is ``(baseline, scale)``.

    The sign is applied separately because Spark's ``asinh`` loses all precision for large negative numbers.
    """
    deviation_sql = f"({name} - ({shape[0]!r}D))"
    return f"sign({deviation_sql}) * asinh(abs({deviation_sql}) / {shape[1]!r}D)"
