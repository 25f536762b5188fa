"""Per-symbol autoregressive price model, fitted in closed form from sufficient statistics aggregated over blocks."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.forecasting.sequences import STEPS, training_runs
from tapeloom.operators.pieces import in_pieces

# The Gram matrix of price differences is symmetric, so only its upper triangle is summed and shuffled.
_ROWS, _COLUMNS = np.triu_indices(STEPS)
PRODUCT_COUNT = len(_ROWS)


@dataclass(frozen=True)
class RidgeForecaster:
    """Ridge regression of the next price difference on lagged differences.

    The penalty shrinks the forecast towards "no change" with the weight of ``prior_sequences`` white-noise sequences,
    so forecasts from short histories stay near the current price, while those from long ones follow observed momentum.
    """

    prior_sequences: int = 100
    name: str = "ridge-AR"

    def fit(self, blocks: DataFrame) -> DataFrame:
        """Fit the models and return one row per symbol with its ``weights``."""
        products = in_pieces(step_products, "array<double>", "values")
        product_sums = (
            training_runs(blocks)
            .withColumn("products", array_to_vector(products))
            .groupBy("symbol", "train_sequences")
            .agg(vector_to_array(Summarizer.sum(F.col("products"))).alias("products"))
        )
        weights = in_pieces(
            solve,
            "array<float>",
            "products",
            self.prior_sequences / F.col("train_sequences"),
        )
        return product_sums.select(
            "symbol", "train_sequences", weights.alias("weights")
        )

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Predict the next value for each input row."""
        return inputs[:, -1] + np.diff(inputs) @ weights


def step_products(runs: pd.Series) -> pd.Series:
    """Compute each run's Gram matrix (upper triangle) over sliding windows of differences, with the target last."""
    diff_windows = (
        sliding_window_view(np.diff(values), STEPS).copy() for values in runs
    )
    return pd.Series([(matrix.T @ matrix)[_ROWS, _COLUMNS] for matrix in diff_windows])


def solve(products: pd.Series, prior_shares: pd.Series) -> pd.Series:
    """Solve each symbol's regularised normal equations. A constant series gets zero weights."""
    gram_matrices = np.empty((len(products), STEPS, STEPS))
    gram_matrices[:, _ROWS, _COLUMNS] = gram_matrices[:, _COLUMNS, _ROWS] = np.stack(
        products
    )
    mean_diagonal = np.trace(gram_matrices, axis1=1, axis2=2) / STEPS
    penalty = np.where(mean_diagonal > 0, prior_shares.to_numpy() * mean_diagonal, 1)
    lhs = gram_matrices[:, :-1, :-1] + penalty[:, None, None] * np.eye(STEPS - 1)
    return pd.Series(
        list(
            np.linalg.solve(lhs, gram_matrices[:, :-1, -1:])[..., 0].astype(np.float32)
        )
    )
