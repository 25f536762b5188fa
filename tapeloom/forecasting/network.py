"""Fully connected direction classifier, trained with data-parallel gradient descent.

In each epoch, every task computes the gradient for its partition, Spark sums the gradients, and one Adam step is applied.
Only weights and gradients are exchanged with the executors, and the result is independent of the partitioning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.forecasting.adam import Adam
from tapeloom.forecasting.features import Z_FEATURES

LAYER_SIZES = (len(Z_FEATURES), 64, 32, 2)
EPOCHS = 20
LEARNING_RATE = 0.001

_PACKED_COLUMNS = (*Z_FEATURES, "label", "weight")
# Small enough for a layer's activations to fit in the CPU cache.
_SAMPLES_PER_BLOCK = 512


def train_network(
    samples: DataFrame, epochs: int = EPOCHS
) -> tuple[np.ndarray, list[float]]:
    """Train on standardised features, ``label`` and ``weight``. Return the weights and the loss before each update."""
    optimizer = Adam(init_weights(), LEARNING_RATE)
    losses = []
    training_df = samples.selectExpr(
        *[f"double({name}) AS {name}" for name in _PACKED_COLUMNS]
    )
    blocks = training_df.mapInArrow(_pack_samples, "block binary").persist()
    try:
        for _ in range(epochs):
            partial_sums = blocks.mapInArrow(
                partial(_compute_partition_gradients, optimizer.weights),
                "slot int, value double",
            )
            totals = (
                partial_sums.groupBy("slot")
                .agg(F.expr("sum(value) AS value"))
                .toArrow()
                .sort_by("slot")
            )
            sums = totals["value"].to_numpy()
            losses.append(float(sums[1] / sums[0]))
            optimizer.step(sums[2:] / sums[0])
    finally:
        blocks.unpersist()
    return optimizer.weights, losses


def network_probability_up(weights: np.ndarray) -> Column:
    """Return the network's predicted probability of label 1, given the standardised features."""

    def predict_probability(*features: pd.Series) -> pd.Series:
        _, log_probabilities = _forward(weights, np.column_stack(features))
        return pd.Series(np.exp(log_probabilities[:, 1]))

    return F.pandas_udf(predict_probability, "double")(*Z_FEATURES)


def init_weights() -> np.ndarray:
    """Return deterministic, symmetry-breaking weights and zero biases, so training is reproducible without an RNG."""
    weights = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(LAYER_SIZES))
    )
    for depth, (matrix, _) in enumerate(_unpack_layers(weights), start=1):
        rows, columns = np.indices(matrix.shape) + 1
        matrix[:] = np.sin(depth + rows * columns) / np.sqrt(len(matrix))
    return weights


def _unpack_layers(flat_params: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias as views into the flat parameter vector."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(LAYER_SIZES):
        block = flat_params[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        offset += block.size
    return layers


def _forward(
    weights: np.ndarray, features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the forward pass and return each layer's input and the class log probabilities."""
    *hidden_layers, (matrix, bias) = _unpack_layers(weights)
    inputs = [features]
    for hidden_matrix, hidden_bias in hidden_layers:
        pre_activations = inputs[-1] @ hidden_matrix
        pre_activations += hidden_bias
        inputs.append(np.maximum(pre_activations, 0, out=pre_activations))
    logits = inputs[-1] @ matrix + bias
    return inputs, logits - np.logaddexp(logits[:, :1], logits[:, 1:])


def _pack_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise the samples as raw matrix blocks to avoid row conversion in later epochs."""
    for batch in batches:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        blocks = np.split(
            matrix, range(_SAMPLES_PER_BLOCK, len(matrix), _SAMPLES_PER_BLOCK)
        )
        yield pa.record_batch({"block": [block.tobytes() for block in blocks]})


def _compute_partition_gradients(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's sample weights (slot 0), weighted loss (slot 1) and weighted gradients (remaining slots)."""
    sums = np.zeros(2 + len(weights))
    layers = _unpack_layers(weights)
    gradients = _unpack_layers(sums[2:])
    for block in (scalar.as_buffer() for batch in batches for scalar in batch["block"]):
        samples = np.frombuffer(block).reshape(-1, len(_PACKED_COLUMNS))
        one_hot_labels = samples[:, -2:-1] == (0, 1)
        sample_weight = samples[:, -1:]
        inputs, log_probabilities = _forward(weights, samples[:, :-2])
        sums[:2] += (
            sample_weight.sum(),
            -(sample_weight * log_probabilities)[one_hot_labels].sum(),
        )
        delta = sample_weight * (np.exp(log_probabilities) - one_hot_labels)
        for layer_input, (matrix, _), (matrix_grad, bias_grad) in reversed(
            list(zip(inputs, layers, gradients))
        ):
            matrix_grad += layer_input.T @ delta
            bias_grad += delta.sum(axis=0)
            delta = delta @ matrix.T
            delta *= layer_input > 0
    yield pa.record_batch({"slot": np.arange(len(sums), dtype=np.int32), "value": sums})
