"""Neural network regression on sliding windows of each unit's scaled readings.

MLlib has no neural network regressor, so this one is trained by parameter averaging (Zinkevich et
al., 2010). Each epoch is one Spark job that trains a copy of the current weights on every shard and
averages the results. Sharding depends only on the data, so training is reproducible on any cluster.
Consecutive windows overlap almost entirely, so each reading is shuffled and cached once, and
windows are only built inside the task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP, SEED
from wearline.models.base import task_count
from wearline.operators.histories import recent_readings
from wearline.operators.labels import cap_rul, label_rul
from wearline.operators.profile import Ranges, profile_channels
from wearline.operators.readings import filter_valid_keys
from wearline.operators.reduction import reduce_tasks
from wearline.operators.rolling import apply_rolling_statistic
from wearline.operators.scaling import apply_minmax, select_features
from wearline.operators.skew import OVERLAP_COLUMN, SEGMENT_COLUMN, Segments
from wearline.runtime import cached
from wearline.schema import PREDICTION, READING_KEYS, RUL, Keys
from wearline.sources.versions import VersionLog

log = logging.getLogger(__name__)

_MIN_ROWS_PER_SHARD = 20_000

# Number of readings a task permutes and trains on at a time, regardless of partition size.
_ROWS_PER_CHUNK = 100_000

# The momentum of an inactive neuron decays to subnormal floats, which are much slower to process.
# Values too small to affect a weight are periodically flushed to zero before that happens.
_NEGLIGIBLE = 1e-30
_STEPS_PER_CLEARING = 32


@dataclass(frozen=True)
class MultilayerPerceptron:
    """Dense layers of the given ``sizes``, with ReLU hidden layers and a flat weight vector."""

    sizes: tuple[int, ...]

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return random weights scaled by each layer's fan-in."""
        layer_weights = [
            rng.normal(0, (n + 1) ** -0.5, (n + 1) * m) for n, m in pairwise(self.sizes)
        ]
        return np.concatenate(layer_weights).astype(np.float32)

    def activations(self, weights: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
        """Return the activations of every layer, from ``inputs`` to the single-column output."""
        values = [inputs]
        for layer_no, layer in enumerate(self._layers(weights), start=2):
            preactivation = values[-1] @ layer[:-1] + layer[-1]
            values.append(
                preactivation
                if layer_no == len(self.sizes)
                else np.maximum(preactivation, 0)
            )
        return values

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of half the mean squared error by backpropagation."""
        *layer_inputs, output = self.activations(weights, inputs)
        error = (output - targets[:, None]) / len(targets)
        gradient = np.empty_like(weights)
        layers = zip(self._layers(weights), self._layers(gradient), layer_inputs)
        for layer, layer_grad, layer_input in reversed(list(layers)):
            layer_grad[:-1], layer_grad[-1] = layer_input.T @ error, error.sum(axis=0)
            if layer_input is not inputs:
                error = error @ layer[:-1].T * (layer_input > 0)
        return gradient

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return one matrix view of ``weights`` per layer, with the biases in the last row."""
        shapes = [(n + 1, m) for n, m in pairwise(self.sizes)]
        bounds = pairwise(accumulate((n * m for n, m in shapes), initial=0))
        return [
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        ]


def to_network_inputs(windows: np.ndarray) -> np.ndarray:
    """Zero-centre and flatten scaled windows of shape (window, reading, feature).

    Missing values, including padding, are imputed with the feature's mean within the window.
    """
    imputed = _filled(2 * windows - 1, axis=1)
    return imputed.reshape(len(windows), windows.shape[1] * windows.shape[2])


def _filled(values: np.ndarray, axis: int) -> np.ndarray:
    """Impute NaNs in place with the mean along ``axis`` and return ``values``."""
    nan_mask = np.isnan(values)
    np.putmask(values, nan_mask, 0)
    n_valid = np.maximum(
        (~nan_mask).sum(axis=axis, keepdims=True, dtype=values.dtype), 1
    )
    np.copyto(values, values.sum(axis=axis, keepdims=True) / n_valid, where=nan_mask)
    return values


def extract_windows(
    readings: np.ndarray,
    end_indices: np.ndarray,
    history_lengths: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the ``length`` rows ending at each index, left-padding short histories with NaN."""
    lags = np.arange(length - 1, -1, -1)
    windows = readings[np.maximum(end_indices[:, None] - lags, 0)]
    windows[lags >= history_lengths[:, None]] = np.nan
    return windows


class ChunkWindows:
    """A faster ``to_network_inputs`` for many overlapping windows over the same ``readings``.

    Readings are centred once instead of per window, and only incomplete windows are imputed.
    """

    def __init__(self, readings: np.ndarray, history_lengths: np.ndarray, length: int):
        padding = np.full((length - 1, readings.shape[1]), np.nan, readings.dtype)
        centred = np.concatenate([padding, 2 * np.ascontiguousarray(readings) - 1])
        self._windows = sliding_window_view(centred, length, axis=0).transpose(0, 2, 1)
        nan_cumsum = np.append(0, np.isnan(centred).any(axis=1).cumsum())
        self._has_gap = (nan_cumsum[length:] > nan_cumsum[:-length]) | (
            history_lengths < length
        )
        self._depths = history_lengths
        self._ages = np.arange(length - 1, -1, -1)

    def inputs(self, end_indices: np.ndarray) -> np.ndarray:
        """Return the flattened window ending at each of ``end_indices``, one per row."""
        windows = self._windows[end_indices]
        incomplete = np.flatnonzero(self._has_gap[end_indices])
        # Put the lag axis first so that summing over it reads long contiguous blocks of memory.
        by_lag = np.ascontiguousarray(windows[incomplete].transpose(1, 0, 2))
        by_lag[self._ages[:, None] >= self._depths[end_indices[incomplete]]] = np.nan
        windows[incomplete] = _filled(by_lag, axis=0).transpose(1, 0, 2)
        return windows.reshape(len(end_indices), windows.shape[1] * windows.shape[2])


@dataclass(frozen=True, eq=False)
class WindowNetwork:
    """A trained network with the ranges, window ``length`` and label ``cap`` it was trained on."""

    ranges: Ranges
    length: int
    cap: int
    sizes: tuple[int, ...]
    weights: np.ndarray | None

    name: ClassVar[str] = "network"

    def score_readings(
        self, readings: DataFrame, keys: Keys = READING_KEYS
    ) -> DataFrame:
        """Return the keys and trailing-window prediction for every reading with valid keys."""
        scaled_df = apply_minmax(
            select_features(readings, self.ranges, keys), self.ranges
        )

        def predict(values: np.ndarray, n_preceding: np.ndarray) -> np.ndarray:
            return self._predict(values, np.arange(len(values)), n_preceding + 1)[
                :, None
            ]

        return apply_rolling_statistic(
            scaled_df, list(self.ranges), self.length, predict, [PREDICTION], keys
        )

    def forecast(self, in_service: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
        """Return each unit's ``last_cycle`` and the prediction from its latest window."""
        scaled_df = apply_minmax(
            select_features(in_service, self.ranges, keys), self.ranges
        )
        reading = F.struct(
            *keys.order, F.array(*self.ranges).cast("array<float>").alias("values")
        )
        units_df = (
            recent_readings(scaled_df, self.length, keys)
            .groupBy(*keys.unit)
            .agg(
                F.max(keys.cycle).alias("last_cycle"),
                F.sort_array(F.collect_list(reading))["values"].alias("window"),
            )
        )

        @F.arrow_udf("double")
        def predict(windows: pa.Array) -> pa.Array:
            lengths = windows.value_lengths().to_numpy()
            flat_values = windows.flatten().flatten().to_numpy(zero_copy_only=False)
            readings = flat_values.reshape(lengths.sum(), len(self.ranges))
            return pa.array(
                self._predict(readings, lengths.cumsum() - 1, lengths), from_pandas=True
            )

        return units_df.withColumn(PREDICTION, predict("window")).drop("window")

    def _predict(
        self, readings: np.ndarray, end_indices: np.ndarray, history_lengths: np.ndarray
    ) -> np.ndarray:
        if self.weights is None:
            return np.full(len(end_indices), np.nan)
        windows = extract_windows(
            readings.astype(np.float32, order="C"),
            end_indices,
            history_lengths,
            self.length,
        )
        *_, output = MultilayerPerceptron(self.sizes).activations(
            self.weights, to_network_inputs(windows)
        )
        return output[:, 0].astype(float) * self.cap

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network as a new version at ``path``."""
        weights = None if self.weights is None else self.weights.tolist()
        VersionLog(spark, path).publish(
            lambda _: {"network": {**vars(self), "weights": weights}}
        )

    @classmethod
    def restore(cls, state: dict) -> WindowNetwork:
        """Deserialize a network from the ``network`` manifest entry written by ``save``."""
        weights = state["weights"]
        return cls(**{**state, "weights": weights and np.array(weights, np.float32)})


@dataclass(frozen=True)
class AdamOptimizer:
    """Runs one epoch of mini-batch Adam (Kingma and Ba, 2015) on a single shard."""

    perceptron: MultilayerPerceptron
    length: int
    batch_size: int

    def run(
        self, start: np.ndarray, rate: float, seed: int, matrices: Iterable[np.ndarray]
    ) -> np.ndarray | None:
        """Train on a shard and return its window count followed by the weights times that count.

        Rows are (history length, target, features...) in time order. A NaN target marks an overlap
        row, which only provides context for later windows.
        """
        weights = start.copy()
        rng = np.random.default_rng(seed)
        first_moment = np.zeros_like(start)
        second_moment = np.zeros_like(start)
        n_windows = step = 0
        for chunk in self._chunks(matrices):
            targets = chunk[:, 1]
            windows = ChunkWindows(chunk[:, 2:], chunk[:, 0], self.length)
            labelled_indices = np.flatnonzero(~np.isnan(targets))
            n_windows += len(labelled_indices)
            for end_indices in self._mini_batches(labelled_indices, rng):
                gradient = self.perceptron.gradient(
                    weights, windows.inputs(end_indices), targets[end_indices]
                )
                step += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient * gradient - second_moment)
                step_size = rate * math.sqrt(1 - 0.999**step)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                if step % _STEPS_PER_CLEARING == 0:
                    first_moment *= np.abs(first_moment) > _NEGLIGIBLE
                    second_moment *= second_moment > _NEGLIGIBLE
        return n_windows * np.append(1.0, weights) if n_windows else None

    def _chunks(self, matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield chunks of bounded size, each prefixed with overlap rows from the previous chunk."""
        buffer, n_new_rows = [], 0
        for matrix in matrices:
            if n_new_rows >= _ROWS_PER_CHUNK:
                chunk = np.concatenate(buffer, dtype=np.float32)
                yield chunk
                overlap = chunk[-self.length :].copy()
                overlap[:, 1] = np.nan
                buffer, n_new_rows = [overlap], 0
            buffer.append(matrix)
            n_new_rows += len(matrix)
        if buffer:
            yield np.concatenate(buffer, dtype=np.float32)

    def _mini_batches(
        self, indices: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Randomly permute ``indices`` and split them into mini-batches."""
        if len(indices):
            yield from np.array_split(
                rng.permutation(indices), math.ceil(len(indices) / self.batch_size)
            )


def fit_window_network(
    train_df: DataFrame,
    length: int = 30,
    hidden_sizes: tuple[int, ...] = (64, 32),
    epochs: int = 10,
    rate: float = 0.002,
    batch_size: int = 128,
    cap: int = RUL_CAP,
    seed: int = SEED,
    keys: Keys = READING_KEYS,
) -> WindowNetwork:
    """Train on the trailing window of every run-to-failure reading, even if values are missing."""
    profile = profile_channels(train_df, keys=keys)
    ranges = profile.feature_ranges
    readings = filter_valid_keys(select_features(train_df, ranges, keys), keys)
    n_shards = task_count(profile.n_rows, _MIN_ROWS_PER_SHARD)
    segments = Segments.of(readings, keys.unit, keys.order, length, n_shards)
    labelled_df = apply_minmax(cap_rul(label_rul(readings, keys), cap), ranges)
    segment_keys = ("_stretch", *keys.unit, SEGMENT_COLUMN)
    history_length = F.row_number().over(
        Window.partitionBy(*segment_keys).orderBy(*keys.order)
    )
    sharded_df = (
        segments.with_lead_in(labelled_df, length)
        .withColumn("_stretch", F.xxhash64(*keys.unit, SEGMENT_COLUMN))
        .repartition(n_shards, "_stretch")
        .withColumn("depth", F.least(history_length, F.lit(length)))
        .sortWithinPartitions(*segment_keys, *keys.order)
        .select(
            "depth",
            F.when(~F.col(OVERLAP_COLUMN), F.col(RUL) / cap).alias("target"),
            *ranges,
        )
    )

    perceptron = MultilayerPerceptron((length * len(ranges), *hidden_sizes, 1))
    optimizer = AdamOptimizer(perceptron, length, batch_size)
    weights = perceptron.initial_weights(np.random.default_rng(seed))
    with cached(sharded_df):
        for epoch in range(epochs):
            train_shard = partial(
                optimizer.run, weights, rate * (1 - epoch / epochs), seed + epoch
            )
            totals = reduce_tasks(sharded_df, train_shard, n_tasks=n_shards)
            if totals is None:
                return WindowNetwork(ranges, length, cap, perceptron.sizes, None)
            weights = (totals[1:] / totals[0]).astype(np.float32)
            log.info(
                "Finished epoch %d of %d on %d windows", epoch + 1, epochs, totals[0]
            )
    return WindowNetwork(ranges, length, cap, perceptron.sizes, weights)
