"""Rolling means and standard deviations over many channels at once.

Spark re-aggregates a sliding window frame for every row, which is fine for one column but several
times slower than NumPy for twenty. Instead, Spark segments, shuffles and sorts the histories, and
each task computes the rolling statistics in NumPy, one Arrow batch at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from wearline.defaults import BAND_WINDOW
from wearline.operators.histories import segment_histories
from wearline.operators.readings import filter_valid_keys
from wearline.operators.reduction import to_matrix
from wearline.operators.skew import OVERLAP_COLUMN, SEGMENT_COLUMN
from wearline.schema import READING_KEYS, Keys

# Maps sorted readings and each reading's count of preceding readings to one result row each.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]


def rolling_std(
    readings: DataFrame,
    columns: Sequence[str],
    window: int = BAND_WINDOW,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Replace each column with its sample stddev over the unit's last ``window`` readings.

    Windows are measured in rows, not cycles. The result is null with fewer than two values.
    """
    return apply_rolling_statistic(
        readings, columns, window, partial(_window_stds, window), columns, keys
    )


def rolling_mean_names(
    columns: Sequence[str], windows: Sequence[int]
) -> dict[str, tuple[str, int]]:
    """Map each output column of ``rolling_means`` to its source column and window size."""
    return {f"{c}_mean_{window}": (c, window) for window in windows for c in columns}


def rolling_means(
    readings: DataFrame,
    columns: Sequence[str],
    windows: Sequence[int],
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Replace each column with its means over trailing ``windows``. All-null windows give null."""
    output_columns = list(rolling_mean_names(columns, windows))
    return apply_rolling_statistic(
        readings,
        columns,
        max(windows),
        partial(_window_means, windows),
        output_columns,
        keys,
    )


def apply_rolling_statistic(
    readings: DataFrame,
    columns: Sequence[str],
    window: int,
    statistic: Statistic,
    output_columns: Sequence[str],
    keys: Keys,
) -> DataFrame:
    """Apply ``statistic`` over a trailing ``window`` of each unit's readings.

    The input ``columns`` are replaced with ``output_columns``.
    """
    valid_df = filter_valid_keys(readings, keys)
    passthrough_fields = [
        field for field in valid_df.schema if field.name not in columns
    ]
    passthrough_columns = [field.name for field in passthrough_fields]
    segment_key = [*keys.unit, SEGMENT_COLUMN]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback = []
        for batch in batches:
            combined = pa.concat_batches([*lookback, batch])
            values = statistic(
                to_matrix(combined.select(columns)), _n_earlier(combined, segment_key)
            )
            batch_values = values[len(combined) - len(batch) :]
            results = [pa.array(column, from_pandas=True) for column in batch_values.T]
            output = pa.record_batch(
                [*batch.select(passthrough_columns).columns, *results],
                [*passthrough_columns, *output_columns],
            )
            yield output.filter(pc.invert(batch[OVERLAP_COLUMN]))
            lookback = [combined[-window:]]

    return (
        segment_histories(valid_df, window, keys)
        .with_lead_in(valid_df, window)
        .repartition(*segment_key)
        .sortWithinPartitions(*segment_key, *keys.order)
        .mapInArrow(
            map_partition,
            StructType(
                [
                    *passthrough_fields,
                    *(StructField(c, DoubleType()) for c in output_columns),
                ]
            ),
        )
    )


def _n_earlier(batch: pa.RecordBatch, group_by: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based position within its group. ``batch`` must be sorted."""
    is_group_start = np.zeros(len(batch), dtype=bool)
    for key in batch.select(group_by).columns:
        is_group_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
            zero_copy_only=False
        )
    position = np.arange(len(batch))
    return position - np.maximum.accumulate(position * is_group_start)


def _lag_values(values: np.ndarray, n_earlier: np.ndarray, lag: int) -> np.ndarray:
    """Shift values by ``lag`` rows, with NaN where the lag precedes the start of the history."""
    shifted = np.roll(values, lag, axis=0)
    shifted[n_earlier < lag] = np.nan
    return shifted


def _window_stds(window: int, values: np.ndarray, n_earlier: np.ndarray) -> np.ndarray:
    # Shift by the window maximum so that a constant window has a standard deviation of exactly 0.
    window_max = values
    for lag in range(1, window):
        window_max = np.fmax(window_max, _lag_values(values, n_earlier, lag))
    count, total, sum_squares = (np.zeros_like(values) for _ in range(3))
    for lag in range(window):
        delta = window_max - _lag_values(values, n_earlier, lag)
        count += ~np.isnan(delta)
        delta = np.fmax(delta, 0)
        total += delta
        sum_squares += delta * delta
    count[count < 2] = np.nan
    return np.sqrt((sum_squares - total * total / count) / (count - 1))


def _window_means(
    windows: Sequence[int], values: np.ndarray, n_earlier: np.ndarray
) -> np.ndarray:
    count = np.zeros_like(values)
    total = np.zeros_like(values)
    means = {}
    for lag in range(max(windows)):
        lagged = _lag_values(values, n_earlier, lag)
        is_valid = ~np.isnan(lagged)
        count += is_valid
        np.add(total, lagged, out=total, where=is_valid)
        if lag + 1 in windows:
            means[lag + 1] = total / np.where(count > 0, count, np.nan)
    return np.hstack([means[window] for window in windows])
