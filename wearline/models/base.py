"""Base classes and helpers shared by all regressors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.runtime import cached
from wearline.schema import PREDICTION

MAX_ROWS_PER_TASK = 1_000_000
TASKS_FOR_SMALL_INPUTS = 8


@dataclass(frozen=True, eq=False)
class Regressor:
    """A model fitted on ``n_train`` rows that predicts remaining useful life from features.

    This base class represents a fit on an empty training set and predicts null.
    """

    n_train: int

    def predict(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Add the unclipped ``prediction``, which is null if any feature is null."""
        return df.withColumn(PREDICTION, F.lit(None).cast("double"))

    def save(self, spark: SparkSession, path: str) -> dict:
        """Return JSON-serialisable parameters. Large models write files to ``path`` instead."""
        return {
            f.name: np.asarray(getattr(self, f.name)).tolist() for f in fields(self)
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, params: dict) -> Regressor:
        """Restore a model from the output of ``save``."""
        return cls(
            **{k: np.array(v) if isinstance(v, list) else v for k, v in params.items()}
        )


class Learner(Protocol):
    """An estimator that fits a ``Regressor``. Its ``repr`` lists all its parameters."""

    def fit(self, examples: DataFrame, feature_cols: Sequence[str]) -> Regressor:
        """Fit a model that predicts ``rul`` from ``feature_cols``. Neither may contain nulls."""


def task_count(n_rows: int, min_rows_per_task: int) -> int:
    """Return the number of tasks to use for an iterative fit on ``n_rows`` rows.

    Random sampling happens per task, so the count depends only on the data, never on the cluster.
    Small inputs get few tasks because each adds fixed overhead to up to hundreds of passes.
    """
    small_input_tasks = min(
        TASKS_FOR_SMALL_INPUTS, math.ceil(n_rows / min_rows_per_task)
    )
    return max(1, small_input_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))


@contextmanager
def resident(
    examples: DataFrame, columns: Sequence[str], min_rows_per_task: int
) -> Iterator[tuple[DataFrame, int]]:
    """Cache the selected ``columns`` for an iterative fit, and yield the DataFrame and row count.

    Rows are hash-partitioned on all input columns and then sorted, so each task gets the same rows
    in the same order regardless of input partitioning or executor loss.
    """
    n_rows = examples.count()
    hashed = examples.select(*columns, F.xxhash64(*examples.columns).alias("_hash"))
    partitioned = hashed.repartition(task_count(n_rows, min_rows_per_task), "_hash")
    with cached(
        partitioned.sortWithinPartitions("_hash", *columns).drop("_hash")
    ) as cached_df:
        yield cached_df, n_rows
