"""Health index that projects each reading onto the first principal component of the sensors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.functions.sqltext import double, quoted
from wearline.models.moments import collect_moments_by_key
from wearline.operators.labels import label_rul
from wearline.operators.readings import (
    drop_null_rows,
    all_not_null,
    filter_valid_keys,
    with_columns_computed_once,
)
from wearline.schema import READING_KEYS, RUL, Keys
from wearline.sources.versions import VersionLog

# Differences between mean scores below this tolerance are treated as rounding error.
_MIN_CONTRAST = 1e-9


@dataclass(frozen=True)
class HealthIndex:
    """A PCA-based health index.

    ``axis`` maps each sensor with non-zero training variance to its mean, standard deviation and
    loading. ``healthy`` and ``failed`` are the mean scores far from failure and at failure. Each of
    these fields is None if there were no training rows to estimate it from.
    """

    sensors: Sequence[str]
    axis: dict[str, Sequence[float]] | None = None
    healthy: float | None = None
    failed: float | None = None

    @classmethod
    def fit(
        cls,
        failed: DataFrame,
        sensors: Sequence[str],
        min_healthy_rul: int = RUL_CAP,
        keys: Keys = READING_KEYS,
    ) -> HealthIndex:
        """Fit the index from single-pass moments of the readings with no null ``sensors``."""
        rul = F.col(RUL)
        phase = (
            F.when(rul == 0, "failed")
            .when(rul < min_healthy_rul, "worn")
            .otherwise("healthy")
        )
        labelled = label_rul(filter_valid_keys(failed, keys), keys).select(
            phase.alias("phase"), *sensors
        )
        phase_moments = collect_moments_by_key(drop_null_rows(labelled), "phase")
        if not phase_moments:
            return cls(sensors)
        total = reduce(add, phase_moments.values())
        non_constant = np.flatnonzero(total.products.diagonal())
        if len(non_constant) == 0:
            return cls(sensors, {})
        covariances = total.products[np.ix_(non_constant, non_constant)] / total.n
        means = total.means[non_constant]
        stddevs = np.sqrt(covariances.diagonal())
        loadings = np.linalg.eigh(covariances / np.outer(stddevs, stddevs))[1][:, -1]
        scores = {
            name: float((moments.means[non_constant] - means) / stddevs @ loadings)
            for name, moments in phase_moments.items()
        }
        sensor_params = np.column_stack([means, stddevs, loadings]).tolist()
        axis = {sensors[i]: params for i, params in zip(non_constant, sensor_params)}
        return cls(sensors, axis, scores.get("healthy"), scores.get("failed"))

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``health`` (1 when healthy, 0 at failure) and ``residual`` (reconstruction error).

        Both are null if any sensor is null. Requires no shuffle and supports streaming DataFrames.
        """
        axis = self.axis or {}
        z_scores = {
            s: f"({quoted(s)} - {double(axis[s][0])}) / {double(axis[s][1])}"
            for s in axis
        }
        score_sql = " + ".join(
            ["0D", *(f"{z_scores[s]} * {double(axis[s][2])}" for s in axis)]
        )
        squared_errors = (
            f"pow({z_scores[s]} - _score * {double(axis[s][2])}, 2)" for s in axis
        )
        is_calibrated = None not in (self.healthy, self.failed)
        score_range = self.healthy - self.failed if is_calibrated else 0.0
        divisor = double(score_range if abs(score_range) > _MIN_CONTRAST else None)
        outputs = {
            "health": F.expr(f"(_score - {double(self.failed)}) / {divisor}"),
            "residual": F.expr(f"sqrt({' + '.join(['0D', *squared_errors])})"),
        }
        valid = all_not_null(self.sensors) & F.lit(self.axis is not None)
        scored = with_columns_computed_once(readings, _score=F.expr(score_sql))
        return scored.withColumns(
            {n: F.when(valid, c) for n, c in outputs.items()}
        ).drop("_score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the index at ``path``."""
        VersionLog(spark, path).publish(lambda _: asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HealthIndex:
        """Load the latest index saved at ``path``."""
        return cls(**VersionLog(spark, path).current().manifest)
