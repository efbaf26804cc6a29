"""Remaining useful life (RUL) model: a regressor with its training features and scaling ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wearline.models.base import Regressor
from wearline.models.histogram_trees import TreeEnsemble
from wearline.models.linear import LinearRegressor
from wearline.models.network import WindowNetwork
from wearline.models.svr import KernelRegressor, LinearSVRegressor
from wearline.models.trees import ForestRegressor, MLlibRegressor
from wearline.operators.histories import last_observation
from wearline.operators.profile import Ranges
from wearline.operators.readings import filter_valid_keys
from wearline.operators.scaling import minmax_sql
from wearline.runtime import create_local_df
from wearline.schema import PREDICTION, READING_KEYS, Keys
from wearline.sources.versions import VersionLog

_REGRESSORS = {
    regressor_cls.__name__: regressor_cls
    for regressor_cls in (
        Regressor,
        LinearRegressor,
        LinearSVRegressor,
        KernelRegressor,
        ForestRegressor,
        MLlibRegressor,
        TreeEnsemble,
    )
}


@dataclass(frozen=True)
class LifeModel:
    """Predicts remaining useful life from unscaled readings in batch or streaming DataFrames.

    ``settings`` may record the label cap, warning level and band window that it was tuned for.
    """

    name: str
    ranges: Ranges
    regressor: Regressor
    settings: Mapping[str, int] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """The model's feature column names, in order."""
        return list(self.ranges)

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``, null if any feature is null. Requires no shuffle."""
        exprs = {
            f"_scaled_{i}": minmax_sql(c, *self.ranges[c])
            for i, c in enumerate(self.ranges)
        }
        scaled = readings.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in exprs.items())
        )
        return self.regressor.predict(scaled, list(exprs)).drop(*exprs)

    def score_readings(
        self, readings: DataFrame, keys: Keys = READING_KEYS
    ) -> DataFrame:
        """Return the keys and prediction for each reading with a non-null unit and cycle."""
        return self.predict(filter_valid_keys(readings, keys)).select(
            *keys.columns, PREDICTION
        )

    def forecast(self, in_service: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
        """Return each unit's ``last_cycle`` and the prediction from its latest known values."""
        scored = self.predict(last_observation(in_service, self.features, keys))
        return scored.select(*keys.unit, "last_cycle", PREDICTION)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's intercept and its coefficients on the scaled features."""
        regressor, rows = self.regressor, []
        if regressor.n_train:
            terms = {
                "intercept": regressor.intercept,
                **dict(zip(self.features, regressor.coefficients)),
            }
            rows = [
                (term, float(value), regressor.n_train) for term, value in terms.items()
            ]
        return create_local_df(
            spark, rows, "term string, coefficient double, n_train bigint"
        )

    def save(
        self, spark: SparkSession, path: str, fingerprint: str | None = None
    ) -> None:
        """Publish the model at ``path``, with a ``fingerprint`` identifying how it was trained."""

        def write_version(folder: str) -> dict:
            return {
                "name": self.name,
                "recipe": fingerprint,
                "ranges": dict(self.ranges),
                "settings": dict(self.settings),
                "kind": type(self.regressor).__name__,
                "regressor": self.regressor.save(spark, folder),
            }

        VersionLog(spark, path).publish(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LifeModel:
        """Load a model for row-by-row scoring, such as streaming. Rejects windowed models."""
        model = load_model(spark, path)
        if not isinstance(model, cls):
            raise TypeError(
                f"The model at {path} needs windows of readings, not single ones"
            )
        return model


# Both model types implement ``score_readings`` and ``forecast``.
Model = LifeModel | WindowNetwork


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model saved at ``path``, or the target version if ``path`` is an alias."""
    version = VersionLog(spark, path).current()
    if "alias_of" in version.manifest:
        name, version_no = version.manifest["alias_of"]
        version = VersionLog(spark, _sibling_path(path, name)).get(version_no)
    manifest = version.manifest
    if "network" in manifest:
        return WindowNetwork.restore(manifest["network"])
    regressor = _REGRESSORS[manifest["kind"]].load(
        spark, version.folder, manifest["regressor"]
    )
    ranges = {channel: tuple(bounds) for channel, bounds in manifest["ranges"].items()}
    return LifeModel(manifest["name"], ranges, regressor, manifest.get("settings", {}))


def load_model_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return the fingerprint of the latest model at ``path``, or None if there is none."""
    version = VersionLog(spark, path).latest()
    return version.manifest.get("recipe") if version else None


def set_model_alias(spark: SparkSession, alias_path: str, name: str) -> None:
    """Atomically point ``alias_path`` to the latest model in the sibling directory ``name``.

    The alias is pinned to that version, so later saves under ``name`` don't affect it.
    """
    version_no = VersionLog(spark, _sibling_path(alias_path, name)).latest().number
    VersionLog(spark, alias_path).publish(lambda _: {"alias_of": [name, version_no]})


def _sibling_path(path: str, name: str) -> str:
    parent, separator, _ = str(path).rstrip("/").rpartition("/")
    return f"{parent}{separator}{name}"
