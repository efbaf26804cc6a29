"""Learners for gradient-boosted trees, random forests and arbitrary MLlib estimators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Params
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import (
    BOOSTING_DEPTH,
    BOOSTING_RATE,
    BOOSTING_ROUNDS,
    FOREST_DEPTH,
    FOREST_MEMORY_MB,
    FOREST_TREES,
    SEED,
)
from wearline.functions.sqltext import quoted
from wearline.models import histogram_trees
from wearline.models.base import TASKS_FOR_SMALL_INPUTS, Regressor, resident, task_count
from wearline.models.histogram_trees import Binner
from wearline.operators.readings import all_not_null
from wearline.runtime import run_concurrently, get_shared_dir
from wearline.schema import PREDICTION, RUL

_MIN_ROWS_PER_TASK = 20_000

# In a deep forest, every task shuffles statistics for every tree node regardless of its row count.
_MIN_ROWS_PER_FOREST_TASK = 100_000

# Above this row count MLlib's passes are too expensive, so ``histogram_trees`` is used instead.
MLLIB_ROWS_SETTING = "spark.wearline.maxMLlibTreeRows"
_DEFAULT_MLLIB_ROWS = 400_000


def _should_use_histogram_trees(
    examples: DataFrame, features: Sequence[str], n_rows: int, depth: int
) -> bool:
    max_rows = int(
        examples.sparkSession.conf.get(MLLIB_ROWS_SETTING, str(_DEFAULT_MLLIB_ROWS))
    )
    return (
        n_rows > max_rows
        and len(features) > 0
        and 0 < depth <= histogram_trees.MAX_DEPTH
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble ``features`` into an MLlib vector.

    MLlib rejects nulls and empty vectors, so nulls become 0 and an empty feature list yields [0].
    """
    elements = ", ".join(f"coalesce(double({quoted(c)}), 0D)" for c in features) or "0D"
    return array_to_vector(F.expr(f"array({elements})"))


def to_labelled_vectors(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert ``examples`` to MLlib's default ``features`` and ``label`` columns."""
    label = F.col(RUL).cast("double")
    return examples.select(
        feature_vector(features).alias("features"), label.alias("label")
    )


@dataclass(frozen=True, eq=False)
class MLlibRegressor(Regressor):
    """A fitted MLlib model that reads ``features`` and writes ``prediction``."""

    model: Transformer

    def predict(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        scored = self.model.transform(
            df.withColumn("features", feature_vector(features))
        )
        prediction = F.when(all_not_null(features), F.col(PREDICTION))
        return scored.select(*df.columns, prediction.alias(PREDICTION))

    def errors_by_round(
        self, examples: DataFrame, features: Sequence[str]
    ) -> list[float]:
        """Return a boosted model's mean squared error after each boosting round."""
        return self.model.evaluateEachIteration(
            to_labelled_vectors(examples, features), "squared"
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        PipelineModel([self.model]).save(f"{folder}/mllib")
        return {"n_train": self.n_train}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> MLlibRegressor:
        return cls(saved["n_train"], PipelineModel.load(f"{folder}/mllib").stages[0])


@dataclass(frozen=True)
class MLlibLearner:
    """Wrapper for any MLlib regression ``estimator`` or pipeline that uses default column names."""

    estimator: Estimator

    def __repr__(self) -> str:
        return _describe_stage(self.estimator)

    def fit(self, examples: DataFrame, features: Sequence[str]) -> Regressor:
        # MLlib only truncates lineage between iterations if a checkpoint directory is set.
        get_shared_dir(examples.sparkSession)
        with resident(examples, [RUL, *features], _MIN_ROWS_PER_TASK) as (df, n_rows):
            if n_rows == 0:
                return Regressor(0)
            return MLlibRegressor(
                n_rows, self.estimator.fit(to_labelled_vectors(df, features))
            )


def _describe_stage(stage: Params) -> str:
    if isinstance(stage, Pipeline):
        return (
            f"Pipeline({[_describe_stage(substage) for substage in stage.getStages()]})"
        )
    params = sorted(
        (param.name, value) for param, value in stage.extractParamMap().items()
    )
    return f"{type(stage).__name__}({params})"


class BoostingLearner(MLlibLearner):
    """A ``GBTRegressor`` with squared-error loss; large inputs use ``histogram_trees`` instead."""

    def fit(
        self, examples: DataFrame, features: Sequence[str], binner: Binner | None = None
    ) -> Regressor:
        booster, n_rows = self.estimator, examples.count()
        rounds = booster.getMaxIter()
        depth = booster.getMaxDepth()
        rate = 2 * booster.getStepSize()
        if not _should_use_histogram_trees(examples, features, n_rows, depth):
            return super().fit(examples, features)
        binned = (binner or Binner(examples, features)).table(n_rows, booster.getSeed())
        return histogram_trees.boost(binned, rounds, depth, rate)


def boosted_trees(
    rounds: int = BOOSTING_ROUNDS,
    depth: int = BOOSTING_DEPTH,
    rate: float = BOOSTING_RATE,
    seed: int = SEED,
) -> MLlibLearner:
    """Create a gradient boosting learner with squared-error loss and learning rate ``rate``.

    MLlib fits its trees to the gradient, which is twice the residual, so the step size is half the
    rate. It gives the first tree full weight, so the initial error is that of a single tree rather
    than that of predicting the mean.
    """
    booster = GBTRegressor(maxIter=rounds, maxDepth=depth, stepSize=rate / 2, seed=seed)
    return BoostingLearner(booster)


@dataclass(frozen=True, eq=False)
class ForestRegressor(Regressor):
    """A regressor that averages all trees across one or more MLlib sub-forests (``groves``)."""

    groves: Sequence[RandomForestRegressionModel]

    @property
    def sizes(self) -> list[int]:
        """The number of trees in each sub-forest."""
        return [model.getNumTrees for model in self.groves]

    def importances(self) -> np.ndarray:
        """Return each feature's share of the reduction in squared error, or 0 if no tree splits."""
        totals = np.dot(
            self.sizes, [model.featureImportances.toArray() for model in self.groves]
        )
        return totals / (totals.sum() or 1)

    def predict(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        scored = df.withColumn("features", feature_vector(features))
        for i, model in enumerate(self.groves):
            scored = model.transform(scored).withColumnRenamed(
                PREDICTION, f"_grove_{i}"
            )
        weighted_sum = sum(
            F.col(f"_grove_{i}") * n_trees for i, n_trees in enumerate(self.sizes)
        )
        prediction = F.when(all_not_null(features), weighted_sum / sum(self.sizes))
        return scored.select(*df.columns, prediction.alias(PREDICTION))

    def save(self, spark: SparkSession, folder: str) -> dict:
        jobs = (
            partial(model.save, f"{folder}/grove-{i}")
            for i, model in enumerate(self.groves)
        )
        run_concurrently(spark, jobs)
        return {"n_train": self.n_train, "n_groves": len(self.groves)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> ForestRegressor:
        paths = (f"{folder}/grove-{i}" for i in range(saved["n_groves"]))
        models = run_concurrently(
            spark, (partial(RandomForestRegressionModel.load, p) for p in paths)
        )
        return cls(saved["n_train"], models)


@dataclass(frozen=True)
class RandomForest:
    """Bagged regression trees that consider all features at every split.

    ``memory_mb`` limits the node statistics, which Spark can't spill, and so the number of nodes
    split per pass over the data. More memory means fewer passes. Trees can be trained concurrently
    as ``groves`` MLlib sub-forests, which share this budget and each make their own passes. By
    default this applies only up to 400,000 rows, where passes are cheap and a single forest would
    leave cores idle. Larger inputs use ``histogram_trees`` unless ``groves`` is set.
    """

    trees: int = FOREST_TREES
    depth: int = FOREST_DEPTH
    seed: int = SEED
    groves: int | None = None
    memory_mb: int = FOREST_MEMORY_MB

    def fit(
        self, examples: DataFrame, features: Sequence[str], binner: Binner | None = None
    ) -> Regressor:
        n_rows = examples.count()
        if not self.groves and _should_use_histogram_trees(
            examples, features, n_rows, self.depth
        ):
            binned = (binner or Binner(examples, features)).table(n_rows, self.seed)
            return histogram_trees.grow_forest(
                binned, self.trees, self.depth, self.seed, self.memory_mb
            )
        with resident(examples, [RUL, *features], _MIN_ROWS_PER_FOREST_TASK) as (
            df,
            n_rows,
        ):
            if n_rows == 0:
                return Regressor(0)
            jobs = [
                partial(rf.fit, to_labelled_vectors(df, features))
                for rf in self.estimators(n_rows)
            ]
            return ForestRegressor(
                n_rows, run_concurrently(examples.sparkSession, jobs)
            )

    def estimators(self, n_rows: int) -> list[RandomForestRegressor]:
        """Create one MLlib estimator per sub-forest."""
        parallelism = TASKS_FOR_SMALL_INPUTS // task_count(
            n_rows, _MIN_ROWS_PER_FOREST_TASK
        )
        groups = np.array_split(
            np.arange(self.trees), min(self.trees, self.groves or parallelism or 1)
        )
        # MLlib adds the partition index to its seed, so consecutive seeds would repeat random draws.
        seeds = (
            np.random.default_rng(self.seed).integers(2**62, size=len(groups)).tolist()
        )
        return [
            RandomForestRegressor(
                numTrees=len(tree_ids),
                maxDepth=self.depth,
                featureSubsetStrategy="all",
                seed=seed,
                maxMemoryInMB=self.memory_mb // len(groups),
            )
            for tree_ids, seed in zip(groups, seeds)
        ]
