"""Diagnostics and hyperparameter tuning for the tree ensembles."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.defaults import BOOSTING_DEPTH, FOREST_DEPTH
from wearline.functions.metrics import rmse
from wearline.models.base import Learner
from wearline.models.life import LifeModel
from wearline.models.selection import fit_candidates, refit_best
from wearline.models.training import TrainingSet
from wearline.models.trees import MLlibLearner, RandomForest, boosted_trees
from wearline.operators.evaluation import select_best
from wearline.runtime import run_concurrently, create_local_df
from wearline.schema import PREDICTION, RUL
from wearline.sources.store import Outputs


def feature_importance(training_set: TrainingSet, forest: RandomForest) -> DataFrame:
    """Fit the forest and rank features by their share of the reduction in squared error."""
    regressor = training_set.fit(forest, "forest").regressor
    importances = regressor.importances().tolist() if regressor.n_train else []
    ranked = sorted(zip(training_set.features, importances), key=lambda pair: -pair[1])
    rows = [
        (feature, score, rank) for rank, (feature, score) in enumerate(ranked, start=1)
    ]
    schema = "feature string, importance double, rank_no int"
    return create_local_df(training_set.examples.sparkSession, rows, schema)


def boosting_curve(training_set: TrainingSet, learner: MLlibLearner) -> DataFrame:
    """Fit one boosted model and return its training and validation RMSE after each round."""
    splits = training_set.staged().split()
    counts = [split.examples.count() for split in splits]
    rows = []
    if all(counts):
        model = splits[0].fit(learner, "boosted").regressor
        curves = [
            model.errors_by_round(split.examples, training_set.features)
            for split in splits
        ]
        rows = [
            (n, *counts, *map(math.sqrt, mse))
            for n, mse in enumerate(zip(*curves), start=1)
        ]
    schema = "round_no int, n_train bigint, n_valid bigint, train_rmse double, valid_rmse double"
    curve = create_local_df(training_set.examples.sparkSession, rows, schema)
    return select_best(curve, "valid_rmse", "round_no")


def depth_candidates(trees: int, rounds: int) -> dict[tuple[str, int], Learner]:
    """Return each tree ensemble at a shallow and at its default depth, keyed by (name, depth)."""
    forests = {
        ("forest", depth): RandomForest(trees, depth) for depth in (8, FOREST_DEPTH)
    }
    boosted = {
        ("boosted", depth): boosted_trees(rounds, depth)
        for depth in (3, BOOSTING_DEPTH)
    }
    return forests | boosted


def tune_depth(
    training_set: TrainingSet,
    candidates: Mapping[tuple[str, int], Learner],
    outputs: Outputs,
) -> DataFrame:
    """Compare the candidates by validation RMSE, then refit the best on all units and save it."""
    training_set = training_set.staged()
    train, valid = training_set.split()
    counts = [train.examples.count(), valid.examples.count()]
    rows = []
    if all(counts):
        learners = {
            f"{name}_depth_{depth}": c for (name, depth), c in candidates.items()
        }
        errors = _validation_errors(
            fit_candidates(learners, train, outputs.path("candidates")), valid
        )
        best_idx = errors.index(min(errors))
        refit_best(*list(learners.items())[best_idx], training_set, outputs)
        rows = [
            (*c, *counts, errors[i], i == best_idx) for i, c in enumerate(candidates)
        ]
    schema = (
        "model_name string, max_depth int, n_train bigint, n_valid bigint, "
        "valid_rmse double, is_best boolean"
    )
    return create_local_df(outputs.spark, rows, schema)


def _validation_errors(models: Sequence[LifeModel], valid: TrainingSet) -> list[float]:
    def compute_rmse(model: LifeModel) -> float:
        scored = model.regressor.predict(valid.examples, valid.features)
        return scored.agg(rmse(F.col(RUL), F.col(PREDICTION))).first()[0]

    return run_concurrently(
        valid.examples.sparkSession, (partial(compute_rmse, m) for m in models)
    )
