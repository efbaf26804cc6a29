"""Model selection: train and compare candidate models."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.models.base import Learner
from wearline.models.life import LifeModel, set_model_alias, load_model_fingerprint
from wearline.models.training import TrainingSet
from wearline.operators.evaluation import error_metrics, select_best
from wearline.operators.histories import last_observation
from wearline.operators.labels import join_truth
from wearline.operators.readings import all_not_null, union_with_source
from wearline.runtime import run_concurrently, materialize, create_local_df
from wearline.schema import PREDICTION, READING_KEYS, TRUE_RUL, Keys
from wearline.sources.store import Outputs

log = logging.getLogger(__name__)

BEST_MODEL_PATH = "models/best"


def fit_candidates(
    candidates: Mapping[str, Learner], training: TrainingSet, models_dir: str
) -> list[LifeModel]:
    """Fit the candidates concurrently, saving each to ``models_dir`` as soon as it finishes.

    A saved model with the same training data and parameters is loaded instead of refitted, so an
    interrupted run can resume.
    """
    spark = training.examples.sparkSession
    data_fingerprint = training.fingerprint()

    def fit_or_load(name: str) -> LifeModel:
        path = f"{models_dir}/{name}"
        model_fingerprint = f"{candidates[name]!r} on {data_fingerprint}"
        if load_model_fingerprint(spark, path) == model_fingerprint:
            log.info("Keeping the finished model %s", path)
            return LifeModel.load(spark, path)
        model = training.fit(candidates[name], name)
        model.save(spark, path, model_fingerprint)
        return model

    return run_concurrently(spark, (partial(fit_or_load, name) for name in candidates))


def refit_best(
    name: str, learner: Learner, training: TrainingSet, outputs: Outputs
) -> LifeModel:
    """Refit a model selected on a subset using all examples, and alias it as ``models/best``."""
    [model] = fit_candidates({name: learner}, training, outputs.path("models"))
    set_model_alias(outputs.spark, outputs.path(BEST_MODEL_PATH), name)
    return model


def predict_with_models(
    models: Sequence[LifeModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``model_name``, ``keep_cols`` and the prediction for each model and input row."""
    predictions_by_model = {
        model.name: model.predict(df).select(*keep_cols, PREDICTION) for model in models
    }
    return union_with_source(predictions_by_model, "model_name")


def leaderboard(predictions_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return error metrics per model, numbered in ``model_names`` order, with the best flagged."""
    numbered_names = list(enumerate(model_names, start=1))
    candidates_df = create_local_df(
        predictions_df.sparkSession, numbered_names, "model_no int, model_name string"
    )
    metrics_df = predictions_df.groupBy("model_name").agg(*error_metrics())
    leaderboard_df = candidates_df.join(
        F.broadcast(metrics_df), "model_name", "left"
    ).fillna(0, "n_units")
    return select_best(
        leaderboard_df.select("model_no", *metrics_df.columns), "rmse", "model_no"
    )


def compare_models(
    candidates: Mapping[str, Learner],
    training: TrainingSet,
    in_service: DataFrame,
    truth: DataFrame,
    outputs: Outputs,
    keys: Keys = READING_KEYS,
) -> DataFrame:
    """Train all candidates, evaluate them on the in-service fleet and return the leaderboard.

    Writes ``predictions`` and ``leaderboard``, and aliases the best model as ``models/best``. That
    model was trained on all examples, so it needs no refit. Selection and evaluation use the same
    units, so its score is slightly optimistic.
    """
    models = fit_candidates(candidates, training.staged(), outputs.path("models"))
    latest_df = last_observation(in_service, training.features, keys)
    units_df = materialize(join_truth(latest_df, truth, keys))
    excluded_counts = units_df.agg(
        F.count_if(~all_not_null(training.features)).alias("units_lacking_a_feature"),
        F.count_if(F.col(TRUE_RUL).isNull()).alias("units_lacking_truth"),
    ).first()
    n_excluded_rows = training.profile.n_rows - models[0].regressor.n_train
    outputs.report(
        "left_out", training_rows=n_excluded_rows, **excluded_counts.asDict()
    )

    scored_df = predict_with_models(
        models, units_df, [*keys.unit, "last_cycle", TRUE_RUL]
    )
    predictions_df = outputs.write("predictions", scored_df)
    leaderboard_df = outputs.write(
        "leaderboard", leaderboard(predictions_df, list(candidates))
    )
    set_model_alias(
        outputs.spark,
        outputs.path(BEST_MODEL_PATH),
        leaderboard_df.filter("is_best").first().model_name,
    )
    return leaderboard_df
