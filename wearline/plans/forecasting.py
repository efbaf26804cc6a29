"""Jobs that train individual models and predict remaining useful life (RUL) for in-service units."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import (
    BOOSTING_DEPTH,
    BOOSTING_RATE,
    BOOSTING_ROUNDS,
    FOREST_DEPTH,
    FOREST_MEMORY_MB,
    FOREST_TREES,
    SVR_C,
    SVR_EPSILON,
)
from wearline.models import training, windowed
from wearline.models.base import Learner
from wearline.models.life import set_model_alias
from wearline.models.linear import LeastSquares
from wearline.models.network import fit_window_network
from wearline.models.risk import FailureRiskModel
from wearline.models.scoring import evaluate_model, forecast
from wearline.models.similarity import forecast_from_similar
from wearline.models.svr import KernelSVR, LinearSVR
from wearline.models.training import TrainingSet
from wearline.models.trees import RandomForest, boosted_trees
from wearline.operators.evaluation import score_forecast
from wearline.operators.histories import last_observation
from wearline.operators.labels import join_truth, cap_rul, end_of_life, label_from_truth
from wearline.operators.updates import upsert_readings, deduplicate_cycles
from wearline.runtime import run_concurrently, create_local_df, materialize_as_parquet
from wearline.schema import TRUE_RUL, UNIT
from wearline.sources.store import Outputs
from wearline.sources.tables import (
    read_train_readings,
    read_train_updates,
    read_test_readings,
    read_test_truth,
)
from wearline.sources.versions import VersionLog


def fit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least squares, save it as ``models/linear`` and give its coefficients."""
    model = training.fit_linear(read_train_readings(spark, data_dir))
    model.save(spark, Outputs(spark, output_dir).path("models/linear"))
    return model.terms(spark)


def fit_linear_svr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_passes: int = 200,
) -> DataFrame:
    """Fit and save a linear support vector regression (SVR) model, and return its coefficients.

    Raises ``ArithmeticError`` if the fit does not converge within ``max_passes``.
    """
    learner = LinearSVR(max_passes=max_passes)
    model = TrainingSet.of(read_train_readings(spark, data_dir)).fit(
        learner, "linear_svr"
    )
    if model.regressor.n_train and not model.regressor.converged:
        raise ArithmeticError(f"The fit has not converged in {max_passes} passes")
    model.save(spark, Outputs(spark, output_dir).path("models/linear_svr"))
    objective = model.regressor.objective if model.regressor.n_train else 0.0
    return model.terms(spark).withColumn("objective", F.lit(objective))


def refit_on_both_fleets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit and save the linear model on training and test data, once ground truth is available."""
    test_df = read_test_readings(spark, data_dir)
    end_of_life_df = end_of_life(test_df, read_test_truth(spark, data_dir))
    training_set = TrainingSet.of(read_train_readings(spark, data_dir)).extended(
        cap_rul(label_from_truth(test_df, end_of_life_df))
    )
    model = training_set.fit(LeastSquares(), "linear")
    model.save(spark, Outputs(spark, output_dir).path("models/linear"))
    return model.terms(spark)


def evaluate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's RMSE, MAE and R2 on each test unit's latest values."""
    model = training.fit_linear(read_train_readings(spark, data_dir))
    return evaluate_model(
        model, read_test_readings(spark, data_dir), read_test_truth(spark, data_dir)
    )


def svr_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = SVR_C,
    epsilon: float = SVR_EPSILON,
) -> DataFrame:
    """Predict each unit's RUL with Gaussian (RBF) kernel support vector regression.

    Saves ``models/svr``, writes ``forecast`` and reports evaluation metrics as ``errors``.
    """
    return _fit_and_forecast(
        KernelSVR(c, epsilon), "svr", data_dir, Outputs(spark, output_dir)
    )


def forest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    groves: int | None = None,
    memory_mb: int = FOREST_MEMORY_MB,
) -> DataFrame:
    """Predict each unit's RUL with a random forest.

    Saves ``models/forest``, writes ``forecast`` and reports evaluation metrics as ``errors``.
    """
    learner = RandomForest(trees, depth, groves=groves, memory_mb=memory_mb)
    return _fit_and_forecast(learner, "forest", data_dir, Outputs(spark, output_dir))


def boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
    depth: int = BOOSTING_DEPTH,
    rate: float = BOOSTING_RATE,
) -> DataFrame:
    """Predict each unit's RUL with gradient-boosted trees.

    Saves ``models/boosted``, writes ``forecast`` and reports evaluation metrics as ``errors``.
    """
    learner = boosted_trees(rounds, depth, rate)
    return _fit_and_forecast(learner, "boosted", data_dir, Outputs(spark, output_dir))


def window_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict RUL from rolling means over recent cycles instead of a single snapshot."""
    return windowed.window_linear_forecast(
        read_train_readings(spark, data_dir),
        read_test_readings(spark, data_dir),
        read_test_truth(spark, data_dir),
    )


def window_network_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, length: int = 30
) -> DataFrame:
    """Predict each unit's RUL with a neural network over its most recent readings.

    Saves ``models/network``. Every row also includes the fleet-wide ``rmse`` and ``mae``.
    """
    outputs = Outputs(spark, output_dir)
    network = fit_window_network(read_train_readings(spark, data_dir), length)
    network.save(spark, outputs.path("models/network"))
    forecast_df = network.forecast(read_test_readings(spark, data_dir))
    stored_df = _store_forecast(
        join_truth(forecast_df, read_test_truth(spark, data_dir)), outputs
    )
    metrics = outputs.reported("errors")
    return stored_df.withColumns(
        {m: F.lit(metrics[m]).cast("double") for m in ("rmse", "mae")}
    )


def similar_history_forecast(
    spark: SparkSession, data_dir: str, matches: int = 10, span: int = 30
) -> DataFrame:
    """Predict each unit's RUL from its nearest neighbours among the failed units' histories.

    The search is approximate, but the returned distances are exact.
    """
    train_df = read_train_readings(spark, data_dir)
    test_df = read_test_readings(spark, data_dir)
    neighbours_df = forecast_from_similar(train_df, test_df, matches, span)
    return join_truth(neighbours_df, read_test_truth(spark, data_dir))


def failure_probability_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = tuple(range(10, 121, 10)),
) -> DataFrame:
    """Return each unit's probability of failing within each horizon, with the actual outcome.

    Saves ``models/risk``.
    """
    model = FailureRiskModel.fit(read_train_readings(spark, data_dir), horizons)
    model.save(spark, Outputs(spark, output_dir).path("models/risk"))
    latest_df = last_observation(
        read_test_readings(spark, data_dir), list(model.ranges)
    )
    forecast_df = model.predict(join_truth(latest_df, read_test_truth(spark, data_dir)))
    failed = (F.col(TRUE_RUL) <= F.col("horizon")).alias("failed")
    return forecast_df.select(UNIT, "horizon", "probability", failed)


def refresh_model_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain after upserting a batch of updates, and promote the new model if RMSE is no worse.

    Saves ``models/before`` and ``models/after``. The ``models/in_use`` alias points to the selected
    version. Once created, it always resolves to a complete model, even if the job is interrupted.
    """
    outputs = Outputs(spark, output_dir)
    alias_path = outputs.path("models/in_use")
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    input_dfs = (
        read_train_readings(spark, data_dir),
        read_train_updates(spark, data_dir),
    )
    existing_df, updates_df = run_concurrently(
        spark, (partial(_deduplicate_and_stage, df) for df in input_dfs)
    )
    readings = {
        "before": existing_df,
        "after": materialize_as_parquet(upsert_readings(existing_df, updates_df)),
    }

    def train_and_evaluate(version: str) -> tuple[int, int, float | None]:
        model = training.fit_linear(readings[version])
        model.save(spark, outputs.path(f"models/{version}"))
        if version == "before" and VersionLog(spark, alias_path).latest() is None:
            set_model_alias(spark, alias_path, version)
        metrics = evaluate_model(model, test_df, truth_df).first()
        return model.regressor.n_train, metrics.n_units, metrics.rmse

    results = dict(
        zip(
            readings,
            run_concurrently(spark, (partial(train_and_evaluate, v) for v in readings)),
        )
    )
    (*_, old_rmse), (*_, new_rmse) = results.values()
    selected_version = (
        "after"
        if None not in (old_rmse, new_rmse) and new_rmse <= old_rmse
        else "before"
    )
    set_model_alias(spark, alias_path, selected_version)
    rows = [
        (version, *result, version == selected_version)
        for version, result in results.items()
    ]
    schema = "model_version string, n_train bigint, n_units bigint, rmse double, is_kept boolean"
    return create_local_df(spark, rows, schema)


def _deduplicate_and_stage(readings: DataFrame) -> DataFrame:
    return materialize_as_parquet(deduplicate_cycles(readings))


def _fit_and_forecast(
    learner: Learner, name: str, data_dir: str, outputs: Outputs
) -> DataFrame:
    spark = outputs.spark
    training_set = TrainingSet.of(read_train_readings(spark, data_dir))
    model = (
        training_set.staged() if isinstance(learner, KernelSVR) else training_set
    ).fit(learner, name)
    model.save(spark, outputs.path(f"models/{name}"))
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    return _store_forecast(forecast(model, test_df, truth_df), outputs)


def _store_forecast(forecast_df: DataFrame, outputs: Outputs) -> DataFrame:
    stored_df = outputs.write("forecast", forecast_df)
    outputs.report("errors", **score_forecast(stored_df).first().asDict())
    return stored_df
