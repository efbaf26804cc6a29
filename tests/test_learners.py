"""Test learners against reference solutions or held-out data, and model save/load round trips."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pytest import approx

from tests.support import root_mean_square, collect_sorted_rows
from wearline.models import svr, trees
from wearline.models.life import LifeModel
from wearline.models.linear import LeastSquares
from wearline.models.svr import KernelRegressor, KernelSVR, LinearSVR
from wearline.models.trees import MLlibLearner, RandomForest, boosted_trees
from wearline.runtime import create_local_df
from wearline.schema import PREDICTION

INPUTS = ["a", "b"]


def examples(spark, features, labels):
    rows = [
        (i, *point, label) for i, (point, label) in enumerate(zip(features, labels))
    ]
    return create_local_df(spark, rows, "id int, a double, b double, rul double")


def predictions(regressor, df) -> list:
    return [
        value
        for _, value in collect_sorted_rows(
            regressor.predict(df, INPUTS), "id", PREDICTION
        )
    ]


def generate_nonlinear_sample(n, seed):
    rng = np.random.default_rng(seed)
    features = rng.random((n, 2))
    return features, 30 * np.sin(4 * features[:, 0]) + 40 * features[
        :, 1
    ] ** 2 + rng.normal(0, 1, n)


def solve_svr_dual(kernel, labels, c, epsilon, n_iterations=3000):
    """Solve the SVR dual by accelerated projected gradient ascent; return weights and objective.

    The dual objective of any feasible weights is a lower bound on the optimal primal objective.
    """

    def proximal_step(target, threshold):
        breakpoints = np.sort(
            np.add.outer(
                target, [-threshold - c, -threshold, threshold, threshold + c]
            ).ravel()
        )

        def threshold_and_clip(offset):
            shifted = np.subtract.outer(target, offset)
            return np.clip(shifted - np.clip(shifted, -threshold, threshold), -c, c)

        return threshold_and_clip(
            np.interp(0, -threshold_and_clip(breakpoints).sum(axis=0), breakpoints)
        )

    step_size = 1 / np.linalg.eigvalsh(kernel)[-1]
    weights = lookahead = np.zeros(len(labels))
    for i in range(n_iterations):
        next_weights = proximal_step(
            lookahead + step_size * (labels - kernel @ lookahead), step_size * epsilon
        )
        weights, lookahead = next_weights, next_weights + i / (i + 3) * (
            next_weights - weights
        )
    objective = (
        labels @ weights
        - epsilon * np.abs(weights).sum()
        - weights @ kernel @ weights / 2
    )
    return weights, objective


@pytest.mark.usefixtures("as_if_large")
def test_least_squares_is_accurate_with_large_feature_offset(spark):
    features, labels = generate_nonlinear_sample(500, seed=0)
    model = LeastSquares().fit(examples(spark, features + 1e6, labels), INPUTS)
    expected, *_ = np.linalg.lstsq(np.column_stack([features, np.ones(500)]), labels)
    assert model.coefficients == approx(expected[:2], rel=1e-7)


def test_least_squares_fits_collinear_features(spark):
    df = examples(spark, [(x, 2 * x) for x in (0.0, 1.0, 2.0)], [1.0, 4.0, 7.0])
    assert predictions(LeastSquares().fit(df, INPUTS), df) == approx([1, 4, 7])


def test_linear_svr_objective_is_within_one_percent_of_optimum(spark):
    features, labels = generate_nonlinear_sample(80, seed=1)
    labels[:3] += 300
    model = LinearSVR().fit(examples(spark, features, labels), INPUTS)
    losses = np.maximum(
        np.abs(labels - model.intercept - features @ model.coefficients) - 0.1, 0
    )
    assert model.objective == approx(
        model.coefficients @ model.coefficients / 2 + 10 * losses.sum()
    )
    _, lower_bound = solve_svr_dual(features @ features.T, labels, 10, 0.1)
    assert lower_bound <= model.objective <= 1.01 * lower_bound


def test_kernel_svr_matches_exact_solution(spark):
    features, labels = generate_nonlinear_sample(120, seed=2)
    df = examples(spark, features, labels)
    model = KernelSVR(n_landmarks=60).fit(df, INPUTS)
    assert model.gamma == approx(1 / (2 * features.var()))
    kernel = np.exp(-model.gamma * np.square(features[:, None] - features).sum(axis=2))
    weights, _ = solve_svr_dual(kernel, labels, 10, 0.1)
    is_free_support_vector = (np.abs(weights) > 1e-6) & (np.abs(weights) < 10 - 1e-6)
    intercept = np.median(
        (labels - kernel @ weights - 0.1 * np.sign(weights))[is_free_support_vector]
    )
    differences = predictions(model, df) - (kernel @ weights + intercept)
    assert root_mean_square(differences) < 0.02 * labels.std()


def test_landmarks_are_independent_of_partitioning(spark, monkeypatch):
    df = examples(spark, *generate_nonlinear_sample(600, seed=7))
    coalesced_model = KernelSVR(n_landmarks=8, tolerance=0.1).fit(
        df.coalesce(1), INPUTS
    )
    monkeypatch.setattr(svr, "_MIN_ROWS_PER_TASK", 100)
    repartitioned_model = KernelSVR(n_landmarks=8, tolerance=0.1).fit(
        df.repartition(32), INPUTS
    )
    assert (
        coalesced_model.landmarks == repartitioned_model.landmarks
    ).all() and coalesced_model.converged
    assert predictions(coalesced_model, df) == approx(
        predictions(repartitioned_model, df), abs=1e-6
    )


def kernel_objective(model, df) -> float:
    errors = F.greatest(F.abs(F.col("rul") - F.col(PREDICTION)) - 0.1, F.lit(0))
    kernel = svr.gaussian_kernel(model.landmarks, model.landmarks, model.gamma)
    loss = model.predict(df, INPUTS).agg(F.sum(errors)).first()[0]
    return model.weights @ kernel @ model.weights / 2 + 10 * loss


def test_large_kernel_fit_matches_reweighted_objective_in_few_passes(
    spark, monkeypatch
):
    features_df = spark.range(410_000, numPartitions=4).selectExpr(
        "id", "rand(1) a", "rand(20) b"
    )
    df = features_df.selectExpr(
        "*", "least(40, 30 * sin(4 * a) + 40 * b * b + 8 * randn(40)) rul"
    )
    reduce_rows, passes = svr.reduce_rows, []
    monkeypatch.setattr(
        svr, "reduce_rows", lambda *args: passes.append(1) or reduce_rows(*args)
    )
    model = KernelSVR(n_landmarks=16).fit(df, INPUTS)
    assert model.converged and model.n_train == 410_000 and len(passes) <= 6
    monkeypatch.setattr(svr, "_MAX_REWEIGHTED_ROWS", 410_000)
    reweighted_model = KernelSVR(n_landmarks=16).fit(df, INPUTS)
    assert (model.landmarks == reweighted_model.landmarks).all()
    assert kernel_objective(model, df) <= 1.0001 * kernel_objective(
        reweighted_model, df
    )


@pytest.mark.parametrize("spread", [0, 1])
def test_kernel_svr_converges_when_loss_is_not_smooth_enough_for_newton(
    spark, monkeypatch, spread
):
    features, labels = generate_nonlinear_sample(60, seed=9)
    df = examples(spark, features, 100 + spread * labels)
    learner = KernelSVR(n_landmarks=12)
    reweighted_model = learner.fit(df, INPUTS)
    monkeypatch.setattr(svr, "_MAX_REWEIGHTED_ROWS", 0)
    model = learner.fit(df, INPUTS)
    assert model.converged
    assert (
        kernel_objective(model, df)
        <= 1.01 * kernel_objective(reweighted_model, df) + 1e-6
    )


def test_logs_non_convergence_when_max_passes_is_reached(spark, caplog):
    model = LinearSVR(max_passes=2).fit(
        examples(spark, *generate_nonlinear_sample(50, seed=8)), INPUTS
    )
    assert not model.converged and "not converged" in caplog.text


def test_kernel_predictions_are_identical_across_batch_sizes(spark):
    rng = np.random.default_rng(6)
    regressor = KernelRegressor(
        1, 0.0, rng.normal(0, 1000, 256), rng.random((256, 17)), 1.3
    )
    feature_cols = {
        f"x{i}": F.lit(value) for i, value in enumerate(rng.random(17).tolist())
    }
    skewed_df = spark.range(200, numPartitions=8).filter("id % 25 <= id DIV 25 * 3")
    scored_df = regressor.predict(
        skewed_df.withColumns(feature_cols), list(feature_cols)
    )
    assert scored_df.select(PREDICTION).distinct().count() == 1


def test_boosting_scales_residual_correction_by_learning_rate(spark):
    df = examples(spark, [(0, 0), (0, 1), (1, 0), (1, 1)], [0, 2, 10, 12])
    model = boosted_trees(rounds=2, depth=1, rate=0.2).fit(df, INPUTS)
    assert predictions(model, df) == approx([0.8, 1.2, 10.8, 11.2])


@pytest.mark.usefixtures("spark")
def test_forest_splits_into_subforests_only_for_small_datasets():
    [forest] = RandomForest().estimators(n_rows=400_001)
    assert (forest.getNumTrees(), forest.getMaxMemoryInMB()) == (100, 256)
    assert len(RandomForest(groves=1).estimators(n_rows=1000)) == 1
    subforests = RandomForest().estimators(n_rows=1000)
    assert sum(subforest.getNumTrees() for subforest in subforests) == 100
    assert {(s.getMaxDepth(), s.getFeatureSubsetStrategy()) for s in subforests} == {
        (12, "all")
    }
    assert len({subforest.getSeed() for subforest in subforests}) == len(subforests)


def test_forest_generalises_and_is_reproducible_across_partition_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "_MIN_ROWS_PER_FOREST_TASK", 400)
    train_df = examples(spark, *generate_nonlinear_sample(1500, seed=3))
    features, labels = generate_nonlinear_sample(300, seed=4)
    holdout_df = examples(spark, features, labels)
    models = (
        RandomForest(10, 6, groves=2).fit(train_df.repartition(n), INPUTS)
        for n in (1, 5)
    )
    first, second = (predictions(model, holdout_df) for model in models)
    assert first == second
    assert root_mean_square(first - labels) < 0.25 * labels.std()


LEARNERS = {
    "linear": LeastSquares,
    "linear_svr": lambda: LinearSVR(max_passes=3),
    "kernel_svr": lambda: KernelSVR(max_passes=3),
    "forest": lambda: RandomForest(trees=2, depth=2),
    "any_estimator": lambda: MLlibLearner(DecisionTreeRegressor(maxDepth=2)),
}


@pytest.mark.parametrize("name", LEARNERS)
def test_saved_model_round_trips_and_predicts_null_for_missing_features(
    spark, tmp_path, name
):
    regressor = LEARNERS[name]().fit(
        examples(spark, *generate_nonlinear_sample(50, seed=5)), INPUTS
    )
    model = LifeModel("m", {"a": (10.0, 20.0), "b": (0.0, 1.0)}, regressor)
    model.save(spark, str(tmp_path))
    df = examples(spark, [(12.0, 0.3), (25.0, 0.9), (None, 0.5)], [0, 0, 0])
    scored_rows = collect_sorted_rows(model.predict(df), "id", PREDICTION)
    assert [value is None for _, value in scored_rows] == [False, False, True]
    assert (
        collect_sorted_rows(
            LifeModel.load(spark, str(tmp_path)).predict(df), "id", PREDICTION
        )
        == scored_rows
    )
