"""Test the held-out accuracy, persisted outputs and restart behaviour of model training jobs.

Tree ensembles are kept small because their size affects run time but not the code paths exercised.
"""

import shutil
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.fleet import write_table
from tests.support import (
    root_mean_square,
    collect_sorted_rows,
    run_sql,
    training_examples,
)
from wearline.models import network
from wearline.models.life import LifeModel
from wearline.models.linear import LeastSquares
from wearline.models.selection import BEST_MODEL_PATH, fit_candidates
from wearline.models.training import TrainingSet
from wearline.plans import forecasting, monitoring, studies, tuning
from wearline.plans.forecasting_sql import EVALUATE_LINEAR
from wearline.plans.ingestion_sql import (
    INGEST_TELEMETRY_FILES,
    REJECTED_TELEMETRY_LINES,
)
from wearline.plans.studies_sql import POOLED_LINEAR_ERRORS
from wearline.runtime import settings
from wearline.schema import CYCLE, PREDICTION, UNIT
from wearline.sources.store import Outputs
from wearline.sources.tables import read_train_readings

SMALL_ENSEMBLES = {"trees": 2, "rounds": 2}


@pytest.fixture(scope="module")
def examples(medium_dir):
    return training_examples(medium_dir)


@pytest.fixture(scope="module")
def error_of_the_mean(medium_dir, examples):
    """Return the test RMSE of a baseline that always predicts the mean training label."""
    true_rul = (
        pq.read_table(f"{medium_dir}/test_truth.parquet")["rul"].drop_null().to_numpy()
    )
    return root_mean_square(true_rul - examples[1].mean())


@pytest.fixture(scope="module")
def held_out_error_of_the_mean(examples):
    _, labels, units = examples
    return root_mean_square(labels[units % 5 == 0] - labels[units % 5 != 0].mean())


@pytest.mark.parametrize(
    "job",
    [
        forecasting.svr_forecast,
        partial(forecasting.forest_forecast, trees=8, depth=6),
        partial(forecasting.boosted_forecast, rounds=3),
        forecasting.window_network_forecast,
    ],
    ids=["svr", "forest", "boosted", "network"],
)
def test_forecast_outperforms_mean_baseline(
    spark, medium_dir, outputs, error_of_the_mean, job
):
    forecast = job(spark, medium_dir, outputs.folder).toPandas()
    errors = (forecast.prediction - forecast.true_rul).dropna()
    assert forecast[UNIT].is_unique and len(errors) >= 50
    assert root_mean_square(errors) < 0.7 * error_of_the_mean
    metrics = outputs.reported("errors")
    assert metrics["rmse"] == approx(root_mean_square(errors))
    assert metrics["mae"] == approx(errors.abs().mean())


def test_network_is_independent_of_partitioning_and_outperforms_least_squares(
    spark, medium_dir
):
    [linear_metrics] = run_sql(EVALUATE_LINEAR, medium_dir).to_pylist()
    forecasts = []
    for n_partitions in (4, 32):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            forecast_df = forecasting.window_network_forecast(spark, medium_dir)
            forecasts.append(forecast_df.orderBy(UNIT).toPandas())
    np.testing.assert_allclose(
        forecasts[0].prediction, forecasts[1].prediction, atol=0.01
    )
    assert forecasts[0].rmse[0] < linear_metrics["rmse"]


@pytest.mark.usefixtures("as_if_large")
def test_saved_network_scores_trailing_window_for_each_reading(
    spark, awkward_dir, outputs, monkeypatch
):
    monkeypatch.setattr(network, "_MIN_ROWS_PER_SHARD", 400)
    forecasting.window_network_forecast(spark, awkward_dir, outputs.folder)
    scored_df = monitoring.score_trajectories(
        spark, awkward_dir, None, outputs.path("models/network")
    )
    latest_predictions = (
        scored_df.orderBy(CYCLE, "row_id").toPandas().groupby(UNIT).prediction.last()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        expected = (
            forecasting.window_network_forecast(spark, awkward_dir)
            .orderBy(UNIT)
            .toPandas()
        )
    np.testing.assert_allclose(latest_predictions, expected.prediction, atol=0.01)


def test_imputing_only_incomplete_training_windows_gives_same_inputs(monkeypatch):
    readings = np.random.default_rng(0).random((200, 3), np.float32)
    readings[50, 1] = readings[120:130, 2] = np.nan
    end_indices = np.arange(200)
    window_lengths = np.minimum(np.arange(200) % 100 + 1, 5)
    expected = network.to_network_inputs(
        network.extract_windows(readings, end_indices, window_lengths, 5)
    )
    original_fill, fill_counts = network._filled, []

    def fill_spy(values, axis):
        fill_counts.append(values.shape[1])
        return original_fill(values, axis)

    monkeypatch.setattr(network, "_filled", fill_spy)
    np.testing.assert_array_equal(
        network.ChunkWindows(readings, window_lengths, 5).inputs(end_indices), expected
    )
    assert fill_counts == [2 * 4 + 5 + 14]


class TestLeaderboard:
    @pytest.fixture(scope="class")
    @classmethod
    def study(cls, spark, medium_dir, tmp_path_factory):
        outputs = Outputs(spark, str(tmp_path_factory.mktemp("study")))
        studies.best_model_trajectories(
            spark, medium_dir, outputs.folder, **SMALL_ENSEMBLES
        )
        return outputs

    def test_linear_metrics_match_sql_and_lowest_rmse_is_best(self, study, medium_dir):
        leaderboard = study.read("leaderboard").orderBy("model_no").toPandas()
        assert list(leaderboard.model_name) == ["linear", "svr", "forest", "boosted"]
        assert list(leaderboard.is_best) == list(
            leaderboard.index == leaderboard.rmse.idxmin()
        )
        [expected] = (
            run_sql(EVALUATE_LINEAR, medium_dir).drop_columns("n_skipped").to_pylist()
        )
        assert leaderboard.loc[0, list(expected)].to_dict() == approx(expected)

    def test_reports_excluded_row_count(self, study, medium_dir, examples):
        n_rows = pq.read_metadata(f"{medium_dir}/train_readings.parquet").num_rows
        assert study.reported("left_out")["training_rows"] == n_rows - len(examples[1])

    def test_trajectories_use_saved_best_model(self, spark, study):
        trajectories = (
            study.read("trajectories").orderBy(UNIT, CYCLE, "row_id").toPandas()
        )
        best_name = study.read("leaderboard").where("is_best").first().model_name
        assert set(trajectories.model_name) == {
            best_name,
            LifeModel.load(spark, study.path(BEST_MODEL_PATH)).name,
        }
        expected_std = (
            trajectories.groupby(UNIT)
            .prediction.rolling(5, min_periods=2)
            .std()
            .to_numpy()
        )
        np.testing.assert_allclose(trajectories.rolling_std, expected_std, atol=1e-4)
        np.testing.assert_allclose(
            trajectories.band_high, trajectories.prediction + expected_std, atol=1e-4
        )


def test_study_from_files_persists_output_of_every_step(spark, awkward_dir, outputs):
    leaderboard_df = studies.rul_study_from_files(
        spark, awkward_dir, outputs.folder, **SMALL_ENSEMBLES
    )
    [expected] = run_sql(POOLED_LINEAR_ERRORS, awkward_dir).to_pylist()
    assert leaderboard_df.where("model_no = 1").select(
        *expected
    ).first().asDict() == approx(expected)

    telemetry = (
        run_sql(INGEST_TELEMETRY_FILES, awkward_dir).to_pandas().groupby("split_name")
    )
    train = telemetry.get_group("train")
    test = telemetry.get_group("test")
    expected_counts = {
        "quarantine": run_sql(REJECTED_TELEMETRY_LINES, awkward_dir).num_rows,
        "profile/shapes": 3,
        "profile/missing_counts": 52,
        "profile/lifespans": train.groupby(["dataset", UNIT]).ngroups,
        "profile/label_correlations": len(outputs.reported("channels")["features"]) + 3,
        "predictions": 4 * test.groupby(["dataset", UNIT]).ngroups,
        "trajectories": len(test),
    }
    assert {
        name: outputs.read(name).count() for name in expected_counts
    } == expected_counts


def write_raw_lines(data_dir, **extra_lines):
    """Write synthetic raw files whose first channel equals the training label, plus extra lines."""
    for dataset, extra in extra_lines.items():
        (data_dir / f"train_{dataset}.txt").write_text(f"1 1 2\n1 2 1\n1 3 0\n{extra}")
        (data_dir / f"test_{dataset}.txt").write_text(f"1 1 5\n{extra}")
        (data_dir / f"RUL_{dataset}.txt").write_text("7\n7\n")


def test_dataset_with_extreme_values_does_not_fail_other_datasets(spark, tmp_path):
    write_raw_lines(tmp_path, sound="", absurd="2 1 1e308\n2 2 -1e308\n")
    scores_df = studies.linear_study_per_dataset(spark, str(tmp_path))
    assert collect_sorted_rows(scores_df, "dataset", "rmse") == [
        ("absurd", None),
        ("sound", approx(2)),
    ]


def test_study_tolerates_extreme_cycle_numbers(spark, outputs, tmp_path):
    write_raw_lines(tmp_path, stray=f"2 -5 1\n2 {2**63 - 1} 0\n")
    studies.rul_study_from_files(
        spark, str(tmp_path), outputs.folder, trees=1, rounds=1
    )
    assert collect_sorted_rows(
        outputs.read("profile/lifespan_histogram"), "n_units"
    ) == [(1,), (1,)]


class CountingLearner:
    """Least-squares test double that counts calls to fit and can be configured to fail."""

    def __init__(self, fails=False):
        self.fails, self.n_fits = fails, 0

    def __repr__(self):
        return "CountingLearner()"

    def fit(self, examples, feature_cols):
        self.n_fits += 1
        if self.fails:
            raise RuntimeError("stopped")
        return LeastSquares().fit(examples, feature_cols)


def test_restart_reuses_fitted_models_unless_data_changed(spark, awkward_dir, tmp_path):
    training_set = TrainingSet.of(read_train_readings(spark, awkward_dir)).staged()
    candidates = {"done": CountingLearner(), "stopped": CountingLearner(fails=True)}
    with pytest.raises(RuntimeError, match="stopped"):
        fit_candidates(candidates, training_set, str(tmp_path))
    candidates["stopped"].fails = False
    fit_candidates(candidates, training_set, str(tmp_path))
    assert [learner.n_fits for learner in candidates.values()] == [1, 2]
    fit_candidates(candidates, training_set.split()[0], str(tmp_path))
    assert [learner.n_fits for learner in candidates.values()] == [2, 3]


def test_refresh_keeps_previous_model_when_updates_degrade_accuracy(
    spark, small_dir, outputs, tmp_path
):
    for name in ("train_readings", "test_readings", "test_truth"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    # Synthetic updates: duplicate each reading as a new unit that fails immediately.
    existing_rows = pq.read_table(tmp_path / "train_readings.parquet").to_pylist()
    write_table(
        tmp_path,
        "train_updates",
        [{**row, UNIT: 10**6 + row["row_id"]} for row in existing_rows],
    )
    comparison_df = forecasting.refresh_model_after_updates(
        spark, str(tmp_path), outputs.folder
    )
    active_model = LifeModel.load(spark, outputs.path("models/in_use"))
    assert collect_sorted_rows(
        comparison_df.where("is_kept"), "model_version", "n_train"
    ) == [("before", active_model.regressor.n_train)]


def test_trajectories_require_only_saved_model_and_readings(
    spark, small_dir, outputs, tmp_path
):
    forecasting.fit_linear_svr(spark, small_dir, outputs.folder)
    shutil.copy(f"{small_dir}/test_readings.parquet", tmp_path)
    model_path = outputs.path("models/linear_svr")
    scored = monitoring.score_trajectories(
        spark, str(tmp_path), model_path=model_path
    ).toPandas()
    assert scored[PREDICTION].notna().mean() > 0.9 and scored.failure_cycle.isna().all()


def test_forward_selection_matches_brute_force_search(spark, medium_dir, examples):
    features, labels, units = examples
    is_holdout = units % 5 == 0

    def holdout_rmse(feature_cols):
        design_matrix = features[feature_cols].assign(intercept=1.0)
        weights, *_ = np.linalg.lstsq(design_matrix[~is_holdout], labels[~is_holdout])
        return root_mean_square(
            design_matrix[is_holdout] @ weights - labels[is_holdout]
        )

    selected = []
    expected = [(0, None, approx(holdout_rmse([])))]
    while remaining := [name for name in features if name not in selected]:
        best = min(remaining, key=lambda name: holdout_rmse([*selected, name]))
        if holdout_rmse(selected) - holdout_rmse([*selected, best]) < 0.01:
            break
        selected.append(best)
        expected.append((len(selected), best, approx(holdout_rmse(selected))))
    assert (
        collect_sorted_rows(tuning.forward_feature_selection(spark, medium_dir))
        == expected
    )


def test_forest_importance_favours_channels_correlated_with_rul(
    spark, medium_dir, examples
):
    features, labels, _ = examples
    ranked = tuning.forest_feature_importance(spark, medium_dir, trees=2).toPandas()
    ranked = ranked.sort_values("rank_no").set_index("feature")
    abs_corr = features.corrwith(labels).abs()
    assert (
        ranked.importance.sum() == approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert (
        abs_corr[ranked.index[0]] > 0.5
        and ranked.importance[abs_corr < 0.05].sum() < 0.1
    )


def test_boosting_reduces_training_error_each_round(
    spark, medium_dir, held_out_error_of_the_mean
):
    curve = (
        tuning.boosting_round_curve(spark, medium_dir, rounds=4)
        .orderBy("round_no")
        .toPandas()
    )
    assert (
        list(curve.round_no) == [1, 2, 3, 4]
        and curve.train_rmse.is_monotonic_decreasing
    )
    assert list(curve.is_best) == list(curve.index == curve.valid_rmse.idxmin())
    assert curve.valid_rmse.min() < 0.6 * held_out_error_of_the_mean


def test_depth_tuning_refits_best_model_on_all_units(
    spark, medium_dir, outputs, examples, held_out_error_of_the_mean
):
    trials = tuning.tune_tree_depth(
        spark, medium_dir, outputs.folder, **SMALL_ENSEMBLES
    ).collect()
    candidates = [("forest", 8), ("forest", 12), ("boosted", 3), ("boosted", 6)]
    assert [(row.model_name, row.max_depth) for row in trials] == candidates
    [best] = [row for row in trials if row.is_best]
    assert best.valid_rmse == min(row.valid_rmse for row in trials)
    assert best.valid_rmse < 0.6 * held_out_error_of_the_mean
    saved_model = LifeModel.load(spark, outputs.path(BEST_MODEL_PATH))
    assert saved_model.name == f"{best.model_name}_depth_{best.max_depth}"
    assert (
        saved_model.regressor.n_train == best.n_train + best.n_valid == len(examples[1])
    )
