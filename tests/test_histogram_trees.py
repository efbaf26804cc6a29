"""Test the large-table tree ensembles, forced on small inputs, against MLlib and held-out rows."""

import numpy as np
import pytest
from pytest import approx

from tests.support import root_mean_square, collect_sorted_rows
from tests.test_learners import INPUTS, generate_nonlinear_sample, examples, predictions
from tests.test_model_jobs import SMALL_ENSEMBLES, write_raw_lines
from wearline.models import histogram_trees
from wearline.models.histogram_trees import BinnedRows, Tree, TreeEnsemble
from wearline.models.life import LifeModel
from wearline.models.scoring import trajectories
from wearline.models.selection import BEST_MODEL_PATH, fit_candidates
from wearline.models.training import TrainingSet
from wearline.models.trees import MLLIB_ROWS_SETTING, RandomForest, boosted_trees
from wearline.operators.profile import ChannelProfile
from wearline.plans import studies, tuning
from wearline.runtime import settings
from wearline.schema import PREDICTION
from wearline.sources.store import Outputs
from wearline.sources.tables import read_test_readings


def force_histogram_trees(spark):
    return settings(spark, {MLLIB_ROWS_SETTING: 0})


def fit_histogram_trees(learner, df) -> TreeEnsemble:
    with force_histogram_trees(df.sparkSession):
        model = learner.fit(df, INPUTS)
    assert isinstance(model, TreeEnsemble)
    return model


def random_tree(rng, n_inputs, depth) -> Tree:
    features = rng.integers(n_inputs, size=2**depth, dtype=np.int32)
    thresholds = rng.integers(32, size=2**depth, dtype=np.uint8)
    return Tree(
        features,
        thresholds,
        rng.random(2**depth),
        rng.random(2**depth),
        np.zeros(n_inputs),
    )


@pytest.mark.parametrize("n_inputs", [1, 4, 5])
@pytest.mark.parametrize("depth", [0, 1, 3, 8, 9, 12])
def test_leaf_assignment_and_histograms_match_naive_reference(n_inputs, depth):
    rng, n_rows = np.random.default_rng(depth), 60_003
    tree = random_tree(rng, n_inputs, depth)
    is_sampled = rng.random(n_rows) < 0.6
    bins = rng.integers(32, size=(n_inputs, n_rows), dtype=np.uint8)
    row_stats = rng.integers(121, size=n_rows) + 1j
    nodes = np.ones(n_rows, int)
    for _ in range(depth):
        nodes = 2 * nodes + (
            bins[tree.features[nodes], np.arange(n_rows)] > tree.cuts[nodes]
        )
    leaves, rows = nodes - 2**depth, BinnedRows(bins)
    assert (tree.predict(rows) == tree.values[leaves]).all()

    is_smaller = tree.sizes[leaves] <= tree.sizes[(leaves ^ 1) % 2**depth]
    for sample_mask, included in (
        (None, is_smaller),
        (is_sampled, is_smaller & is_sampled),
    ):
        actual = tree.empty_histogram()
        expected = tree.empty_histogram()
        for histogram, column in zip(expected, bins):
            np.add.at(
                histogram,
                (leaves[included] // 2, column[included]),
                row_stats[included],
            )
        selected, sibling_pairs = tree.to_tally(rows, sample_mask)
        rows.add_to(actual, selected, sibling_pairs, row_stats[selected])
        assert (actual == expected).all()


def test_split_comparisons_are_cached_across_trees(monkeypatch):
    rng = np.random.default_rng(0)
    packbits = np.packbits
    packbits_calls = []
    monkeypatch.setattr(
        np, "packbits", lambda flags: packbits_calls.append(1) or packbits(flags)
    )
    rows = BinnedRows(rng.integers(32, size=(3, 100), dtype=np.uint8))
    for _ in range(10):
        random_tree(rng, 3, 8).predict(rows)
    assert len(packbits_calls) == 3 * 32


def test_histogram_forest_matches_mllib_importances_and_bootstraps_all_rows(spark):
    df = examples(spark, *generate_nonlinear_sample(3000, seed=1))
    forest = RandomForest(3, 4)
    model = fit_histogram_trees(forest, df)
    assert model.importances() == approx(forest.fit(df, INPUTS).importances(), abs=0.03)
    sample_sizes = [tree.sizes.sum() for tree in model.trees]
    assert sample_sizes == approx([3000] * 3, rel=0.07) and len(set(sample_sizes)) > 1


def test_histogram_forest_generalises_regardless_of_partitioning_and_can_be_saved(
    spark, tmp_path
):
    train_sample, (features, labels) = generate_nonlinear_sample(
        1500, seed=3
    ), generate_nonlinear_sample(300, seed=4)
    train_df = examples(spark, *train_sample)
    test_df = examples(spark, features, labels)
    model, repartitioned_model = (
        fit_histogram_trees(RandomForest(2, 8), train_df.repartition(n)) for n in (1, 5)
    )
    LifeModel("m", dict.fromkeys(INPUTS, (0.0, 1.0)), repartitioned_model).save(
        spark, str(tmp_path)
    )
    loaded = LifeModel.load(spark, str(tmp_path))
    predicted = predictions(model, test_df)
    assert predicted == predictions(loaded.regressor, test_df)
    assert root_mean_square(predicted - labels) < 0.15 * labels.std()
    assert (
        train_sample[1].min() <= min(predicted)
        and max(predicted) <= train_sample[1].max()
    )
    assert collect_sorted_rows(
        loaded.predict(examples(spark, [(None, 0.5)], [0])), PREDICTION
    ) == [(None,)]


@pytest.fixture(scope="module")
def boosted_both_ways(spark):
    """Return the training data and the histogram and MLlib boosted models fitted on it.

    With 12 distinct values per feature, both use the same bins. 22 rounds trigger a lineage reset.
    """
    features, labels = generate_nonlinear_sample(2000, seed=5)
    df = examples(spark, np.floor(12 * features), labels)
    learner = boosted_trees(22, 2)
    return df, fit_histogram_trees(learner, df), learner.fit(df, INPUTS)


def test_histogram_boosting_matches_mllib_predictions(boosted_both_ways):
    df, model, mllib_model = boosted_both_ways
    assert predictions(model, df) == approx(predictions(mllib_model, df))


def test_histogram_boosting_matches_mllib_error_curve(boosted_both_ways):
    df, model, mllib_model = boosted_both_ways
    assert model.errors_by_round(df, INPUTS) == approx(
        mllib_model.errors_by_round(df, INPUTS)
    )


def test_candidates_share_binning_and_match_standalone_fits(
    spark, outputs, monkeypatch
):
    df = examples(spark, *generate_nonlinear_sample(500, seed=6))
    learners = {"forest": RandomForest(1, 2), "boosted": boosted_trees(2, 2)}
    training = TrainingSet(
        df, ChannelProfile(500, dict.fromkeys(INPUTS, (0.0, 1.0)), INPUTS)
    )
    bin_edges = histogram_trees._bin_edges
    binning_calls = []
    monkeypatch.setattr(
        histogram_trees,
        "_bin_edges",
        lambda *args: binning_calls.append(1) or bin_edges(*args),
    )
    with force_histogram_trees(spark):
        models = fit_candidates(learners, training, outputs.path("models"))
    assert len(binning_calls) == 1
    for model in models:
        standalone_model = fit_histogram_trees(learners[model.name], df)
        assert predictions(model.regressor, df) == predictions(standalone_model, df)


def load_regressor_types(outputs, model_dir, *names) -> set[type]:
    paths = (outputs.path(f"{model_dir}/{name}") for name in names)
    return {type(LifeModel.load(outputs.spark, path).regressor) for path in paths}


@pytest.fixture(scope="module")
def study(spark, awkward_dir, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("study")))
    with force_histogram_trees(spark):
        studies.best_model_trajectories(
            spark, awkward_dir, outputs.folder, **SMALL_ENSEMBLES
        )
    return outputs


def test_large_input_leaderboard_uses_histogram_trees_for_both_ensembles(study):
    assert load_regressor_types(study, "models", "forest", "boosted") == {TreeEnsemble}
    leaderboard = study.read("leaderboard").toPandas()
    assert (
        len(leaderboard) == 4
        and leaderboard.rmse.notna().all()
        and leaderboard.n_units.nunique() == 1
    )


def test_histogram_ensembles_score_every_reading_with_null_for_missing_features(
    spark, study, awkward_dir
):
    null_flag_exprs = ["row_id", f"{PREDICTION} IS NULL AS gap"]
    expected = collect_sorted_rows(
        study.read("trajectories").selectExpr(*null_flag_exprs)
    )
    for name in ("linear", "forest", "boosted"):
        model = LifeModel.load(spark, study.path(f"models/{name}"))
        scored = trajectories(model, read_test_readings(spark, awkward_dir))
        assert collect_sorted_rows(scored.selectExpr(*null_flag_exprs)) == expected


def test_large_input_tuning_refits_best_model_on_all_rows(spark, awkward_dir, outputs):
    with force_histogram_trees(spark):
        leaderboard = tuning.tune_tree_depth(
            spark, awkward_dir, outputs.folder, trees=1, rounds=2
        )
    trials = leaderboard.collect()
    names = [f"{row.model_name}_depth_{row.max_depth}" for row in trials]
    assert len(names) == 4 and load_regressor_types(outputs, "candidates", *names) == {
        TreeEnsemble
    }
    best = LifeModel.load(spark, outputs.path(BEST_MODEL_PATH)).regressor
    assert (
        isinstance(best, TreeEnsemble)
        and best.n_train == trials[0].n_train + trials[0].n_valid
    )


def test_large_input_study_from_files_uses_histogram_trees_for_both_ensembles(
    spark, outputs, tmp_path
):
    write_raw_lines(tmp_path, first="", second="")
    with force_histogram_trees(spark):
        studies.rul_study_from_files(
            spark, str(tmp_path), outputs.folder, trees=1, rounds=1
        )
    assert load_regressor_types(outputs, "models", "forest", "boosted") == {
        TreeEnsemble
    }
    assert outputs.read("trajectories").count() == 2
