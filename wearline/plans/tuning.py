"""Tuning experiments for the label cap, features, tree depth and number of boosting rounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.defaults import BOOSTING_ROUNDS, CANDIDATE_CAPS, FOREST_TREES
from wearline.models import experiments, tree_experiments
from wearline.models.training import TrainingSet
from wearline.models.trees import RandomForest, boosted_trees
from wearline.sources.store import Outputs
from wearline.sources.tables import (
    read_train_readings,
    read_test_readings,
    read_test_truth,
)


def cap_sweep(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = CANDIDATE_CAPS
) -> DataFrame:
    """Fit a linear model for each label cap and compare the test errors."""
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    return experiments.sweep_caps(
        read_train_readings(spark, data_dir), test_df, truth_df, caps
    )


def cross_validate_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the linear model with folds grouped by unit, without using the test set."""
    return experiments.cross_validate(
        TrainingSet.of(read_train_readings(spark, data_dir))
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the linear model's test error with each feature left out in turn."""
    training_set = TrainingSet.of(read_train_readings(spark, data_dir))
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    return experiments.ablate_features(training_set, test_df, truth_df)


def forward_feature_selection(
    spark: SparkSession, data_dir: str, min_gain: float = 0.01
) -> DataFrame:
    """Select a small subset of channels that predicts RUL nearly as well as the full set."""
    return experiments.select_forward(
        TrainingSet.of(read_train_readings(spark, data_dir)), min_gain
    )


def boosting_round_curve(
    spark: SparkSession, data_dir: str, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """Return training and validation error per boosting round, to help choose the round count.

    The first tree has full weight, so the curve starts at its error, not near the mean baseline.
    """
    training_set = TrainingSet.of(read_train_readings(spark, data_dir))
    return tree_experiments.boosting_curve(training_set, boosted_trees(rounds))


def forest_feature_importance(
    spark: SparkSession, data_dir: str, trees: int = FOREST_TREES
) -> DataFrame:
    """Return the random forest's feature importances by channel."""
    training_set = TrainingSet.of(read_train_readings(spark, data_dir))
    return tree_experiments.feature_importance(training_set, RandomForest(trees))


def tune_tree_depth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Select the tree model and depth on held-out training units, and save it as ``models/best``.

    The test set is not used, so it remains an unbiased evaluation. An interrupted run keeps the
    results of its completed candidates.
    """
    training_set = TrainingSet.of(read_train_readings(spark, data_dir))
    candidates = tree_experiments.depth_candidates(trees, rounds)
    return tree_experiments.tune_depth(
        training_set, candidates, Outputs(spark, output_dir)
    )
