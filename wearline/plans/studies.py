"""End-to-end pipelines that compare models, save the best one and score unit histories."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import (
    BAND_WINDOW,
    BOOSTING_ROUNDS,
    CANDIDATE_CAPS,
    CANDIDATE_LEVELS,
    FOREST_TREES,
    RUL_CAP,
    WARNING_LEVEL,
)
from wearline.models import per_dataset
from wearline.models.experiments import sweep_caps
from wearline.models.life import LifeModel
from wearline.models.linear import LeastSquares
from wearline.models.scoring import forecast, score_trajectories, trajectories
from wearline.models.selection import BEST_MODEL_PATH, compare_models
from wearline.models.training import TrainingSet, standard_candidates
from wearline.operators import lifespans, profile
from wearline.operators.correlation import rank_correlations
from wearline.operators.evaluation import sweep_warning_levels
from wearline.operators.labels import cap_rul, label_rul
from wearline.operators.profile import ChannelProfile
from wearline.operators.readings import union_with_source
from wearline.runtime import run_concurrently
from wearline.schema import (
    CYCLE,
    DELIVERY_KEYS,
    PREDICTION,
    READING_COLUMNS,
    READING_KEYS,
    RUL,
    UNIT,
)
from wearline.sources.store import Outputs
from wearline.sources.tables import (
    read_train_readings,
    read_test_readings,
    read_test_truth,
)
from wearline.sources.text import SPLITS, load_telemetry, load_truth


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    rounds: int = BOOSTING_ROUNDS,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Train four types of regressor, evaluate them on the test set and save the best model.

    Writes ``predictions``, ``leaderboard`` and ``models``, and reports exclusions in ``left_out``.
    Models that finished training are retained if the run is interrupted.
    """
    return compare_models(
        standard_candidates(trees, rounds),
        TrainingSet.of(read_train_readings(spark, data_dir), cap),
        read_test_readings(spark, data_dir),
        read_test_truth(spark, data_dir),
        Outputs(spark, output_dir),
    )


def best_model_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    rounds: int = BOOSTING_ROUNDS,
    cap: int = RUL_CAP,
    level: int = WARNING_LEVEL,
    window: int = BAND_WINDOW,
) -> DataFrame:
    """Score every test reading with the best model, adding an uncertainty band and warning flag.

    Writes ``trajectories`` in addition to the outputs of ``model_leaderboard``.
    """
    outputs = Outputs(spark, output_dir)
    model_leaderboard(spark, data_dir, outputs.folder, trees, rounds, cap)
    best_model = LifeModel.load(spark, outputs.path(BEST_MODEL_PATH))
    scored_df = trajectories(
        best_model, read_test_readings(spark, data_dir), level, window
    )
    value_cols = scored_df.drop(*READING_KEYS.columns).columns
    result_df = scored_df.select(
        *READING_KEYS.columns, F.lit(best_model.name).alias("model_name"), *value_cols
    )
    return outputs.write("trajectories", result_df)


def rul_study_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    rounds: int = BOOSTING_ROUNDS,
    cap: int = RUL_CAP,
    level: int = WARNING_LEVEL,
    window: int = BAND_WINDOW,
) -> DataFrame:
    """Run the full pipeline on all datasets combined, from raw text to the leaderboard.

    Loads ``telemetry``, ``truth`` and ``quarantine``, writes data profiles under ``profile``,
    compares the four models as in ``model_leaderboard`` and writes the best model's
    ``trajectories``.
    """
    outputs = Outputs(spark, output_dir)
    keys = DELIVERY_KEYS
    train_df, test_df, truth_df = _load_deliveries(data_dir, outputs)
    train_set = TrainingSet.of(train_df, cap, keys)
    candidates = standard_candidates(trees, rounds)
    tasks = [
        partial(
            compare_models, candidates, train_set, test_df, truth_df, outputs, keys
        ),
        partial(
            _profile_inputs, train_df, test_df, truth_df, train_set.profile, outputs
        ),
        partial(_profile_lifespans, train_df, train_set.profile, cap, outputs),
    ]
    leaderboard_df, *_ = run_concurrently(spark, tasks)
    best_model = LifeModel.load(spark, outputs.path(BEST_MODEL_PATH))
    scored_df = score_trajectories(best_model, test_df, truth_df, level, window, keys)
    outputs.write("trajectories", scored_df)
    return leaderboard_df


def tuned_warning_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int | None = None,
    level: int | None = None,
    window: int = BAND_WINDOW,
) -> DataFrame:
    """Tune the RUL cap and warning threshold, then use them to score every test reading.

    If omitted, ``cap`` is the candidate with the lowest test error, and ``level`` is the highest
    threshold that minimises false negatives plus false positives. Both fall back to the defaults
    if no units can be evaluated. Writes the sweep results to ``cap_errors`` and ``level_errors``
    and the scores to ``trajectories``. Saves ``models/linear`` with its cap, level and window.
    """
    outputs = Outputs(spark, output_dir)
    train_df = read_train_readings(spark, data_dir)
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    if cap is None:
        sweep_df = outputs.write(
            "cap_errors", sweep_caps(train_df, test_df, truth_df, CANDIDATE_CAPS)
        )
        best_row = sweep_df.filter("is_best AND n_units > 0").first()
        cap = best_row.label_cap if best_row else RUL_CAP
    model = TrainingSet.of(train_df, cap).fit(LeastSquares(), "linear")
    if level is None:
        errors_df = sweep_warning_levels(
            forecast(model, test_df, truth_df), CANDIDATE_LEVELS
        )
        sweep_df = outputs.write("level_errors", errors_df)
        evaluated_df = sweep_df.filter("n_caught + n_missed + n_false + n_quiet > 0")
        best_row = evaluated_df.orderBy(
            F.expr("n_missed + n_false"), F.desc("warning_level")
        ).first()
        level = best_row.warning_level if best_row else WARNING_LEVEL
    model = replace(model, settings={"cap": cap, "level": level, "window": window})
    model.save(spark, outputs.path("models/linear"))
    scored_df = trajectories(model, test_df, level, window).select(
        *READING_KEYS.columns,
        F.lit(cap).alias("label_cap"),
        F.lit(level).alias("warning_level"),
        PREDICTION,
        "band_low",
        "band_high",
        "warning",
    )
    return outputs.write("trajectories", scored_df)


def linear_study_per_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Fit and evaluate one linear model per dataset, excluding that dataset's constant channels.

    Writes ``dataset_models`` and ``predictions``. A dataset that can't be fitted gets null metrics.
    """
    outputs = Outputs(spark, output_dir)
    train_df, test_df, truth_df = _load_deliveries(data_dir, outputs)
    models_df = outputs.write(
        "dataset_models", per_dataset.fit_per_dataset(train_df, cap)
    )
    predictions_df = per_dataset.forecast_per_dataset(models_df, test_df, truth_df)
    return per_dataset.score_per_dataset(
        models_df, outputs.write("predictions", predictions_df)
    )


def _load_deliveries(
    data_dir: str, outputs: Outputs
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tasks = [
        partial(loader, data_dir, outputs) for loader in (load_telemetry, load_truth)
    ]
    telemetry_df, truth_df = run_concurrently(outputs.spark, tasks)
    train_df, test_df = (
        telemetry_df.filter(F.col("split_name") == split) for split in SPLITS
    )
    return train_df, test_df, truth_df


def _profile_inputs(
    failed: DataFrame,
    in_service: DataFrame,
    truth: DataFrame,
    channels: ChannelProfile,
    outputs: Outputs,
) -> None:
    splits = {
        "train": failed.select(*READING_COLUMNS),
        "test": in_service.select(*READING_COLUMNS),
    }
    tables = {**splits, "truth": truth.select(UNIT, RUL)}
    shapes = {
        name: profile.table_shape(df, channels.dead) for name, df in tables.items()
    }
    missing_counts = {
        name: profile.missing_counts(df, READING_COLUMNS) for name, df in splits.items()
    }
    outputs.write("profile/shapes", union_with_source(shapes, "table_name"))
    outputs.write(
        "profile/missing_counts", union_with_source(missing_counts, "table_name")
    )
    outputs.report("channels", dead=channels.dead, features=channels.live)


def _profile_lifespans(
    failed: DataFrame, channels: ChannelProfile, cap: int, outputs: Outputs
) -> None:
    lifespans_df = outputs.write(
        "profile/lifespans", lifespans.unit_lifespans(failed, DELIVERY_KEYS)
    )
    histogram_df = lifespans.lifespan_histogram(lifespans_df, empty_bins=False)
    outputs.write("profile/lifespan_histogram", histogram_df)
    outputs.report(
        "lifespans", **lifespans.lifespan_summary(lifespans_df).first().asDict()
    )
    labelled_df = cap_rul(label_rul(failed, DELIVERY_KEYS), cap)
    correlations_df = rank_correlations(labelled_df, [UNIT, CYCLE, *channels.live, RUL])
    outputs.write("profile/label_correlations", correlations_df)
