"""Test operators on small edge cases where a naive Spark call would give a different result."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import readings, collect_sorted_rows
from wearline.operators import faults, lifespans
from wearline.operators.correlation import correlation_matrix
from wearline.operators.evaluation import score_forecast, select_best
from wearline.operators.histories import last_observation, sliding_windows
from wearline.operators.labels import cap_rul, end_of_life, label_rul
from wearline.operators.profile import (
    drop_constant_columns,
    missing_counts,
    profile_channels,
)
from wearline.operators.quantiles import describe_columns
from wearline.operators.readings import nullify_non_finite
from wearline.operators.rolling import rolling_means, rolling_std
from wearline.operators.scaling import apply_minmax, fit_minmax
from wearline.operators.trajectories import (
    with_uncertainty_band,
    warning_episodes,
    with_warning_flag,
)
from wearline.operators.validation import check_histories, range_drift
from wearline.runtime import create_local_df
from wearline.schema import CYCLE, PREDICTION, RUL, UNIT


def collect_column_values(df, column):
    return [value for _, value in collect_sorted_rows(df, "row_id", column)]


def create_lifespans_df(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "lifespan bigint")


def test_drops_channels_with_fewer_than_two_distinct_finite_values(spark):
    channels = ["same", "gap", "empty", "nan", "zeros", "live"]
    rows = [
        (1, 1, 5.0, 5.0, None, 5.0, 0.0, 5.0),
        (1, 2, 5.0, None, None, nan, -0.0, 5.01),
    ]
    train_df = nullify_non_finite(readings(spark, rows, channels), channels)
    test_df = readings(spark, [(1, 1, *[1.0] * 6), (1, 2, *[2.0] * 6)], channels)
    for df in drop_constant_columns(train_df, test_df, channels=channels):
        assert df.columns == ["row_id", UNIT, CYCLE, "live"]


def test_missing_counts_include_nan_but_not_infinity(spark):
    df = readings(spark, [(1, 1, nan), (1, None, inf), (1, 3, None)])
    assert collect_sorted_rows(missing_counts(df, [CYCLE, "x"])) == [
        (CYCLE, 1, 3),
        ("x", 2, 3),
    ]


def test_rul_counts_remaining_cycles_and_cap_preserves_null(spark):
    df = readings(spark, [(1, 1), (1, 2), (1, 5), (1, None), (None, 9)], [])
    assert collect_column_values(label_rul(df), RUL) == [4, 3, 0, None]
    assert collect_column_values(cap_rul(label_rul(df), 3), RUL) == [3, 3, 0, None]


def test_quartiles_interpolate_and_constant_column_has_zero_std(spark):
    df = readings(spark, [(1, cycle, 0.1) for cycle in (1, 2, 3, 4)])
    summary_df = describe_columns(df, [CYCLE, "x"])
    assert collect_sorted_rows(summary_df, "q1", "median_value", "q3") == [
        (0.1,) * 3,
        (1.75, 2.5, 3.25),
    ]
    assert summary_df.filter("column_name = 'x'").first().std_value == 0


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1, 1, 7), (None, 20, 8), (4, 3, 7), (2, 5, 7), (9, None, 7)]
    df = create_local_df(spark, rows, "a double, b double, c double")
    correlations_df = correlation_matrix(df, df.columns).filter("column_a = 'a'")
    assert collect_sorted_rows(
        correlations_df, "column_b", "n_pairs", "correlation"
    ) == [
        ("a", 4, approx(1)),
        ("b", 3, approx(0.327327, abs=1e-6)),
        ("c", 4, None),
    ]


def test_last_observation_orders_by_cycle_and_ignores_nulls(spark):
    rows = [(1, 2, 5.0, 1.0), (1, 3, None, 2.0), (1, 3, None, 3.0), (1, 1, 9.0, 9.0)]
    latest_df = last_observation(readings(spark, rows, ["x", "y"]), ["x", "y"])
    assert collect_sorted_rows(latest_df) == [(1, 3, 5.0, 3.0)]


def test_minmax_scaling_does_not_clip_and_handles_zero_range(spark):
    channels = ["x", "y"]
    train_df = readings(
        spark, [(1, 1, 0.0, 7.0), (1, 2, 10.0, 7.0), (None, 3, 99.0, 8.0)], channels
    )
    test_df = readings(spark, [(1, 1, 20.0, 9.0)], channels)
    assert collect_sorted_rows(
        apply_minmax(test_df, fit_minmax(train_df, channels)), *channels
    ) == [(2.0, 2.0)]


def test_drift_ignores_rows_with_null_unit(spark):
    train_df = readings(spark, [(1, 1, 7.0), (None, 2, 8.0)])
    test_df = readings(spark, [(1, 1, 7.0), (2, 1, 7.5), (2, 2, 6.0), (None, 1, 0.0)])
    drift_df = range_drift(test_df, profile_channels(train_df, ["x"]))
    assert collect_sorted_rows(drift_df) == [("x", 7.0, 7.0, 3, 1, 1, 1, True)]


def test_uncertainty_band_uses_sample_std_over_five_rows(spark):
    values = enumerate([50.0, 40.0, 30.0, 35.0, 20.0, 10.0])
    scored_df = readings(
        spark, [(1, 100 * i, value) for i, value in values], [PREDICTION]
    )
    result_df = with_warning_flag(with_uncertainty_band(scored_df))
    expected_std = [None, 7.071068, 10, 8.539126, 11.180340, 12.041595]
    assert collect_column_values(result_df, "rolling_std") == approx(expected_std)
    assert collect_column_values(result_df, "warning") == [
        False,
        False,
        True,
        False,
        True,
        True,
    ]


def test_rolling_std_is_zero_for_equal_values_and_shift_invariant(spark):
    df = readings(
        spark, [(1, i, x) for i, x in enumerate([1e12, 0.1, 0.1, None, 0.1, 0.35])]
    )
    std_values = collect_column_values(rolling_std(df, ["x"], window=3), "x")
    assert std_values[0] is None and std_values[3:5] == [0, 0]
    shifted_std_df = rolling_std(df.withColumn("x", F.col("x") + 1e8), ["x"], window=3)
    assert collect_column_values(shifted_std_df, "x") == approx(std_values)


def test_windows_are_partitioned_by_unit(spark):
    df = readings(spark, [(1, 1, 1.0), (1, 5, None), (1, 6, 5.0), (2, 1, 9.0)])
    assert collect_column_values(rolling_means(df, ["x"], [1, 3]), "x_mean_3") == [
        1,
        1,
        3,
        9,
    ]
    full_windows_df = sliding_windows(df, ["x"], 2)
    assert collect_column_values(full_windows_df, "window_values") == [
        [[1.0], [None]],
        [[None], [5.0]],
    ]
    assert sliding_windows(df, ["x"], 2, partial=True).count() == 4


def test_failure_cycle_is_last_cycle_plus_true_rul(spark):
    truth_df = create_local_df(spark, [(1, 20), (3, 5)], f"{UNIT} bigint, {RUL} bigint")
    end_of_life_df = end_of_life(
        readings(spark, [(1, 100), (1, 7), (2, 4)], []), truth_df
    )
    assert collect_sorted_rows(end_of_life_df) == [
        (1, 100, 20, 120),
        (2, 4, None, None),
    ]


def test_histogram_includes_last_bin_edge_and_keeps_empty_bins(spark):
    histogram_df = lifespans.lifespan_histogram(create_lifespans_df(spark, 10, 30, 40))
    assert collect_sorted_rows(histogram_df) == [(10, 20, 1), (20, 30, 0), (30, 40, 2)]


def test_equal_lifespans_give_one_bin_and_no_density(spark):
    assert collect_sorted_rows(
        lifespans.lifespan_histogram(create_lifespans_df(spark, 5, 5))
    ) == [(5, 15, 2)]
    assert lifespans.lifespan_density(create_lifespans_df(spark, 5, 5)).isEmpty()


def test_survival_curve_censors_running_units_at_last_cycle(spark):
    censored_df = create_local_df(spark, [(10,), (15,)], "last_cycle bigint")
    curve_df = lifespans.survival_curve(
        create_lifespans_df(spark, 10, 20, 30), censored_df
    )
    assert collect_sorted_rows(curve_df) == [
        (10, 5, 1, approx(0.8)),
        (20, 2, 1, approx(0.4)),
        (30, 1, 1, 0),
    ]


def test_outliers_are_detected_per_wear_stage(spark):
    healthy_rows = [(1, 1 + i % 50, float(i % 2)) for i in range(200)]
    worn_rows = [(1, 200, 50.0 + i % 2) for i in range(200)]
    outliers_df = faults.find_outliers(
        readings(spark, [(1, 7, 50.0), *healthy_rows, *worn_rows]), ["x"]
    )
    assert collect_sorted_rows(outliers_df, "row_id", "reading") == [(0, 50.0)]


def test_sensor_bias_uses_only_early_cycles(spark):
    failed_df = readings(
        spark, [(1, 1, 9.0), (2, 1, 10.0), (3, 1, 11.0), (3, 99, 50.0)]
    )
    in_service_df = readings(
        spark, [(1, 5, 15.0), (2, 5, 10.0), (2, 31, 50.0), (3, 40, 50.0)]
    )
    offsets_df = faults.sensor_offsets(in_service_df, failed_df, ["x"])
    assert collect_sorted_rows(offsets_df, UNIT, "z_score", "is_biased") == [
        (1, 5, True),
        (2, 0, False),
    ]


def test_sensor_bias_flags_sustained_offset_but_not_single_noisy_reading(spark):
    noise = [(cycle, 3.0 * (-1) ** cycle) for cycle in range(1, 31)]
    failed_df = readings(
        spark, [(u, c, 10 + u / 10 + x) for u in (-1, 0, 1) for c, x in noise]
    )
    in_service_df = readings(
        spark, [(1, 1, 13.0), *((2, cycle, 13 + x) for cycle, x in noise)]
    )
    offsets_df = faults.sensor_offsets(in_service_df, failed_df, ["x"])
    assert collect_sorted_rows(offsets_df, UNIT, "n_values", "is_biased") == [
        (1, 1, False),
        (2, 30, True),
    ]


def test_last_observation_handles_full_bigint_cycle_range(spark):
    rows = [(1, -(2**63), 1.0), (1, 2**63 - 1, None), (1, 0, 2.0), (1, 0, 3.0)]
    assert collect_sorted_rows(last_observation(readings(spark, rows), ["x"])) == [
        (1, 2**63 - 1, 3.0)
    ]


def test_history_checks_count_each_violation_type(spark):
    rows = [(1, 1), (1, 2), (2, 2), (2, 6), (2, 3), (2, 6), (2, None), (3, None)]
    assert collect_sorted_rows(check_histories(readings(spark, rows, []))) == [
        (1, 2, 0, 1, 2, 0, 0, 0, True),
        (2, 5, 1, 2, 6, 1, 2, 1, False),
        (3, 1, 1, None, None, 0, 0, 0, False),
    ]


def test_null_prediction_does_not_end_warning_episode(spark):
    values = enumerate([30.0, None, 10.0, 31.0, 20.0], start=1)
    scored_df = readings(
        spark, [(1, cycle, value) for cycle, value in values], [PREDICTION]
    )
    assert collect_sorted_rows(warning_episodes(scored_df)) == [
        (1, 1, 1, 3, 2, 10.0, False),
        (1, 2, 5, 5, 1, 20.0, True),
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(10, 12.0), (20, 18.0), (130, 120.0), (5, None)],
            (3, 1, 6, 4.666667, 0.987820),
        ),
        ([(10, 10.0), (10, 10.0)], (2, 0, 0, 0, 1)),
        ([(10, 9.0), (10, 11.0)], (2, 0, 1, 1, 0)),
        ([(10, 8.0), (None, 1.0)], (1, 1, 2, 2, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    forecast_df = create_local_df(spark, pairs, "true_rul bigint, prediction double")
    assert tuple(score_forecast(forecast_df).first()) == approx(expected, abs=1e-6)


def test_select_best_breaks_ties_by_candidate_order(spark):
    leaderboard_df = create_local_df(
        spark, [(1, None), (2, 3.0), (3, 2.0), (4, 2.0)], "no int, rmse double"
    )
    assert collect_sorted_rows(
        select_best(leaderboard_df, "rmse", "no").filter("is_best"), "no"
    ) == [(3,)]
