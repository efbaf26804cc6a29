"""Check jobs against hand-computed results on a tiny synthetic fleet.

Units 1 and 2 fail after five cycles, and t50 equals their remaining useful life (RUL). The linear
model is therefore "prediction = t50", and t24, which varies but is uninformative, has zero weight.
"""

import math

import pytest
from pytest import approx

from tests.fleet import write_table
from tests.support import collect_sorted_rows
from wearline.models.life import LifeModel
from wearline.plans import monitoring, quality, studies, tuning
from wearline.schema import CYCLE, UNIT

IN_SERVICE = {1: [44, 42, 20], 2: [30, 40], 3: [3]}
TRUTH = {1: 17, 2: 44, 3: 3}


def write_readings(folder, name, t50_by_unit, **channels):
    readings = [
        {
            UNIT: unit,
            CYCLE: cycle,
            "t50": value,
            **{c: f(unit, cycle) for c, f in channels.items()},
        }
        for unit, values in t50_by_unit.items()
        for cycle, value in enumerate(values, start=1)
    ]
    write_table(folder, name, [{"row_id": i, **row} for i, row in enumerate(readings)])


@pytest.fixture
def fleet(tmp_path):
    def write_tables(failed=None, in_service=IN_SERVICE, **channels) -> str:
        failed = failed or {1: [4, 3, 2, 1, 0], 2: [4, 3, 2, 1, 0]}
        write_readings(tmp_path, "train_readings", failed, **channels)
        write_readings(tmp_path, "test_readings", in_service, **channels)
        write_table(
            tmp_path, "test_truth", [{UNIT: u, "rul": rul} for u, rul in TRUTH.items()]
        )
        return str(tmp_path)

    return write_tables


def approx_rows(*rows):
    return [approx(row, abs=1e-9) for row in rows]


def test_lower_rul_cap_reduces_model_slope(spark, fleet):
    # Labels 2, 2, 2, 1, 0 give 0.4 + t50 / 2: absolute errors 6.6, 23.6, 1.1 vs. 3, 4, 0 at cap 4.
    assert collect_sorted_rows(
        tuning.cap_sweep(spark, fleet(), caps=(2, 4))
    ) == approx_rows(
        (2, 3, math.sqrt(601.73 / 3), 31.3 / 3, False),
        (4, 3, math.sqrt(25 / 3), 7 / 3, True),
    )


def test_cross_validation_scores_held_out_folds(spark, fleet):
    # Unit 2's sensor has a bias of +2, so a model trained on either unit is off by 2 on the other.
    folds = tuning.cross_validate_by_unit(
        spark, fleet({1: [4, 3, 2, 1, 0], 2: [4, 3, 2]})
    )
    assert collect_sorted_rows(folds) == approx_rows(
        (1, 3, 1, 5, 2, 2), (2, 5, 1, 3, 2, 2)
    )


def test_model_predicts_mean_when_only_informative_feature_is_ablated(spark, fleet):
    # The mean label is 2, which gives absolute errors of 15, 42 and 1.
    full_rmse = math.sqrt(25 / 3)
    assert collect_sorted_rows(
        tuning.feature_ablation(spark, fleet(t24=lambda unit, _: unit))
    ) == approx_rows(
        ("t24", full_rmse, full_rmse, 2), ("t50", math.sqrt(1990 / 3), full_rmse, 1)
    )


def test_errors_are_bucketed_by_true_rul(spark, fleet):
    # The errors are 25, 24 and 3 for unit 1, and -15 and -4 for unit 2. Only each unit's last
    # prediction band contains the true RUL.
    assert collect_sorted_rows(
        monitoring.error_by_horizon(spark, fleet())
    ) == approx_rows(
        (0, 1, 1, 0, 0, 0),
        (10, 3, 1, 52 / 3, math.sqrt(1210 / 3), 1),
        (40, 2, 1, -9.5, math.sqrt(241 / 2), 1),
    )


def test_lead_time_starts_at_first_warning_even_if_it_clears(spark, fleet):
    # The fit is 0.4 + 0.8 * t50, so the five predictions are 3.6, 2.0, 2.8, 0.4 and 1.2.
    lead_times = monitoring.warning_lead_times(
        spark, fleet({1: [4, 2, 3, 0, 1]}), level=2.5
    )
    assert collect_sorted_rows(lead_times) == [(1, 5, 2, 3, 3, 1)]


def test_rul_drop_is_attributed_to_drifting_sensor(spark, fleet):
    data_dir = fleet({1: [120, *range(120, -1, -1)]}, t24=lambda _, cycle: cycle % 2)
    assert collect_sorted_rows(
        monitoring.warning_causes(spark, data_dir)
    ) == approx_rows(
        (1, 20, "t24", 0, 2),
        (1, 20, "t50", 100, 1),
        (3, 3, "t24", 0, 2),
        (3, 3, "t50", 117, 1),
    )


def test_sensor_model_and_age_baseline_are_scored_on_same_units(spark, fleet):
    # The age baseline predicts 2, 3 and 4: errors of -15, -41, 1 vs. the sensor model's 3, -4, -1.
    scores = monitoring.gain_over_age_baseline(
        spark, fleet(in_service={**IN_SERVICE, 3: [2]})
    )
    assert collect_sorted_rows(
        scores, "forecast", "mae", "n_late", "mean_penalty"
    ) == approx_rows(
        ("age", 19, 1, sum(map(math.expm1, (15 / 13, 41 / 13, 1 / 10))) / 3),
        ("sensors", 8 / 3, 1, sum(map(math.expm1, (3 / 10, 4 / 13, 1 / 13))) / 3),
    )


def test_study_selects_highest_threshold_without_misclassifications(
    spark, fleet, outputs
):
    # Thresholds 25 to 40 flag the two units near failure, at 21 and 3, but not the one at 41.
    data_dir = fleet(in_service={1: [21], 2: [41], 3: [3]})
    tuned = studies.tuned_warning_study(spark, data_dir, outputs.folder, window=3)
    assert collect_sorted_rows(tuned, UNIT, "warning") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    saved_model = LifeModel.load(spark, outputs.path("models/linear"))
    assert saved_model.settings == {"cap": 60, "level": 40, "window": 3}
    assert (
        outputs.read("cap_errors").count(),
        outputs.read("level_errors").count(),
    ) == (7, 11)
    overridden = studies.tuned_warning_study(spark, data_dir, cap=2, level=5)
    expected = approx_rows((1.9, True), (10.9, False), (20.9, False))
    assert collect_sorted_rows(overridden, "prediction", "warning") == expected


def test_unit_report_backfills_rul_from_latest_prediction(spark, fleet, outputs):
    data_dir = fleet(in_service={1: [9, 5, 3.5], 2: [1]})
    report = monitoring.warned_unit_dossiers(spark, data_dir, outputs.folder, units=[1])
    assert collect_sorted_rows(
        report, CYCLE, "estimated_rul", "reading", "fleet_units", "fleet_mean"
    ) == [
        (1, 5, 9, 0, None),
        (2, 4, 5, 2, 4),
        (3, 3, 3.5, 2, 3),
    ]
    assert collect_sorted_rows(outputs.read("trajectories"), UNIT) == [(1,)] * 3


def test_short_gaps_are_forward_filled(spark, tmp_path):
    readings = [(1, None), (2, 7.0), (2, None), (4, 8.0), (8, None), (None, 9.0)]
    rows = [
        {"row_id": i, UNIT: 1, CYCLE: c, "t50": value}
        for i, (c, value) in enumerate(readings)
    ]
    write_table(tmp_path, "train_readings", rows)
    write_table(tmp_path, "test_readings", [])
    repaired = quality.repair_unit_histories(spark, str(tmp_path), max_gap=2)
    assert collect_sorted_rows(
        repaired, CYCLE, "n_source_rows", "n_carried", "t50"
    ) == [
        (1, 1, 0, None),
        (2, 2, 0, 7),
        (3, 0, 1, 7),
        (4, 1, 0, 8),
        (8, 1, 1, 8),
    ]
