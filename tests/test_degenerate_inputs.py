"""Check that jobs complete on empty tables and on a fleet with only constant or null channels."""

import inspect
from functools import partial

import pytest

from tests.fleet import FEED_START, SCHEMAS, write_table
from tests.support import run_cases_concurrently
from wearline.cli import available_jobs
from wearline.schema import CYCLE, UNIT

JOBS = available_jobs()

# Jobs that always return one row per table, column or setting. Others return none on empty input.
FIXED_ROW_COUNTS = {
    "table_shapes": 3,
    "missing_counts": 52,
    "column_info": 26,
    "describe_columns": 26,
    "approx_column_quartiles": 26,
    "approx_distinct_values": 52,
    "constant_columns": 24,
    "fleet_range_drift": 24,
    "correlation_matrix": 9,
    "rank_correlations": 3,
    "label_summary": 1,
    "lifespan_summary": 1,
    "evaluate_linear": 1,
    "model_leaderboard": 4,
    "rul_study_from_files": 4,
    "refresh_model_after_updates": 2,
    "cap_sweep": 7,
    "warning_threshold_sweep": 11,
}

# Expected row counts, with one representative job for each way a query depends on the feature list.
ROW_COUNTS_WITHOUT_FEATURES = {
    "sensor_health_by_unit": 0,
    "fleet_wear_curves": 0,
    "approx_wear_bands": 0,
    "sensor_trend_consistency": 0,
    "knee_estimates": 0,
    "recent_sensor_trends": 0,
    "sliding_windows": 6,
    "rank_correlations": 3,
    "fit_linear_svr": 1,
    "window_linear_forecast": 2,
    "window_network_forecast": 2,
    "feature_ablation": 0,
    "forward_feature_selection": 1,
    "forest_feature_importance": 0,
    "model_leaderboard": 4,
    "stream_fleet_status": 1,
    "health_index": 24,
    "failure_probability_forecast": 24,
    "similar_history_forecast": 4,
    "warned_unit_dossiers": 0,
}


def run(spark, data_dir, name):
    options = {"trees", "rounds"} & set(inspect.signature(JOBS[name]).parameters)
    return JOBS[name](spark, str(data_dir), **dict.fromkeys(options, 1)).collect()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("empty")
        for name in SCHEMAS:
            write_table(data_dir, name, [])
        yield from run_cases_concurrently(request, partial(run, spark, data_dir))

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, runs, name):
        assert len(runs[name].result()) == FIXED_ROW_COUNTS.get(name, 0)


class TestNoLiveChannel:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("lifeless")
        rows = [
            {"row_id": i, UNIT: i % 2, CYCLE: i // 2 + 1, "t50": 1.0} for i in range(24)
        ]
        write_table(data_dir, "train_readings", rows)
        write_table(data_dir, "test_readings", rows)
        write_table(data_dir, "test_truth", [{UNIT: 1, "rul": 3}])
        write_table(
            data_dir,
            "live_feed",
            [{**rows[0], "message_id": 1, "received_at": FEED_START}],
        )
        yield from run_cases_concurrently(request, partial(run, spark, data_dir))

    @pytest.mark.parametrize("name", ROW_COUNTS_WITHOUT_FEATURES)
    def test_job(self, runs, name):
        assert len(runs[name].result()) == ROW_COUNTS_WITHOUT_FEATURES[name]
