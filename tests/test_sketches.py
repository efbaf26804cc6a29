"""Test that sketch-based approximations stay within their error bounds."""

import numpy as np
import pytest

from tests.support import run_sql
from wearline.operators import profile
from wearline.operators.quantiles import NORMAL_RANGE, QUARTILES, approx_quantiles
from wearline.plans import degradation, monitoring, profiling
from wearline.plans.monitoring_sql import SCORE_TRAJECTORIES
from wearline.plans.shared_sql import FLEET_CTES, unpivot_sql
from wearline.schema import READING_COLUMNS


def assert_quantile_ranks(summary, values, quantiles, tolerance):
    values = np.sort(values)
    for name, probability in quantiles.items():
        assert values[0] <= summary[name] <= values[-1]
        assert (values < summary[name]).sum() <= (probability + tolerance) * len(
            values
        ) + 1
        assert (values <= summary[name]).sum() >= (probability - tolerance) * len(
            values
        ) - 1


def test_quartiles_when_input_exceeds_sketch_capacity(spark):
    n = 400_000
    df = spark.range(n, numPartitions=8).selectExpr("id * id AS x")
    summary = approx_quantiles(df, ["x"], QUARTILES).first()
    assert_quantile_ranks(summary, np.arange(n) ** 2, QUARTILES, 0.001)


def test_distinct_count_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr("id % 150000 / 7 AS x")
    summary = profile.approx_distinct_values(df, ["x"]).first()
    assert summary.approx_distinct == pytest.approx(150_000, rel=0.05)


def test_column_quartiles(spark, awkward_dir):
    train = run_sql(f"{FLEET_CTES} SELECT * FROM train", awkward_dir).to_pandas()
    summaries = profiling.approx_column_quartiles(spark, awkward_dir).collect()
    assert sorted(row.column_name for row in summaries) == sorted(READING_COLUMNS)
    for row in summaries:
        values = train[row.column_name].dropna()
        assert row.n_values == len(values)
        if values.empty:
            assert set(row[2:]) == {None}
        else:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            assert_quantile_ranks(row, values, QUARTILES, 0.001)


def test_distinct_values(spark, awkward_dir):
    tables = {
        f"{name}_readings": run_sql(
            f"{FLEET_CTES} SELECT * FROM {name}", awkward_dir
        ).to_pandas()
        for name in ("train", "test")
    }
    summaries = profiling.approx_distinct_values(spark, awkward_dir).collect()
    assert len(summaries) == 2 * len(READING_COLUMNS)
    for row in summaries:
        values = tables[row.table_name][row.column_name]
        assert (row.n_values, row.is_constant) == (
            values.count(),
            values.nunique() <= 1,
        )
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)


def test_wear_bands(spark, awkward_dir):
    query = f"""{FLEET_CTES}
    SELECT channel, rul // 10 * 10 AS bin, list(x) AS xs
    FROM ({unpivot_sql("histories")}) JOIN live_sensors USING (channel)
    WHERE x IS NOT NULL GROUP BY ALL"""
    values_by_bin = (
        run_sql(query, awkward_dir).to_pandas().set_index(["channel", "bin"])["xs"]
    )
    bands = degradation.approx_wear_bands(spark, awkward_dir).collect()
    assert {
        (row.sensor, row.rul_bin): row.n_values for row in bands
    } == values_by_bin.map(len).to_dict()
    for row in bands:
        assert_quantile_ranks(
            row, values_by_bin[row.sensor, row.rul_bin], NORMAL_RANGE, 0.005
        )


def test_prediction_intervals(spark, awkward_dir):
    scored = run_sql(SCORE_TRAJECTORIES, awkward_dir).to_pandas()
    scored = scored.dropna(subset=["prediction", "failure_cycle"])
    true_rul_by_bin = (scored.failure_cycle - scored.time_cycles).groupby(
        scored.prediction // 10 * 10
    )
    intervals = monitoring.approx_prediction_intervals(spark, awkward_dir).collect()
    assert {
        row.prediction_bin: row.n_rows for row in intervals
    } == true_rul_by_bin.size().to_dict()
    for row in intervals:
        assert_quantile_ranks(
            row, true_rul_by_bin.get_group(row.prediction_bin), NORMAL_RANGE, 0.005
        )
