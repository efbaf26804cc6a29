"""Tests for the health index, failure probabilities and similarity search against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import collect_sorted_rows, run_sql
from wearline.operators import neighbours
from wearline.plans import degradation, forecasting
from wearline.plans.preparation_sql import PREPARE_TRAINING_TABLE, SCALE_TEST_READINGS
from wearline.plans.shared_sql import FLEET_CTES
from wearline.schema import CHANNELS, CYCLE, UNIT


def query_fleet_table(table: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"{FLEET_CTES} SELECT * FROM {table}", data_dir).to_pandas()


def test_health_index_is_scaled_first_principal_component(spark, awkward_dir, outputs):
    sensors = list(query_fleet_table("live_sensors", awkward_dir).channel)
    train_df = query_fleet_table("histories", awkward_dir).dropna(subset=sensors)
    test_df = query_fleet_table("in_service", awkward_dir).sort_values("row_id")
    mean = train_df[sensors].mean()
    std = train_df[sensors].std(ddof=0)
    train, test = (
        ((df[sensors] - mean) / std).to_numpy() for df in (train_df, test_df)
    )
    pc1 = np.linalg.svd(train, full_matrices=False)[2][0]
    healthy, failed = (
        train[mask].mean(0) @ pc1 for mask in (train_df.rul == 120, train_df.rul == 0)
    )

    health_df = degradation.health_index(spark, awkward_dir, outputs.folder)
    actual = health_df.orderBy("row_id").toPandas()
    np.testing.assert_allclose(
        actual.health, (test @ pc1 - failed) / (healthy - failed), atol=1e-8
    )
    residuals = np.linalg.norm(test - np.outer(test @ pc1, pc1), axis=1)
    np.testing.assert_allclose(actual.residual, residuals, atol=1e-8)
    model_path = outputs.path("models/health")
    assert collect_sorted_rows(
        degradation.health_index(spark, awkward_dir, model_path=model_path)
    ) == collect_sorted_rows(health_df)


def test_failure_probabilities_are_monotonic_and_beat_base_rates(spark, large_dir):
    forecast = forecasting.failure_probability_forecast(spark, large_dir).toPandas()
    curves = forecast.pivot(
        index=UNIT, columns="horizon", values="probability"
    ).dropna()
    assert list(curves) == list(range(10, 121, 10)) and (np.diff(curves) >= 0).all()
    labelled = forecast.dropna()
    train_rul = query_fleet_table("histories", large_dir).life_left
    base_rates = labelled.horizon.map(
        {horizon: (train_rul <= horizon).mean() for horizon in curves}
    )
    assert labelled[UNIT].nunique() >= 500 and labelled.probability.between(0, 1).all()
    brier, baseline_brier = (
        ((p - labelled.failed) ** 2).mean() for p in (labelled.probability, base_rates)
    )
    assert brier < 0.4 * baseline_brier


def reference_states(scaled_sql: str, data_dir: str) -> pd.DataFrame:
    df = run_sql(scaled_sql, data_dir).to_pandas().dropna(subset=[UNIT, CYCLE])
    features = [c for c in CHANNELS if df[c].notna().any()]
    rolling_means = {}
    for unit, group in df.groupby(UNIT):
        cycles = np.unique(group[CYCLE])
        lags = cycles[:, None] - group[CYCLE].to_numpy()
        in_window = pd.DataFrame(
            (lags >= 0) & (lags < 30), cycles, group.index, dtype=float
        )
        values = group[features]
        rolling_means[unit] = (in_window @ values.fillna(0)) / (
            in_window @ values.notna().astype(float)
        )
    return pd.concat(rolling_means, names=[UNIT, CYCLE])


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_similar_histories_approximate_exact_nearest_neighbours(
    spark, request, monkeypatch, tables
):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 100)
    data_dir = request.getfixturevalue(tables)
    train_states = reference_states(PREPARE_TRAINING_TABLE, data_dir).dropna()
    latest_states = (
        reference_states(SCALE_TEST_READINGS, data_dir).groupby(UNIT).tail(1).dropna()
    )
    lifespans = query_fleet_table("lifespans", data_dir).set_index(UNIT).lifespan
    matches = (
        forecasting.similar_history_forecast(spark, data_dir)
        .orderBy("rank_no")
        .toPandas()
    )
    assert set(zip(matches[UNIT], matches.last_cycle)) == set(latest_states.index)

    distance_ratios = []
    for key, group in matches.groupby([UNIT, "last_cycle"]):
        distances = np.sqrt(
            np.square(train_states - latest_states.loc[key]).sum(axis=1)
        )
        assert list(group.rank_no) == list(range(1, 11)) and group.train_unit.is_unique
        exact_distances = distances[list(zip(group.train_unit, group.matched_cycle))]
        assert (
            list(group.distance) == approx(list(exact_distances))
            and group.distance.is_monotonic_increasing
        )
        expected_rul = (group.train_unit.map(lifespans) - group.matched_cycle).clip(
            upper=120
        )
        assert (group.matched_rul == expected_rul).all() and np.allclose(
            group.prediction, expected_rul.mean()
        )
        distance_ratios.append(
            group.distance.mean() / distances.groupby(UNIT).min().nsmallest(10).mean()
        )
    assert np.mean(np.array(distance_ratios) <= 1.05) >= 0.9
