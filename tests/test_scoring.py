"""Test batch scoring of fleet readings."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import readings, collect_sorted_rows
from wearline.models.base import Regressor
from wearline.models.life import LifeModel
from wearline.models.scoring import trajectories
from wearline.schema import CYCLE, PREDICTION


@pytest.mark.usefixtures("as_if_large")
def test_expensive_model_scores_each_reading_of_long_history_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: call_count.add(1) or x, "double")

    class ExpensiveRegressor(Regressor):
        def predict(self, df, feature_cols):
            return df.withColumn(PREDICTION, counting_udf(*feature_cols))

    history_df = readings(spark, [(1, cycle, float(cycle)) for cycle in range(1, 1001)])
    scored_df = trajectories(
        LifeModel("m", {"x": (0.0, 1.0)}, ExpensiveRegressor(1)), history_df
    )
    rows = collect_sorted_rows(scored_df, CYCLE, PREDICTION, "rolling_std")
    assert call_count.value == 1000
    assert rows[4:] == [(cycle, cycle, approx(2.5**0.5)) for cycle in range(5, 1001)]
