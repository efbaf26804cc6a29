"""Evaluate predictions against ground truth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import WARNING_LEVEL
from wearline.functions.metrics import asymmetric_penalty, mae, r2, rmse
from wearline.functions.statistics import round_down
from wearline.operators.quantiles import NORMAL_RANGE, approx_quantiles
from wearline.operators.readings import unpivot_columns, all_not_null
from wearline.runtime import create_local_df
from wearline.schema import PREDICTION, READING_KEYS, RUL, TRUE_RUL, Keys


def error_metrics(
    prediction_col: str = PREDICTION, label_col: str = TRUE_RUL
) -> list[Column]:
    """Return ``n_units``, ``rmse``, ``mae`` and ``r2`` aggregates over units with both values."""
    pair = (F.col(label_col), F.col(prediction_col))
    return [
        F.regr_count(*pair).alias("n_units"),
        rmse(*pair).alias("rmse"),
        mae(*pair).alias("mae"),
        r2(*pair).alias("r2"),
    ]


def score_forecast(forecast: DataFrame) -> DataFrame:
    """Summarise a per-unit forecast as one row of ``error_metrics`` and a skipped-unit count."""
    return forecast.agg(F.count("*").alias("n_all"), *error_metrics()).selectExpr(
        "n_units", "n_all - n_units AS n_skipped", "rmse", "mae", "r2"
    )


def compare_forecasts(
    forecasts: DataFrame, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute error metrics per prediction column, over units with a label and all predictions."""
    complete_rows = forecasts.filter(all_not_null([TRUE_RUL, *prediction_cols]))
    actual = F.col(TRUE_RUL)
    predicted = F.col("value")
    return (
        unpivot_columns(complete_rows, prediction_cols, "forecast", [TRUE_RUL])
        .groupBy("forecast")
        .agg(
            *error_metrics("value"),
            F.count_if(predicted > actual).alias("n_late"),
            asymmetric_penalty(actual, predicted).alias("mean_penalty"),
        )
    )


def select_best(candidates: DataFrame, error_col: str, tiebreak_col: str) -> DataFrame:
    """Add ``is_best`` to flag the lowest error, breaking ties by the lowest ``tiebreak_col``."""
    rank_window = Window.orderBy(F.col(error_col).asc_nulls_last(), tiebreak_col)
    return candidates.withColumn("is_best", F.row_number().over(rank_window) == 1)


def error_by_horizon(
    backtest: DataFrame, bin_width: int = 10, keys: Keys = READING_KEYS
) -> DataFrame:
    """Compute bias, RMSE and band coverage of labelled trajectories, binned by actual RUL."""
    error = F.col(PREDICTION) - F.col(RUL)
    return (
        backtest.filter(error.isNotNull())
        .groupBy(round_down(F.col(RUL), bin_width).alias("horizon"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*keys.unit).alias("n_units"),
            F.avg(error).alias("bias"),
            rmse(F.col(RUL), F.col(PREDICTION)).alias("rmse"),
            F.count_if(F.abs(error) <= F.col("rolling_std")).alias("n_in_band"),
        )
    )


def prediction_intervals(backtest: DataFrame, bin_width: int = 10) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of actual RUL per prediction bin."""
    binned = backtest.withColumn(
        "prediction_bin", round_down(F.col(PREDICTION), bin_width)
    )
    intervals = approx_quantiles(binned, [RUL], NORMAL_RANGE, ["prediction_bin"])
    return intervals.dropna(subset="prediction_bin").select(
        "prediction_bin", F.col("n_values").alias("n_rows"), *NORMAL_RANGE
    )


def sweep_warning_levels(
    forecast: DataFrame, levels: Sequence[int], due_within: int = WARNING_LEVEL
) -> DataFrame:
    """Compute confusion matrix counts, precision and recall for each warning threshold."""
    is_due = F.col(TRUE_RUL) <= due_within
    is_flagged = F.col(PREDICTION) <= F.col("warning_level")
    confusion_counts = (
        forecast.withColumn("warning_level", F.explode(F.lit(list(levels))))
        .groupBy("warning_level")
        .agg(
            F.count_if(is_due & is_flagged).alias("n_caught"),
            F.count_if(is_due & ~is_flagged).alias("n_missed"),
            F.count_if(~is_due & is_flagged).alias("n_false"),
            F.count_if(~is_due & ~is_flagged).alias("n_quiet"),
        )
    )
    all_levels = create_local_df(
        forecast.sparkSession, [(n,) for n in levels], "warning_level int"
    )
    return (
        all_levels.join(F.broadcast(confusion_counts), "warning_level", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(n_caught, n_caught + n_false) AS precision_share",
            "try_divide(n_caught, n_caught + n_missed) AS recall_share",
        )
    )
