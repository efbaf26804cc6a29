"""Regression metrics, aggregated over rows where both actual and predicted values are non-null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.functions.statistics import varies

# Exponential penalty scales, in cycles, for overestimated (late) and underestimated (early) RUL.
_LATE_SCALE = 10
_EARLY_SCALE = 13


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = predicted - actual
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error, or null for empty input."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error, or null for empty input."""
    return F.avg(F.abs(predicted - actual))


def r2(actual: Column, predicted: Column) -> Column:
    """Return R-squared (1 - SSE/SST), which is negative for a model worse than the mean.

    The result is null for fewer than two rows. If the actual values are constant, it is 1 for a
    perfect fit and 0 otherwise.
    """
    paired_actual = F.when(predicted.isNotNull(), actual)
    mse = _mean_squared_error(actual, predicted)
    return F.when(
        varies(paired_actual), 1 - F.try_divide(mse, F.var_pop(paired_actual))
    ).when(F.count(paired_actual) >= 2, (mse == 0).cast("double"))


def asymmetric_penalty(actual: Column, predicted: Column) -> Column:
    """Return the mean of a penalty that grows exponentially with the error (Saxena et al., 2008).

    Overestimates are penalized more heavily because they let a unit fail in service.
    """
    error = predicted - actual
    return F.avg(
        F.expm1(F.when(error > 0, error / _LATE_SCALE).otherwise(-error / _EARLY_SCALE))
    )
