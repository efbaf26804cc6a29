"""Statistical expressions that handle constant columns and nulls safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(value: Column) -> Column:
    """Return whether a group has at least two distinct non-null values."""
    return ~F.min(value).eqNullSafe(F.max(value))


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of a group's non-null pairs; null if either side is constant.

    Spark's ``corr`` raises a division error on a constant column in ANSI mode.
    """
    both_vary = varies(F.when(y.isNotNull(), x)) & varies(F.when(x.isNotNull(), y))
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(both_vary, F.try_divide(F.regr_sxy(y, x), denominator))


def slope(y: Column, x: Column) -> Column:
    """Return a group's least-squares slope of ``y`` against ``x``; null unless ``x`` varies."""
    return F.when(varies(F.when(y.isNotNull(), x)), F.regr_slope(y, x))


def zero_below(value: Column, tolerance: float) -> Column:
    """Set values with magnitude below ``tolerance`` to 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_down(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return F.floor(value / step) * step


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
