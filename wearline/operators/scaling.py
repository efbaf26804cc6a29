"""Feature selection and min-max scaling using ranges fitted on the training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.sqltext import double, quoted
from wearline.operators.profile import Ranges, profile_channels
from wearline.schema import CHANNELS, READING_KEYS, Keys


def fit_minmax(
    train_df: DataFrame, channels: Sequence[str] = CHANNELS, keys: Keys = READING_KEYS
) -> Ranges:
    """Select the non-constant channels as features and return their training-set ranges."""
    return profile_channels(train_df, channels, keys).feature_ranges


def select_features(
    readings: DataFrame, features: Sequence[str] | Ranges, keys: Keys = READING_KEYS
) -> DataFrame:
    """Select the key and feature columns. Keys identify rows and are never model inputs."""
    return readings.select(*keys.columns, *features)


def minmax_sql(feature: str, lo: float | None, hi: float | None) -> str:
    """Build SQL for ``(feature - lo) / (hi - lo)``, dividing by 1 when ``lo == hi``."""
    span = 1.0 if lo == hi else hi - lo
    return f"({quoted(feature)} - {double(lo)}) / {double(span)}"


def apply_minmax(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Min-max scale the feature columns. Values beyond the training range fall outside [0, 1]."""
    return df.selectExpr(
        *(
            f"{minmax_sql(c, *ranges[c])} AS {quoted(c)}" if c in ranges else quoted(c)
            for c in df.columns
        )
    )


def with_all_channels(
    pruned_df: DataFrame,
    leading_columns: Sequence[str],
    trailing_columns: Sequence[str] = (),
) -> DataFrame:
    """Restore the full channel schema of a pruned table, adding dropped channels as nulls."""
    existing_columns = set(pruned_df.columns)
    channel_exprs = (
        c if c in existing_columns else f"{double(None)} AS {c}" for c in CHANNELS
    )
    return pruned_df.selectExpr(*leading_columns, *channel_exprs, *trailing_columns)
