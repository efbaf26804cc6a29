"""Similarity-based RUL prediction using nearest neighbours among run-to-failure histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.operators.labels import clip_upper
from wearline.operators.lifespans import last_cycles
from wearline.operators.neighbours import find_nearest_owners
from wearline.operators.readings import drop_null_rows, filter_valid_keys
from wearline.operators.scaling import apply_minmax, fit_minmax
from wearline.operators.skew import lookup_join
from wearline.runtime import materialize, materialize_as_parquet
from wearline.schema import CYCLE, PREDICTION, UNIT

# Split long histories into blocks of this many window lengths so that no unit causes task skew.
_SPANS_PER_BLOCK = 100


def forecast_from_similar(
    train_df: DataFrame,
    in_service: DataFrame,
    n_neighbours: int = 10,
    window_size: int = 30,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Return each in-service unit's ``n_neighbours`` nearest failed units and their mean RUL.

    A unit's state vector at a cycle is the mean of each scaled feature over the last
    ``window_size`` cycle numbers. Its latest state vector is compared with all state vectors in the
    training data. A unit is omitted if any feature is null throughout its latest window.
    """
    ranges = fit_minmax(train_df)
    train_df, in_service = (
        apply_minmax(filter_valid_keys(df), ranges) for df in (train_df, in_service)
    )
    last_cycles_df = materialize(last_cycles(in_service))
    lag = F.try_subtract("last_cycle", CYCLE)
    means = (F.avg(feature).alias(feature) for feature in ranges)
    recent_df = lookup_join(in_service, last_cycles_df, [UNIT]).filter(
        lag < window_size
    )
    latest_df = recent_df.groupBy(UNIT).agg(F.count("*"), *means)
    vector = F.array(*ranges).cast("array<double>").alias("vector")
    queries_df = drop_null_rows(latest_df.select(UNIT, *ranges)).select(
        F.col(UNIT).alias("query"), vector
    )
    points_df = drop_null_rows(
        _compute_state_vectors(train_df, list(ranges), window_size)
    ).select(F.col(UNIT).alias("owner"), F.col(CYCLE).alias("point"), vector)

    failures_df = materialize(last_cycles(train_df).toDF("owner", "failure"))
    neighbours_df = lookup_join(
        materialize_as_parquet(
            find_nearest_owners(
                materialize_as_parquet(points_df), queries_df, n_neighbours
            )
        ),
        failures_df,
        ["owner"],
    )
    matched_rul = F.coalesce(
        clip_upper(F.try_subtract("failure", "point"), cap), F.lit(cap)
    )
    return neighbours_df.join(last_cycles_df, F.col("query") == F.col(UNIT)).select(
        UNIT,
        "rank_no",
        "last_cycle",
        F.col("owner").alias("train_unit"),
        F.col("point").alias("matched_cycle"),
        "distance",
        matched_rul.alias("matched_rul"),
        F.avg(matched_rul).over(Window.partitionBy(UNIT)).alias(PREDICTION),
    )


def _compute_state_vectors(
    readings: DataFrame, features: list[str], window_size: int
) -> DataFrame:
    """Compute each feature's rolling mean over ``window_size`` cycle numbers, per unit and cycle."""
    sums = {f"_sum_{i}": F.sum(feature) for i, feature in enumerate(features)}
    counts = {f"_count_{i}": F.count(feature) for i, feature in enumerate(features)}
    agg_exprs = (expr.alias(name) for name, expr in {**sums, **counts}.items())
    per_cycle_df = readings.groupBy(UNIT, CYCLE).agg(F.count("*"), *agg_exprs)

    # Replicate each block's last cycles into the next block as overlap rows with negative offsets.
    block_size = _SPANS_PER_BLOCK * window_size
    offset = F.pmod(CYCLE, F.lit(block_size))
    block = F.call_function("div", CYCLE, F.lit(block_size)) - (
        F.col(CYCLE) % block_size < 0
    ).cast("int")

    def make_position(shift: int) -> Column:
        return F.struct(
            (block + shift).alias("block"), (offset - shift * block_size).alias("place")
        )

    positions = F.when(
        offset > block_size - window_size, F.array(make_position(0), make_position(1))
    ).otherwise(F.array(make_position(0)))
    window_spec = (
        Window.partitionBy(UNIT, "block")
        .orderBy("place")
        .rangeBetween(1 - window_size, 0)
    )
    means = {
        feature: F.try_divide(
            F.sum(sum_col).over(window_spec), F.sum(count_col).over(window_spec)
        )
        for feature, sum_col, count_col in zip(features, sums, counts)
    }
    rolling_df = per_cycle_df.select("*", F.inline(positions)).withColumns(means)
    return rolling_df.filter("place >= 0").select(UNIT, CYCLE, *features)
