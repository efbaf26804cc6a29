"""Lifespan statistics for failed units, and survival estimates for units still running."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.defaults import WARNING_LEVEL
from wearline.operators.readings import filter_valid_keys, union_all
from wearline.operators.skew import Segments, lookup_join
from wearline.runtime import materialize, create_local_df
from wearline.schema import PREDICTION, READING_KEYS, Keys


def last_cycles(readings: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Return each unit's maximum cycle as ``last_cycle``."""
    return (
        filter_valid_keys(readings, keys)
        .groupBy(*keys.unit)
        .agg(F.max(keys.cycle).alias("last_cycle"))
    )


def unit_lifespans(failed_readings: DataFrame, keys: Keys = READING_KEYS) -> DataFrame:
    """Return each run-to-failure unit's ``lifespan``: its maximum cycle, not its row count."""
    return last_cycles(failed_readings, keys).withColumnRenamed(
        "last_cycle", "lifespan"
    )


def lifespan_summary(lifespans: DataFrame) -> DataFrame:
    """Return one row with the unit count and the mean, minimum and maximum lifespan."""
    return lifespans.agg(
        F.count("*").alias("n_units"),
        F.avg("lifespan").alias("mean_lifespan"),
        F.min("lifespan").alias("min_lifespan"),
        F.max("lifespan").alias("max_lifespan"),
    )


def lifespan_histogram(
    lifespans: DataFrame, width: int = 10, empty_bins: bool = True
) -> DataFrame:
    """Count units per bin, starting at the minimum lifespan. The last bin includes its upper edge.

    Disable ``empty_bins`` if an outlier cycle number could produce a very large number of bins.
    """
    spark = lifespans.sparkSession
    lo, hi = lifespans.agg(F.min("lifespan"), F.max("lifespan")).first()
    if lo is None:
        return create_local_df(
            spark, [], "bin_start bigint, bin_end bigint, n_units bigint"
        )
    n_bins = max(1, (hi - lo + width - 1) // width)
    bin_index = F.least(F.expr(f"(lifespan - {lo}) DIV {width}"), F.lit(n_bins - 1))
    bins = lifespans.groupBy(bin_index.alias("id")).count()
    if empty_bins:
        bins = spark.range(n_bins).join(bins, "id", "left")
    bin_start = F.col("id") * width + lo
    return bins.select(
        bin_start.alias("bin_start"),
        F.try_add(bin_start, F.lit(width)).alias("bin_end"),
        F.zeroifnull("count").alias("n_units"),
    )


def lifespan_density(
    lifespans: DataFrame, n_points: int = 200, bandwidth: float | None = None
) -> DataFrame:
    """Estimate Gaussian kernel density on an evenly spaced grid over the lifespan range.

    The bandwidth defaults to Scott's rule. The result is empty if there are fewer than two
    distinct lifespans.
    """
    n_units, lo, hi, stddev = lifespans.agg(
        F.count("*"), F.min("lifespan"), F.max("lifespan"), F.stddev_samp("lifespan")
    ).first()
    if lo == hi:
        schema = "point_no int, grid_lifespan double, density double"
        return create_local_df(lifespans.sparkSession, [], schema)
    bandwidth = bandwidth or stddev * n_units**-0.2
    grid = F.col("point_no") * float(hi - lo) / (n_points - 1) + lo
    z = (grid - F.col("lifespan")) / bandwidth
    kernel_sum = F.sum(F.col("count") * F.exp(-z * z / 2))
    return (
        lifespans.groupBy("lifespan")
        .count()
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .groupBy("point_no")
        .agg(
            grid.alias("grid_lifespan"),
            (kernel_sum / (n_units * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
        )
    )


def survival_curve(lifespans: DataFrame, ages: DataFrame) -> DataFrame:
    """Estimate the survival probability at each failure ``age`` (Kaplan and Meier, 1958).

    ``ages`` holds the ``last_cycle`` of units still running. These are right-censored: they count
    as at risk up to and including that cycle.
    """
    observations = [
        lifespans.selectExpr("lifespan AS age", "true AS failed"),
        ages.selectExpr("last_cycle AS age", "false AS failed"),
    ]
    event_counts = materialize(
        union_all(observations)
        .groupBy("age")
        .agg(F.count("*").alias("n_exits"), F.count_if("failed").alias("n_failed"))
        .withColumn("axis", F.lit(0))
    )
    segments = Segments.of(event_counts, ["axis"], ["age"])
    n_exits = F.col("n_exits")
    n_at_risk = event_counts.agg(F.sum(n_exits)).scalar() - F.col("n_gone") + n_exits
    risk_table = segments.running_sum(event_counts, {"n_gone": n_exits}).withColumn(
        "n_at_risk", n_at_risk
    )
    hazard = F.col("n_failed") / F.col("n_at_risk")
    curve = segments.running_sum(
        risk_table, {"log_survival": F.zeroifnull(F.log1p(-hazard))}
    )
    survival = (
        F.when(hazard < 1, F.exp("log_survival")).otherwise(0.0).alias("survival")
    )
    return curve.filter("n_failed > 0").select("age", "n_at_risk", "n_failed", survival)


def forecast_from_age(
    ages: DataFrame, lifespans: DataFrame, horizon: int = WARNING_LEVEL
) -> DataFrame:
    """Predict remaining life for each row of ``ages`` from the lifespans of its peers.

    Peers are failed units that reached the row's ``last_cycle``. Adds ``n_peers``, their mean
    remaining life, and the fraction that failed within ``horizon``. To avoid joining each unit to
    its peers, survivors are counted with a running sum over the distinct lifespans and ages in
    descending order.
    """
    failures = lifespans.groupBy(F.col("lifespan").alias("point")).count()
    query_points = ages.selectExpr(
        f"explode(array(last_cycle, last_cycle + {horizon + 1})) AS point",
        "0L AS count",
    )
    event_counts = materialize(
        union_all([failures, query_points])
        .groupBy("point")
        .agg(F.sum("count").alias("n_failed"))
        .withColumns({"axis": F.lit(0), "from_old_end": -F.col("point")})
    )
    total_cycles = F.col("point").cast("decimal(19, 0)") * F.col("n_failed")
    survivors = Segments.of(event_counts, ["axis"], ["from_old_end"]).running_sum(
        event_counts, {"n_peers": F.col("n_failed"), "lived": total_cycles}
    )
    horizon_survivors = survivors.selectExpr(
        f"point - {horizon + 1} AS point", "n_peers AS n_outlasting"
    )
    n_peers = F.col("n_peers")
    remaining_cycles = F.col("lived") - F.col("point").cast("decimal(19, 0)") * n_peers
    forecasts = survivors.join(horizon_survivors, "point").select(
        F.col("point").alias("last_cycle"),
        n_peers,
        F.try_divide(remaining_cycles.cast("double"), n_peers).alias(PREDICTION),
        F.try_divide(n_peers - F.col("n_outlasting"), n_peers).alias("failing_share"),
    )
    return lookup_join(ages, materialize(forecasts), ["last_cycle"])
