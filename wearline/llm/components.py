"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.skew import lookup_join
from wearline.runtime import materialize_as_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column ``edge_list``.

    A component's root is its smallest node. The number of steps is logarithmic in the longest path.
    No step increases the edge count or collects a node's neighbours in one task. Each step is
    materialized, so losing an executor recomputes at most one step.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialize_as_parquet(edges.filter("high > low").distinct())
        unconverged = materialize_as_parquet(_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges.toDF("node", "root")
        edges = step(edges, unconverged)


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, smallest neighbour) for nodes with a smaller neighbour and degree above 1."""
    high_endpoints = edges.select(F.col("high").alias("node"), "low")
    low_endpoints = edges.select(F.col("low").alias("node"), F.lit(None).alias("low"))
    return (
        high_endpoints.unionByName(low_endpoints)
        .groupBy("node")
        .agg(F.min("low").alias("smallest"), F.count("*").alias("degree"))
        .filter("smallest IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, unsettled.withColumnRenamed("node", "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, unsettled.withColumnRenamed("node", "high"), ["high"], "left"
    )
    high = F.when(F.col("low") > F.col("smallest"), F.col("low")).otherwise(
        F.col("high")
    )
    return joined.select(high.alias("high"), F.coalesce("smallest", "low").alias("low"))
