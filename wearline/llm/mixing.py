"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Among all sampling rates r (expected copies per document) that meet each source's target word count,
entropy balancing picks those closest to 1 by minimising sum(r log r - r + 1). The solution is
an exponential tilt, r = min(max_copies, exp(tilt * size)), with one multiplier per source, and the
multipliers minimise a convex dual (Hainmueller, "Entropy Balancing for Causal Effects", 2012).
This drops or duplicates as few documents as possible, affecting long documents first.

Documents are only aggregated, never shuffled or sorted, so skew across sources adds no cost.
Only the table with one row per source is sorted in a single partition to allocate the targets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import SEED
from wearline.functions.statistics import hash_uniform
from wearline.llm.frames import with_lookup_value, unique_column_name
from wearline.runtime import materialize_as_parquet

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def cycling_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Return (source, weight) rows, assigned round-robin in source code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.array(*(F.lit(float(weight)) for weight in cycle)), source_idx % len(cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


@dataclass(frozen=True)
class MixingPlan:
    """A document resampling plan. ``sources`` holds each source's target, tilt and draw."""

    measured: DataFrame
    sources: DataFrame
    max_copies: int

    @classmethod
    def solve(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_copies: int = 3,
        draws: int = 64,
        seed: int = SEED,
    ) -> MixingPlan:
        """Allocate ``budget`` times the total word count of ``docs`` across sources by ``weights``.

        ``docs`` has doc_id, source and text, and ``weights`` has source and weight. Each document
        is sampled at most ``max_copies`` times; any shortfall is redistributed to other sources by
        weight. Rates are stochastically rounded using a hash of id and text, so runs are
        deterministic. Each source uses the best of ``draws`` roundings, which keeps small sources
        close to their target.

        Null is treated as its own source. Sources with no positive weight or no words get no
        copies. Null and empty texts have size 0 and are kept once. Null ids are allowed. Duplicate
        rows are counted separately and get the same number of copies. Empty input gives an empty mix.
        """
        if budget < 0 or max_copies < 1 or draws < 1:
            raise ValueError(
                "budget must be 0 or more, and max_copies and draws 1 or more"
            )
        doc_sizes = materialize_as_parquet(
            docs.select("doc_id", "source", *_size_and_hash_columns())
        )
        # Rates depend only on source and size, so pre-aggregate by both for the solver iterations.
        size_histogram = materialize_as_parquet(
            doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        source_plans = _solve_dual(
            size_histogram,
            _allocate_targets(size_histogram, weights, budget, max_copies),
            max_copies,
        )
        return cls(
            doc_sizes,
            _select_best_draws(doc_sizes, source_plans, max_copies, draws, seed),
            max_copies,
        )

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each input row.

        Columns: doc_id, size, source_size, target, taken (sampled words), source, rate and copies.
        """
        plan, size = F.col("plan"), F.col("size")
        rate = _sampling_rate(plan, size, self.max_copies)
        copies = _copy_count(rate, F.col("identity"), plan["draw"])
        return with_lookup_value(
            self.measured, F.col("source"), self.sources, "plan"
        ).select(
            "doc_id",
            "size",
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            (copies * size).alias("taken"),
            "source",
            rate.alias("rate"),
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting each row unchanged once per planned copy."""
        plan_col = unique_column_name(docs, "_plan")
        copy_col = unique_column_name(docs, "_copy")
        size, doc_hash = _size_and_hash_columns()
        copies = _copy_count(
            _sampling_rate(F.col(plan_col), size, self.max_copies),
            doc_hash,
            F.col(plan_col)["draw"],
        )
        docs_with_plan = with_lookup_value(
            docs, F.col("source"), self.sources, plan_col
        )
        repeats = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
        return docs_with_plan.withColumn(copy_col, repeats).drop(plan_col, copy_col)


def _size_and_hash_columns() -> tuple[Column, Column]:
    return word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias(
        "identity"
    )


def _sampling_rate(plan: Column, size: Column, max_copies: int) -> Column:
    capped_rate = F.least(F.exp(plan["tilt"] * size), F.lit(float(max_copies)))
    return F.when(plan["target"] > 0, capped_rate).otherwise(0.0)


def _copy_count(rate: Column, doc_hash: Column, draw: Column) -> Column:
    return F.floor(rate + hash_uniform(doc_hash, draw))


def _allocate_targets(
    size_histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate target word counts by water-filling: target = min(capacity, weight * level).

    Sources are sorted by capacity per unit weight. Each position gives a candidate level, assuming
    earlier sources are saturated and the rest share the remaining budget. The true level is the
    maximum of these candidates.
    """
    positive_weights = weights.filter("weight > 0").select(
        "source", F.col("weight").cast("double")
    )
    sources = (
        size_histogram.unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.zeroifnull(F.max("weight")).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull())
    )
    capacity = F.col("source_size") * float(max_copies)
    capacity_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    preceding_window = capacity_window.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    word_budget = budget * F.sum("source_size").over(global_window)
    remaining_words = word_budget - F.zeroifnull(F.sum(capacity).over(preceding_window))
    remaining_weight = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    level = F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight))
    source_levels = sources.withColumn("level", level)
    allocation = F.col("weight") * F.zeroifnull(F.max("level").over(global_window))
    return source_levels.select(
        "source", "source_size", F.least(capacity, allocation).alias("target")
    )


def _solve_dual(
    size_histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for all sources' tilts at once with Newton's method, using one aggregation per step.

    The gradient is expected words minus target. Each document belongs to one source, so the Hessian
    is diagonal. Steps that leave the bracketing interval fall back to bisection.
    """
    # Sizes are at least 1, so the tilt lies between 0 and the logarithm of the mean rate.
    tilt_bound = F.zeroifnull(F.log(F.try_divide("target", "source_size")))
    is_saturated = F.col("target") >= F.col("source_size") * max_copies
    initial_plan = F.struct(
        "source_size",
        "target",
        F.when(is_saturated, tilt_bound).otherwise(0.0).alias("tilt"),
        F.least(tilt_bound, F.lit(0.0)).alias("low"),
        F.greatest(tilt_bound, F.lit(0.0)).alias("high"),
    )
    state = materialize_as_parquet(
        targets.select(F.col("source").alias("key"), initial_plan.alias("value"))
    )

    plan = F.col("plan")
    gradient = F.col("expected") - F.col("plan")["target"]
    rate = _sampling_rate(plan, F.col("size"), max_copies)
    converged = F.abs(gradient) <= _TOLERANCE * plan["target"]
    low = F.when(gradient < 0, plan["tilt"]).otherwise(plan["low"])
    high = F.when(gradient > 0, plan["tilt"]).otherwise(plan["high"])
    newton_tilt = plan["tilt"] - F.try_divide(gradient, "curvature")
    next_tilt = F.when(converged, plan["tilt"]).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    updated_plan = F.struct(
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        next_tilt.otherwise((low + high) / 2).alias("tilt"),
        low.alias("low"),
        high.alias("high"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        source_totals = (
            with_lookup_value(size_histogram, F.col("source"), state, "plan")
            .groupBy(F.col("source").alias("key"), "plan")
            .agg(
                _deterministic_sum(F.col("words") * rate).alias("expected"),
                _deterministic_sum(
                    F.when(rate < max_copies, F.col("words") * rate * F.col("size"))
                ).alias("curvature"),
            )
        )
        state = materialize_as_parquet(
            source_totals.select(
                "key", updated_plan.alias("value"), converged.alias("solved")
            )
        )
        if state.filter("NOT solved").isEmpty():
            return state
    raise ArithmeticError(f"The mix was not solved in {_MAX_NEWTON_STEPS} Newton steps")


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result does not depend on task completion order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _select_best_draws(
    doc_sizes: DataFrame,
    source_plans: DataFrame,
    max_copies: int,
    draws: int,
    seed: int,
) -> DataFrame:
    """Add to each source's plan the ``draw`` whose sampled word count is closest to its target."""
    plan = F.col("plan")
    copies = _copy_count(F.col("rate"), F.col("identity"), F.col("draw"))
    draw_seeds = F.explode(
        F.sequence(F.lit(seed * draws), F.lit((seed + 1) * draws - 1))
    )
    draw_totals = (
        with_lookup_value(doc_sizes, F.col("source"), source_plans, "plan")
        .select(
            "source",
            "size",
            "identity",
            _sampling_rate(plan, F.col("size"), max_copies).alias("rate"),
        )
        .withColumn("draw", draw_seeds)
        .groupBy("source", "draw")
        .agg(F.sum(copies * F.col("size")).alias("taken"))
    )
    error_sort_key = F.struct(F.abs(F.col("taken") - plan["target"]), "draw")
    return materialize_as_parquet(
        with_lookup_value(draw_totals, F.col("source"), source_plans, "plan")
        .groupBy(F.col("source").alias("key"))
        .agg(
            F.min_by(plan.withField("draw", F.col("draw")), error_sort_key).alias(
                "value"
            )
        )
    )
