"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Each estimate is a mergeable sketch: partial sketches are built per task and
merged after the shuffle, so memory per group is fixed whatever the traffic,
and the same sketches can be kept per micro-batch and merged later.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: HyperLogLog register exponent: 2^14 registers, about 0.8% relative error.
HLL_LG_K = 14
#: KLL sketch size: normalized rank error well under 1%.
KLL_K = 2000
#: Items that a frequent-items sketch tracks, and groups of tasks whose sketches are combined first.
TRACKED_ITEMS = 10_000
SKETCH_GROUPS = 256


def approx_distinct(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """HyperLogLog estimate of the distinct values of ``col`` (aggregate expression)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles_bigint(col: Column, quantiles, k: int = KLL_K) -> list[Column]:
    """KLL estimates of the given quantiles of a bigint column, sharing one sketch."""
    sketch = F.kll_sketch_agg_bigint(col, k)
    return [F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)) for q in quantiles]


def frequent_items(values: DataFrame, col: str, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """One row with a frequent-items ``sketch`` of a column and the ``total`` of its non-null values.

    Tasks are put in groups whose sketches are combined first, so that no task
    merges the sketches of all.
    """
    group = (F.spark_partition_id() % SKETCH_GROUPS).alias("tasks")
    parts = (values.where(F.col(col).isNotNull()).groupBy(group)
             .agg(F.expr(f"approx_top_k_accumulate(`{col}`, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("total")))
    return combined_items(parts.drop("tasks"), tracked)


def combined_items(sketches: DataFrame, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """One ``sketch`` and ``total`` in place of several; no row if there are none."""
    # Without a key, tasks without rows would add sketches of no type, which can't be combined.
    return (sketches.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"),
                                                        F.sum("total").alias("total")).drop("all"))


def items_above(sketch: DataFrame, col: str, share: float) -> DataFrame:
    """Items of a sketch that hold at least ``share`` of all values, with ``est_count``.

    An estimate is never below the true count, and above it by less than a
    thousandth of the total with the default number of tracked items.
    """
    most = math.ceil(2 / share)  # more than can hold such a share, over-counts included
    return (sketch.select("total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")))
            .where(F.col("count") >= F.lit(share) * F.col("total"))
            .select(F.col("item").alias(col), F.col("count").alias("est_count")))


def heavy_hitters(values: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all rows, with an estimate of their count, in one pass."""
    return items_above(frequent_items(values, col), col, share)
