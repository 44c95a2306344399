"""Ordered scans over topic offsets, in bounded buckets.

Offsets of a topic partition are unique integers, nearly dense.  Cutting
them into buckets of ``BUCKET_OFFSETS`` consecutive offsets gives groups of
at most that many rows whatever the skew between partitions, so each bucket
can be scanned with an ordinary window function.  What a bucket needs from
the buckets before it (the running maximum, the last offset) comes from a
per-bucket summary, one row per bucket, joined back on the same keys the
window is partitioned by, so the messages are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per bucket: the most rows one window partition can hold.
BUCKET_OFFSETS = 1 << 20


def _bucketed(df: DataFrame, offset_col: str, width: int) -> DataFrame:
    # A non-null bucket keeps the join from adding a null filter to one side
    # only; both sides then share one exchange and the input is read once.
    bucket = F.coalesce(F.floor(F.col(offset_col) / width).cast("bigint"), F.lit(-1).cast("bigint"))
    return df.withColumn("_bucket", bucket)


def with_previous_offset(df: DataFrame, group_col: str, offset_col: str,
                         out_col: str = "prev_offset", width: int = BUCKET_OFFSETS) -> DataFrame:
    """Add the previous present offset of the same group (null for the first)."""
    rows = _bucketed(df, offset_col, width)
    bucket = Window.partitionBy(group_col, "_bucket")
    rows = rows.select("*", F.lag(offset_col).over(bucket.orderBy(offset_col)).alias("_prev_in_bucket"),
                       F.max(offset_col).over(bucket).alias("_bucket_last"))
    carry = (rows.select(group_col, "_bucket", "_bucket_last").distinct()
             .select(group_col, "_bucket",
                     F.lag("_bucket_last").over(Window.partitionBy(group_col).orderBy("_bucket"))
                     .alias("_carry")))
    return (rows.join(carry, [group_col, "_bucket"])
            .withColumn(out_col, F.coalesce("_prev_in_bucket", "_carry"))
            .drop("_bucket", "_prev_in_bucket", "_bucket_last", "_carry"))


def with_max_before(df: DataFrame, group_col: str, offset_col: str, value_col: str,
                    out_col: str = "max_before", width: int = BUCKET_OFFSETS) -> DataFrame:
    """Add the greatest ``value_col`` among rows of the group with a lower offset (null if none)."""
    rows = _bucketed(df, offset_col, width)
    bucket = Window.partitionBy(group_col, "_bucket")
    before = bucket.orderBy(offset_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", F.max(value_col).over(before).alias("_max_in_bucket"),
                       F.max(value_col).over(bucket).alias("_bucket_max"))
    earlier = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.select(group_col, "_bucket", "_bucket_max").distinct()
             .select(group_col, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry")))
    return (rows.join(carry, [group_col, "_bucket"])
            .withColumn(out_col, F.greatest("_max_in_bucket", "_carry"))
            .drop("_bucket", "_max_in_bucket", "_bucket_max", "_carry"))
