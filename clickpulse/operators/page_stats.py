"""Per-page activity and analytics over window counts.

Everything that ranks or compares windows works on the window-count table,
which has one row per (window, page): its size is set by time span and the
number of pages, not by traffic.  Per-click orderings (running counts,
silences) use the skew-safe ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.scan import PREVIOUS, RUNNING_COUNT, ordered_scan


def first_last_seen(valid_with_log_ts: DataFrame) -> DataFrame:
    """Clicks, first and last event time, and first arrival per page."""
    return valid_with_log_ts.groupBy("page").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.min("log_ts").alias("first_log_ts"))


def unknown_pages(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicked pages with no catalog row of exactly that path, with their traffic.

    Clicks are aggregated per page first (partial aggregation absorbs hot
    pages), so the anti-join sees one row per page.
    """
    per_page = valid.groupBy("page").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"))
    paths = catalog.select(F.col("path").alias("page")).distinct()
    return per_page.join(paths, "page", "left_anti")


def peak_window_per_page(counts: DataFrame) -> DataFrame:
    """Each page's window with the most clicks; ties go to the earliest window."""
    best = F.max(F.struct(F.col("click_count"), (-F.unix_micros("window_start")).alias("_neg_start")))
    return (counts.groupBy("page").agg(best.alias("_best"))
            .select("page",
                    F.timestamp_micros(-F.col("_best._neg_start")).alias("window_start"),
                    F.col("_best.click_count").alias("click_count")))


def top_pages_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked pages of each window; ties by page in code-point order.

    ``row_number() <= k`` becomes a group limit that is applied before the
    shuffle as well, so each map task sends at most ``k`` rows per window.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("click_count").desc(), F.col("page").asc())
    return (counts.select("window_start", "page", "click_count",
                          F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k)
            .select("window_start", "rank", "page", "click_count"))


def window_count_deltas(counts: DataFrame, window_seconds: int = 15) -> DataFrame:
    """Each (window, page) count with the same page's count one window earlier (0 if none)."""
    previous = counts.select(
        "page",
        (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_start"),
        F.col("click_count").alias("prev_count"))
    return (counts.select("window_start", "page", "click_count")
            .join(previous, ["window_start", "page"], "left")
            .select("window_start", "page", "click_count",
                    F.coalesce("prev_count", F.lit(0)).cast("bigint").alias("prev_count"))
            .withColumn("delta", F.col("click_count") - F.col("prev_count")))


def window_count_outliers(counts: DataFrame, min_windows: int = 20, threshold: float = 5.0) -> DataFrame:
    """Windows whose count is more than ``threshold`` MADs from the page's median count.

    Only pages with at least ``min_windows`` windows and a positive MAD are
    judged.  Medians are exact (``median`` averages the two middle values).
    """
    per_page = counts.groupBy("page").agg(
        F.count(F.lit(1)).alias("_windows"), F.median("click_count").alias("median_count"))
    judged = (counts.join(per_page.where(F.col("_windows") >= min_windows), "page")
              .withColumn("_dev", F.abs(F.col("click_count") - F.col("median_count"))))
    mads = judged.groupBy("page").agg(F.median("_dev").alias("mad"))
    return (judged.join(mads, "page")
            .where((F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad")))
            .select("window_start", "page", "click_count",
                    F.col("median_count").cast("double"), F.col("mad").cast("double")))


def running_page_counts(valid: DataFrame) -> DataFrame:
    """Every click numbered within its page in ``(event_ts, src_partition, src_offset)`` order."""
    rows = valid.select("src_partition", "src_offset", "page",
                        F.unix_micros("event_ts").alias("_event_us"))
    scanned = ordered_scan(rows, ["_event_us", "src_partition", "src_offset"], RUNNING_COUNT,
                           group_col="page", out_col="n")
    return scanned.select("src_partition", "src_offset", "page", "n")


def longest_page_silence(valid: DataFrame) -> DataFrame:
    """Per page, the longest stretch between neighbouring distinct click times.

    Distinct (page, event time) pairs are formed by an aggregate, then each
    time is paired with the previous one of its page by the ordered scan; the
    longest gap per page wins, ties to the earliest gap.
    """
    times = valid.select("page", F.unix_micros("event_ts").alias("_t")).distinct()
    paired = ordered_scan(times, ["_t"], PREVIOUS, group_col="page", value_col="_t", out_col="_prev")
    gap_us = F.col("_t") - F.col("_prev")
    best = F.max(F.struct(gap_us.alias("gap"), (-F.col("_prev")).alias("neg_start"), F.col("_t").alias("end")))
    return (paired.where(F.col("_prev").isNotNull())
            .groupBy("page").agg(best.alias("_b"))
            .select("page",
                    F.floor(F.col("_b.gap") / 1000).cast("bigint").alias("gap_ms"),
                    F.timestamp_micros(-F.col("_b.neg_start")).alias("gap_start"),
                    F.timestamp_micros(F.col("_b.end")).alias("gap_end")))
