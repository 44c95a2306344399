"""Event time against arrival time: watermarks, late clicks, disorder and delays.

The click count job's watermark is the highest event time seen minus a
bounded out-of-orderness (200 ms).  A window closes when the watermark
reaches its last millisecond; clicks that arrive for a closed window are
dropped silently.  These queries replay that rule over the landed topic in
arrival order, to audit what a stream dropped and to choose the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.numeric import floor_div
from clickpulse.operators.offset_scan import with_max_before
from clickpulse.operators.scan import MAX_BEFORE, ordered_scan

#: Bounded out-of-orderness of the click count job, in milliseconds.
WATERMARK_DELAY_MS = 200
#: Window length of the click count job, in milliseconds.
WINDOW_MS = 15_000

_ARRIVAL_ORDER = ["log_ts", "src_partition", "src_offset"]


def late_clicks(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                window_ms: int = WINDOW_MS) -> DataFrame:
    """Valid clicks a watermark of ``delay_ms`` would drop from tumbling windows.

    Clicks are taken in arrival order ``(log_ts, src_partition, src_offset)``;
    a click's watermark is the greatest event time of the valid clicks before
    it, minus the delay.  It is late when its window's last millisecond is at
    or before that watermark.  The running maximum over the whole topic is an
    ordered scan over range slices, so no task holds more than one slice.
    """
    rows = valid.select("src_partition", "src_offset", "page", "event_ts", "log_ts",
                        F.unix_micros("event_ts").alias("_event_us"))
    scanned = ordered_scan(rows, _ARRIVAL_ORDER, MAX_BEFORE, value_col="_event_us",
                           out_col="_max_before_us")
    window_us = window_ms * 1000
    window_start_us = floor_div(F.col("_event_us"), window_us) * window_us
    watermark_us = F.col("_max_before_us") - delay_ms * 1000
    return (scanned
            .where(window_start_us + window_us - 1000 <= watermark_us)
            .select("src_partition", "src_offset", "page", "event_ts",
                    F.timestamp_micros(window_start_us).alias("window_start"),
                    F.timestamp_micros(watermark_us).alias("watermark_ts")))


def watermark_trace(decoded: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per arrival minute: messages and the watermark reached by the minute's end.

    Each minute contributes its message count and its greatest valid event
    time; the running maximum then runs over the per-minute table, whose size
    is set by the time span (one row per minute), not by the traffic.
    """
    per_minute = decoded.groupBy(F.date_trunc("minute", "log_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.when(F.col("error").isNull(), F.col("event_ts"))).alias("_max_event_ts"),
    )
    upto = Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select(
        "minute_start", "messages",
        (F.max("_max_event_ts").over(upto) - F.expr(f"INTERVAL {delay_ms} MILLISECONDS"))
        .alias("watermark_ts"))


def disorder_by_partition(valid: DataFrame) -> DataFrame:
    """Per topic partition: valid clicks, those behind an earlier click's event time, and the share.

    The running maximum follows offsets, so it runs in bounded offset buckets.
    """
    rows = valid.select("src_partition", "src_offset", F.unix_micros("event_ts").alias("_event_us"))
    scanned = with_max_before(rows, "src_partition", "src_offset", "_event_us", out_col="_max_before_us")
    return (scanned.groupBy(F.col("src_partition").alias("msg_partition"))
            .agg(F.count(F.lit(1)).alias("valid"),
                 F.count_if(F.col("_event_us") < F.col("_max_before_us")).alias("out_of_order"))
            .withColumn("share", F.col("out_of_order") / F.col("valid")))


def partition_watermarks(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per partition event-time progress and which partitions hold a min-watermark back."""
    per_partition = valid.groupBy(F.col("src_partition").alias("msg_partition")).agg(
        F.count(F.lit(1)).alias("valid"), F.max("event_ts").alias("max_event_ts"))
    # One row per topic partition: a global window over it is tiny.
    everywhere = Window.partitionBy()
    return per_partition.select(
        "msg_partition", "valid", "max_event_ts",
        (F.col("max_event_ts") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS")).alias("watermark_ts"),
        ((F.unix_micros(F.max("max_event_ts").over(everywhere)) - F.unix_micros("max_event_ts"))
         / 1000).cast("bigint").alias("behind_ms"),
        (F.col("max_event_ts") == F.min("max_event_ts").over(everywhere)).alias("slowest"))


def arrival_delay_stats(valid_with_log_ts: DataFrame, quantiles=(0.5, 0.99),
                        threshold_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per partition: count, min, max, p50, p99 of arrival delay in ms, and delays over the threshold.

    Delay is ``floor((log_ts - event_ts) / 1 ms)``.  Quantile q is the
    smallest delay d with at least ``ceil(q n)`` delays at most d.  It is
    exact: delays are counted per (partition, delay) — a table bounded by the
    range of delays, not by traffic — and the cumulative counts pick the value.
    """
    delays = valid_with_log_ts.select(
        F.col("src_partition").alias("msg_partition"),
        floor_div(F.unix_micros("log_ts") - F.unix_micros("event_ts"), 1000).alias("delay_ms"))
    hist = delays.groupBy("msg_partition", "delay_ms").agg(F.count(F.lit(1)).alias("k"))
    upto = Window.partitionBy("msg_partition").orderBy("delay_ms").rowsBetween(
        Window.unboundedPreceding, 0)
    total = Window.partitionBy("msg_partition")
    cum = hist.select("msg_partition", "delay_ms", "k",
                      F.sum("k").over(upto).alias("cum"), F.sum("k").over(total).alias("n"))
    names = {0.5: "p50_delay_ms", 0.99: "p99_delay_ms"}
    aggs = [F.first("n").alias("n"),
            F.min("delay_ms").alias("min_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms")]
    for q in quantiles:
        rank = F.ceil(F.lit(q) * F.col("n"))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("delay_ms"))).alias(names.get(q, f"p{q}")))
    aggs.append(F.sum(F.when(F.col("delay_ms") > threshold_ms, F.col("k")).otherwise(0))
                .alias(f"over_{threshold_ms}ms"))
    return cum.groupBy("msg_partition").agg(*aggs).select(
        "msg_partition", F.col("n").cast("bigint").alias("n"), "min_delay_ms", "max_delay_ms",
        *[names.get(q, f"p{q}") for q in quantiles],
        F.col(f"over_{threshold_ms}ms").cast("bigint"))
