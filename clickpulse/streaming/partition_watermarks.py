"""The click count job with a watermark of its own for every topic partition.

A window is closed once every partition that still has messages has shown a
click that much later than the window's end.  A partition that lags behind
therefore holds its windows open, and one that has ended holds nothing back.

Whether a click is late follows from the message that closed its window, and
that message from the first click of each partition past each window's end.
These are few, one per window and partition at most, and are kept in a merged
table, so a batch is counted by plain aggregations however its clicks are spread
over pages, partitions and tasks, and without holding any click back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.numeric import floor_div
from clickpulse.operators.decode import decode_clicks
from clickpulse.operators.lateness import WATERMARK_DELAY_MS, WINDOW_MS
from clickpulse.operators.metrics import observe_stages
from clickpulse.streaming.click_count import (STAGE_METRICS, ClickCountPaths, TopicSource, archive_writer, run_branches,
                                              with_statistics_message)
from clickpulse.streaming.upsert import ADD, LEAST, merge_batch, read_batches, read_keyed_table, write_attempt

_WINDOW = ["window_start", "window_end"]
_LENGTH = WINDOW_MS * 1000


def _arrival() -> Column:
    """A message's place in the order of arrival."""
    return F.struct("log_ts", "src_partition", "src_offset")


def partition_ends(topic: DataFrame) -> DataFrame:
    """The last message of each partition of a topic that gets no more: src_partition and ``ended``."""
    named = topic.select("log_ts", F.col("msg_partition").alias("src_partition"), F.col("msg_offset").alias("src_offset"))
    return named.groupBy("src_partition").agg(F.max(_arrival()).alias("ended"))


def first_past(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per partition and window, the first click whose event time takes the partition's watermark past the window.

    Only the last window that a click passes is listed; it passes all earlier ones too.
    """
    passed = (floor_div(F.unix_micros("event_ts") - (delay_ms - 1) * 1000, _LENGTH) - 1) * _LENGTH
    return (valid.groupBy("src_partition", F.timestamp_micros(passed).alias("window_start"))
            .agg(F.min(_arrival()).alias("first")))


def closings(windows: DataFrame, past: DataFrame, ends: DataFrame) -> DataFrame:
    """``window_start`` and ``closed``, the message that closed the window (null if it is still open).

    ``past`` is the table of :func:`first_past` so far.  The rows compared are one
    per window and partition, whose number follows from time, not from traffic.
    """
    asked = (windows.select("window_start").distinct()
             .crossJoin(F.broadcast(ends.agg(F.collect_list(F.struct("src_partition", "ended")).alias("ends"))))
             .select("window_start", F.inline("ends")))
    later = Window.partitionBy("src_partition").orderBy(F.desc("window_start")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = (asked.withColumn("asked", F.lit(True)).unionByName(past, allowMissingColumns=True)
               .withColumn("first", F.min("first").over(later)).where("asked"))
    passed = F.least("first", "ended")
    return reached.groupBy("window_start").agg(F.when(F.bool_and(passed.isNotNull()), F.max(passed)).alias("closed"))


def run_partition_watermark_job(source: TopicSource, ends: DataFrame, paths: ClickCountPaths, live: bool = False) -> list:
    """Count clicks per window and page, keep late ones apart, and publish each window once it is closed.

    ``ends`` is :func:`partition_ends`, or its partitions with null for those that
    go on.  Batches must follow each other in the order of arrival; their sizes
    and the order inside them play no part.  The archive is that of the click count
    job.  Invalid messages are set apart with each batch, so that the topic isn't
    decoded once more for them; :func:`read_quarantine` reads them.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        spark, messages = batch.sparkSession, batch.persist()
        valid = messages.where(F.col("error").isNull()).drop("error", "payload")
        try:
            write_attempt(messages.where(F.col("error").isNotNull()).select("src_partition", "src_offset", "log_ts", "error", "payload"),
                          f"{paths.quarantine}/batch={batch_id}")
            merge_batch(first_past(valid), batch_id, f"{paths.root}/past", ["src_partition", "window_start"], ["first"], LEAST)
            past = read_keyed_table(spark, f"{paths.root}/past", before=batch_id + 1)
            clicks = valid.withColumns({name: F.timestamp_micros(floor_div(F.unix_micros("event_ts"), _LENGTH) * _LENGTH + more)
                                        for name, more in zip(_WINDOW, (0, _LENGTH))})
            clicks = (clicks.join(closings(clicks, past, ends), "window_start", "left")
                      .withColumn("late", F.coalesce(_arrival() > F.col("closed"), F.lit(False))))
            write_attempt(clicks.where("late").drop("late", "closed"), f"{paths.root}/late/batch={batch_id}")
            counts = clicks.groupBy(*_WINDOW, "page").agg(F.count_if(~F.col("late")).alias("click_count"),
                                                          F.count_if("late").alias("late_clicks"))
            merge_batch(counts, batch_id, f"{paths.root}/counts", [*_WINDOW, "page"], ["click_count", "late_clicks"], ADD)
            span = messages.agg(F.min(_arrival()).alias("first"), F.max(_arrival()).alias("last"))
            counted = read_keyed_table(spark, f"{paths.root}/counts", before=batch_id + 1)
            closed = (closings(counted, past, ends).crossJoin(F.broadcast(span))
                      .where("closed BETWEEN first AND last").select("window_start"))
            write_attempt(with_statistics_message(counted.where("click_count > 0").join(closed, "window_start")),
                          f"{paths.statistics}/batch={batch_id}")
        finally:
            messages.unpersist()

    decoded = observe_stages(decode_clicks(source("statistics"), keep=("log_ts", "payload")), STAGE_METRICS)
    decoded = decoded.withColumn("payload", F.when(F.col("error").isNotNull(), F.col("payload")))  # no other is needed again
    return run_branches([("statistics", decoded.writeStream.foreachBatch(count)), archive_writer(source, paths)], paths, live)


def read_counts(spark: SparkSession, paths: ClickCountPaths) -> DataFrame:
    """Clicks per window and page: those counted in time, and those that came late."""
    return read_keyed_table(spark, f"{paths.root}/counts")


def read_late_clicks(spark: SparkSession, paths: ClickCountPaths) -> DataFrame:
    return read_batches(spark, f"{paths.root}/late")


def read_quarantine(spark: SparkSession, paths: ClickCountPaths) -> DataFrame:
    """Invalid messages: position, arrival time, reason and the original bytes."""
    return read_batches(spark, paths.quarantine)


def read_published(spark: SparkSession, paths: ClickCountPaths) -> DataFrame:
    return read_batches(spark, paths.statistics)
