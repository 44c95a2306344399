"""Streaming jobs run over a deployment folder to the end of its input.

Each run gets fresh output and checkpoint folders below the shared
checkpoint folder and returns what the job wrote, read back as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.consumers import DEFAULT_GROUP
from clickpulse.operators.decode import decode_clicks
from clickpulse.plans.lookups import lookup_table
from clickpulse.session import work_path
from clickpulse.sources.jdbc import Database
from clickpulse.sources.text import text_lines_stream
from clickpulse.sources.topic import landed_messages, topic_stream
from clickpulse.streaming import click_count as cc
from clickpulse.streaming import heavy_hitters, lookup, offset_histogram, partition_watermarks, word_count
from clickpulse.streaming.runner import run_to_end
from clickpulse.streaming.upsert import read_keyed_table
from clickpulse.tables import CLICK_TOPIC, OFFSET_COMMITS, PAGE_CATALOG, SITE_SECTIONS, read_table

STATISTICS_COLUMNS = ("window_start", "window_end", "page", "click_count")


#: Landed files that one micro-batch takes at most.
FILES_PER_TRIGGER = 1_000
#: Landed messages for each partition of the open windows, whose counts a task holds in memory.
MESSAGES_PER_PARTITION = 1_000_000


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic as a stream of bounded micro-batches, decoded where the files are read."""
    return topic_stream(spark, folder, max_files_per_trigger=FILES_PER_TRIGGER)


def run_click_count(spark: SparkSession, source_folder: str, paths: cc.ClickCountPaths) -> None:
    """All branches of the click count job over the topic files in ``source_folder``.

    The open windows are dealt over the session's shuffle partitions, or more if
    much has landed.  The checkpoint keeps the number that the first start chose.
    """
    setting = "spark.sql.shuffle.partitions"
    partitions, landed = spark.conf.get(setting), landed_messages(spark, source_folder)
    spark.conf.set(setting, str(max(int(partitions), -(-landed // MESSAGES_PER_PARTITION))))
    try:
        cc.run_click_count_job(lambda branch: _topic(spark, source_folder), paths)
    finally:
        spark.conf.set(setting, partitions)


def read_statistics(spark: SparkSession, paths: cc.ClickCountPaths) -> DataFrame:
    """The window statistics the click count job has written."""
    return spark.read.parquet(paths.statistics).select(*STATISTICS_COLUMNS)


def click_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed event-time windows of the whole topic, as the statistics sink holds them."""
    paths = cc.ClickCountPaths(work_path(spark, "click_count_job"))
    run_click_count(spark, folder, paths)
    return read_statistics(spark, paths)


def partition_watermark_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per window and page, in time and late, with a watermark for each topic partition."""
    paths = cc.ClickCountPaths(work_path(spark, "partition_watermark_count_job"))
    partition_watermarks.partition_ends(read_table(spark, folder, CLICK_TOPIC)).write.parquet(f"{paths.root}/ends")
    partition_watermarks.run_partition_watermark_job(
        lambda branch: _topic(spark, folder), spark.read.parquet(f"{paths.root}/ends"), paths)
    return partition_watermarks.read_counts(spark, paths).select(*STATISTICS_COLUMNS, "late_clicks")


def click_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archive of every valid click, written exactly once by event date."""
    paths = cc.ClickCountPaths(work_path(spark, "click_archive_job"))
    cc.run_archive_job(_topic(spark, folder), paths)
    return spark.read.parquet(paths.archive).select(
        "src_partition", "src_offset", "event_ts", "page", "seq", "event_date", "payload")


def click_count_processing_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-time window counts, published as statistics messages once all input is counted."""
    paths = cc.ClickCountPaths(work_path(spark, "click_count_processing_time_job"))
    cc.run_processing_time_job(lambda branch: _topic(spark, folder), paths)
    return published_messages(spark, paths).select(*STATISTICS_COLUMNS)


def published_messages(spark: SparkSession, paths: cc.ClickCountPaths) -> DataFrame:
    """Write the statistics messages of an arrival-time job that has read its input, and read them back."""
    published = f"{paths.root}/messages"
    cc.statistics_messages(spark, paths).write.parquet(published)
    return spark.read.parquet(published)


def group_statistics_job(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Statistics messages by arrival time for the messages that a consumer group hasn't read yet."""
    paths = cc.ClickCountPaths(work_path(spark, "group_statistics_job"))
    cc.run_group_job(lambda branch: _topic(spark, folder), read_table(spark, folder, OFFSET_COMMITS), paths, group)
    return published_messages(spark, paths).select("window_start", "page", "click_count", "msg_key", "payload")


def upsert_window_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch window counts merged (added) into a keyed statistics table."""
    root = work_path(spark, "upsert_window_statistics")
    run_upsert_window_statistics(_topic(spark, folder), f"{root}/statistics", f"{root}/_checkpoint")
    return read_keyed_table(spark, f"{root}/statistics").select(*STATISTICS_COLUMNS)


def run_upsert_window_statistics(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Count each micro-batch per (event-time window, page) and add the counts into ``table``."""
    valid = decode_clicks(stream).where(F.col("error").isNull())
    run_to_end(cc.counted_into_table(valid, table, "event_ts"), checkpoint)


def lookup_job(spark: SparkSession, folder: str, catalog_db: Database | None = None,
               sections_db: Database | None = None) -> DataFrame:
    """Every click with its section name, looked up per micro-batch; printed lines are written too.

    With database profiles, both tables are queried over JDBC (with the
    profiles' query timeout) once per micro-batch; otherwise the landed
    copies are read.
    """
    root = work_path(spark, "lookup_job")
    lookup.run_lookup_job(_topic(spark, folder),
                          lambda: lookup_table(spark, folder, PAGE_CATALOG, catalog_db),
                          lambda: lookup_table(spark, folder, SITE_SECTIONS, sections_db),
                          root, f"{root}/_checkpoint")
    return lookup.read_results(spark, root).select("src_partition", "src_offset", "page", "result")


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over the text stream, carried from batch to batch."""
    root = work_path(spark, "word_count_stream")
    word_count.run_word_count_stream(text_lines_stream(spark, folder, max_files_per_trigger=FILES_PER_TRIGGER), f"{root}/counts", f"{root}/_checkpoint")
    return word_count.read_word_counts(spark, f"{root}/counts").select("line_id", "pos", "word", "n")


def hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per arrival hour and word, kept in a keyed table by a stream."""
    root = work_path(spark, "hourly_word_counts")
    word_count.run_hourly_word_counts(text_lines_stream(spark, folder, max_files_per_trigger=FILES_PER_TRIGGER), f"{root}/counts", f"{root}/_checkpoint")
    return read_keyed_table(spark, f"{root}/counts").select("window_start", "word", "n")


def recent_offset_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The recent-offset histogram kept live over the topic stream; its table at the end of input."""
    root = work_path(spark, "recent_offset_stats_stream")
    valid = decode_clicks(_topic(spark, folder)).where(F.col("error").isNull())
    offset_histogram.run_offset_histogram(valid, f"{root}/stats", f"{root}/_checkpoint")
    return read_keyed_table(spark, f"{root}/stats").select(
        "page", "n_total", "n", "min_seq", "max_seq", "mean_seq", "stddev_seq",
        "p50", "p75", "p95", "p98", "p99", "p999")


def heavy_hitter_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with at least 1% of valid clicks, tracked over the topic stream in bounded state."""
    root = work_path(spark, "heavy_hitter_pages_stream")
    valid = decode_clicks(_topic(spark, folder)).where(F.col("error").isNull()).select("page")
    heavy_hitters.run_heavy_hitters(valid, "page", f"{root}/heavy", f"{root}/_checkpoint")
    return heavy_hitters.read_heavy_hitters(spark, "page", f"{root}/heavy").select("page", F.col("est_count").alias("est_clicks"))
