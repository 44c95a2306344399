"""Ingest queries: decoding, quarantine, re-encoding and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.wire import (encode_click_payload, encode_statistics_payload,
                                       statistics_message_key)
from clickpulse.operators import decode as dec
from clickpulse.operators import metrics, topic_stats
from clickpulse.plans.common import click_counts, clicks, decoded, topic
from clickpulse.session import work_path


def decode_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a typed click or a rejection reason."""
    return decoded(spark, folder)


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid messages with their position, arrival time, reason and original bytes.

    The quarantine is written as a table below the shared checkpoint folder
    and returned from there.
    """
    path = work_path(spark, "payload_quarantine")
    dec.quarantine(topic(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid messages per rejection reason."""
    return dec.reject_reason_counts(topic(spark, folder))


def encode_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks written back as wire payloads."""
    return clicks(spark, folder).select(
        "src_partition", "src_offset",
        encode_click_payload(F.col("event_ts"), F.col("page"), F.col("seq")).alias("payload"))


def encode_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Window statistics as statistics-topic messages with a deterministic key."""
    counts = click_counts(spark, folder)
    return counts.select(
        "window_start", "page",
        statistics_message_key(F.col("window_start"), F.col("page")).alias("msg_key"),
        encode_statistics_payload(F.col("window_start"), F.col("window_end"), F.col("page"),
                                  F.col("click_count")).alias("payload"))


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages repeating an earlier message's bytes, pointed at the first copy."""
    return topic_stats.retry_duplicates(clicks(spark, folder, keep=("payload",)))


def stage_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read / valid / rejected counters observed while the decoded clicks are landed.

    The decoded rows pass through unchanged to a Parquet table in the shared
    folder; the counters ride along as observed metrics of that write.
    """
    observation = Observation("stage_record_counts")
    observed = metrics.observe_stages(decoded(spark, folder), observation)
    observed.write.parquet(work_path(spark, "stage_record_counts"))
    return metrics.stage_rows(spark, observation.get)


def ingest_rate_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and valid clicks per arrival second."""
    return topic_stats.ingest_rate_per_second(decoded(spark, folder, keep=("log_ts",)))


def reject_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, rejections and the rejected share per arrival hour."""
    return topic_stats.reject_rate_by_hour(decoded(spark, folder, keep=("log_ts",)))


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition size, offset and arrival ranges, null payloads and keyed messages."""
    return topic_stats.partition_summary(topic(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets missing inside each partition."""
    return topic_stats.offset_gaps(topic(spark, folder))
