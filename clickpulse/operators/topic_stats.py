"""Health of the landed topic: partitions, offsets, intake rates and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.offset_scan import with_previous_offset


def partition_summary(topic: DataFrame) -> DataFrame:
    """Per topic partition: size, offset and arrival ranges, null payloads, keyed messages."""
    return topic.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("log_ts").alias("first_log_ts"),
        F.max("log_ts").alias("last_log_ts"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.count_if(F.col("msg_key").isNotNull()).alias("keyed"),
    )


def offset_gaps(topic: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between a partition's lowest and highest offset.

    Each offset is compared with the previous present offset of its
    partition.  A partition holds a large share of the topic, so the
    neighbour lookup runs in bounded offset buckets rather than in one
    window per partition.
    """
    offsets = topic.select("msg_partition", "msg_offset")
    with_prev = with_previous_offset(offsets, "msg_partition", "msg_offset")
    return (with_prev.where(F.col("prev_offset") < F.col("msg_offset") - 1)
            .select("msg_partition",
                    (F.col("prev_offset") + 1).alias("gap_first"),
                    (F.col("msg_offset") - 1).alias("gap_last"),
                    (F.col("msg_offset") - F.col("prev_offset") - 1).alias("missing")))


def intake_per_period(decoded: DataFrame, unit: str, start_col: str,
                      valid_col: str = "valid", rejected_col: str | None = None) -> DataFrame:
    """Messages and valid clicks per epoch-aligned ``unit`` of arrival time ``log_ts``."""
    is_valid = F.col("error").isNull()
    aggs = [F.count(F.lit(1)).alias("messages")]
    if valid_col:
        aggs.append(F.count_if(is_valid).alias(valid_col))
    if rejected_col:
        aggs.append(F.count_if(~is_valid).alias(rejected_col))
    return decoded.groupBy(F.date_trunc(unit, "log_ts").alias(start_col)).agg(*aggs)


def ingest_rate_per_second(decoded: DataFrame) -> DataFrame:
    """Messages and valid clicks arriving in each whole second of ``log_ts``."""
    return intake_per_period(decoded, "second", "second_start")


def reject_rate_by_hour(decoded: DataFrame) -> DataFrame:
    """Messages, rejected messages and their share per arrival hour."""
    counts = intake_per_period(decoded, "hour", "hour_start", valid_col="", rejected_col="rejected")
    return counts.withColumn("reject_share", F.col("rejected") / F.col("messages"))


def retry_duplicates(valid_with_payload: DataFrame) -> DataFrame:
    """Valid messages whose payload bytes repeat an earlier message, with that first copy.

    The payload groups are found with an aggregate (partial before the
    shuffle), and only groups of two or more are joined back: a payload sent
    many times is one row of the group table, and the adaptive skew-join
    splits its side of the join when it is hot.
    """
    msgs = valid_with_payload.select("src_partition", "src_offset", "page", "payload")
    groups = (msgs.groupBy("payload")
              .agg(F.count(F.lit(1)).alias("_copies"),
                   F.min(F.struct("src_partition", "src_offset")).alias("_first"))
              .where(F.col("_copies") > 1)
              .select("payload", "_first"))
    return (msgs.join(groups, "payload")
            .where((F.col("src_partition") != F.col("_first.src_partition"))
                   | (F.col("src_offset") != F.col("_first.src_offset")))
            .select("src_partition", "src_offset",
                    F.col("_first.src_partition").alias("first_partition"),
                    F.col("_first.src_offset").alias("first_offset"),
                    "page"))
