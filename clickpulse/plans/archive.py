"""Queries and jobs over the click archive, the quarantine and the published statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.wire import decode_statistics_messages
from clickpulse.operators import archive as arc
from clickpulse.operators.decode import quarantine
from clickpulse.plans.common import clicks, table, topic
from clickpulse.session import work_path
from clickpulse.streaming.runner import exists, list_children
from clickpulse.tables import CLICK_ARCHIVE, STATISTICS_TOPIC


def statistics_topic_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid message per window and page of the statistics topic; invalid ones go to a quarantine table."""
    messages = table(spark, folder, STATISTICS_TOPIC)
    (decode_statistics_messages(messages).where("window_start is null").select(*messages.columns)
     .write.parquet(work_path(spark, "statistics_topic_dedup", "quarantine")))
    return arc.first_statistics(messages)


def archive_replay_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts of the click archive beside those published, and how far they differ."""
    return arc.archive_against_statistics(table(spark, folder, CLICK_ARCHIVE),
                                          arc.first_statistics(table(spark, folder, STATISTICS_TOPIC)))


def statistics_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected statistics messages for windows that were missing or counted too low, as they were published."""
    path = work_path(spark, "statistics_backfill_job")
    publish_corrections(arc.statistics_corrections(archive_replay_counts(spark, folder)), path)
    return spark.read.parquet(path)


def publish_corrections(corrections: DataFrame, path: str) -> None:
    """Add statistics messages to a table of corrections, each once however often the job runs.

    Corrections have a table of their own, as readers of the statistics topic keep
    the first message of a window.  A window is corrected again only when its
    count has grown, and the highest count is the one that holds.
    """
    spark = corrections.sparkSession
    if any(name.startswith("part-") for name in list_children(spark, path)):
        published = spark.read.parquet(path).select(*arc.WINDOW_KEY, "click_count")
        corrections = corrections.join(published, [*arc.WINDOW_KEY, "click_count"], "left_anti").select(*corrections.columns)
    corrections.write.mode("append").parquet(path)


def event_time_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid click with its real time, written to an archive by date."""
    path = work_path(spark, "event_time_repair_job")
    repaired = arc.repaired_times(clicks(spark, folder, keep=("log_ts", "ts_is_text")))
    repaired.withColumn("event_date", F.to_date("true_ts")).write.partitionBy("event_date").parquet(path)
    return spark.read.schema(repaired.schema).parquet(path).select(*repaired.columns)


def quarantine_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks recovered from the quarantine of the landed topic, which also go to an archive."""
    root = work_path(spark, "quarantine_replay_job")
    quarantine(topic(spark, folder)).write.parquet(f"{root}/quarantine")
    replay_quarantine(spark, f"{root}/quarantine", f"{root}/archive", f"{root}/rest")
    return arc.recovered_clicks(spark.read.parquet(f"{root}/quarantine"))


def replay_quarantine(spark: SparkSession, quarantine_path: str, archive_path: str, rest_path: str) -> None:
    """Add the recovered clicks of a quarantine table to an archive, and write what is left to ``rest_path``.

    Clicks whose topic position the archive already holds aren't added again,
    so a replay can be repeated.
    """
    quarantined = spark.read.parquet(quarantine_path)
    recovered = arc.recovered_clicks(quarantined)
    quarantined.join(recovered.select(*arc.POSITION), list(arc.POSITION), "left_anti").write.parquet(rest_path)
    if exists(spark, archive_path):
        recovered = recovered.join(spark.read.parquet(archive_path).select(*arc.POSITION), list(arc.POSITION), "left_anti")
    arc.archive_records(recovered).write.mode("append").partitionBy("event_date").parquet(archive_path)
