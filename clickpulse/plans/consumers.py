"""Consumer group queries over the commit log and the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import consumers
from clickpulse.plans.common import table, topic
from clickpulse.tables import OFFSET_COMMITS


def consumer_group_resume(spark: SparkSession, folder: str,
                          group_id: str = consumers.DEFAULT_GROUP) -> DataFrame:
    """Messages the consumer group has not consumed yet (at or past its committed offsets)."""
    return consumers.unconsumed_messages(topic(spark, folder), table(spark, folder, OFFSET_COMMITS),
                                         group_id)


def consumer_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Position, log end and unread messages per consumer group and partition."""
    return consumers.consumer_lag(topic(spark, folder), table(spark, folder, OFFSET_COMMITS))


def consumer_lag_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Log end and unread messages at every commit of every consumer group."""
    return consumers.lag_at_commits(topic(spark, folder), table(spark, folder, OFFSET_COMMITS))


def offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards."""
    return consumers.offset_rewinds(table(spark, folder, OFFSET_COMMITS))
