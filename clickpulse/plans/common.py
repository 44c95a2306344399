"""Inputs shared by the assembled queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators.decode import decode_clicks, valid_clicks
from clickpulse.operators.windows import window_counts
from clickpulse.sources.topic import read_topic
from clickpulse.tables import read_table


def topic(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic, spread over the cores when the scan is thin."""
    return read_topic(spark, folder)


def decoded(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message of the landed topic decoded, with ``keep`` envelope columns."""
    return decode_clicks(read_topic(spark, folder), keep=keep)


def clicks(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid clicks of the landed topic; producer retries count each time."""
    return valid_clicks(read_topic(spark, folder), keep=keep)


def table(spark: SparkSession, folder: str, name: str, spread_by: tuple[str, ...] = ()) -> DataFrame:
    """One landed table, optionally spread on a unique key."""
    return read_table(spark, folder, name, spread_by=spread_by)


def click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page per 15-second event-time window."""
    return window_counts(clicks(spark, folder))
