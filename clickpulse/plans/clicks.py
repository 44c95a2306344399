"""Click counting and per-page analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import forecast, lateness, metrics, page_stats, profiles, sketches
from clickpulse.operators import windows as win
from clickpulse.plans.common import click_counts, clicks, decoded
from clickpulse.session import work_path


def click_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page per 15-second event-time window, nothing dropped."""
    return click_counts(spark, folder)


def processing_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page per 15-second window of arrival time (``log_ts``)."""
    return win.window_counts(clicks(spark, folder, keep=("log_ts",)), time_col="log_ts")


def hourly_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page per UTC hour of event time."""
    return win.window_counts(clicks(spark, folder), duration="1 hour")


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute windows starting every 15 seconds."""
    return win.sliding_counts(clicks(spark, folder))


def dedup_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts after collapsing repeated deliveries of the same click."""
    return win.window_counts(win.distinct_clicks(clicks(spark, folder)))


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page over the whole topic, repeats included."""
    return win.page_counts(clicks(spark, folder))


def page_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page with first and last event time and first arrival."""
    return page_stats.first_last_seen(clicks(spark, folder, keep=("log_ts",)))


def top_pages_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The three most clicked pages of each 15-second window, ranked."""
    return page_stats.top_pages_per_window(click_counts(spark, folder))


def window_count_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's window count with its count one window earlier and the change."""
    return page_stats.window_count_deltas(click_counts(spark, folder))


def peak_window_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's busiest 15-second window (earliest on ties)."""
    return page_stats.peak_window_per_page(click_counts(spark, folder))


def window_count_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Windows more than five MADs away from their page's median count."""
    return page_stats.window_count_outliers(click_counts(spark, folder))


def running_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid click numbered within its page in event-time order."""
    return page_stats.running_page_counts(clicks(spark, folder))


def longest_page_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's longest gap between neighbouring distinct click times."""
    return page_stats.longest_page_silence(clicks(spark, folder))


def recent_offset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence-number statistics of each page's latest 500 clicks, with the all-time count."""
    return metrics.recent_offset_stats(clicks(spark, folder))


def late_click_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks a 200 ms watermark drops, replayed over the topic in arrival order."""
    return lateness.late_clicks(clicks(spark, folder, keep=("log_ts",)))


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per arrival minute and the watermark reached by the minute's end."""
    return lateness.watermark_trace(decoded(spark, folder, keep=("log_ts",)))


def disorder_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, the clicks behind an earlier click's event time, and their share."""
    return lateness.disorder_by_partition(clicks(spark, folder))


def partition_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition event-time progress and which partitions hold the watermark back."""
    return lateness.partition_watermarks(clicks(spark, folder))


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition arrival-delay count, range, median, p99 and count over 200 ms."""
    return lateness.arrival_delay_stats(clicks(spark, folder, keep=("log_ts",)))


def approx_distinct_pages_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pages per event-time hour (HyperLogLog per hour)."""
    return (clicks(spark, folder)
            .groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"))
            .agg(sketches.approx_distinct(F.col("page")).alias("distinct_pages")))


def approx_window_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: number of windows and KLL estimates of the median and p99 window count."""
    p50, p99 = sketches.approx_quantiles_bigint(F.col("click_count"), (0.5, 0.99))
    return (click_counts(spark, folder).groupBy("page")
            .agg(F.count(F.lit(1)).alias("windows"), p50.alias("p50_count"), p99.alias("p99_count")))


def heavy_hitter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with at least 1% of clicks, from a mergeable frequent-items summary."""
    return (sketches.heavy_hitters(clicks(spark, folder).select("page"), "page", share=0.01)
            .withColumnRenamed("est_count", "est_clicks"))


def page_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page for each of the next six arrival hours after the data ends."""
    # Clicks per page and hour are read several times; the topic is read once.
    path = work_path(spark, "page_traffic_forecast")
    forecast.hourly_series(clicks(spark, folder, keep=("log_ts",))).write.parquet(path)
    return forecast.forecast_hourly(spark.read.parquet(path))


def page_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with enough traffic, grouped by the shape of their daily curve."""
    return profiles.cluster_profiles(profiles.daily_profiles(clicks(spark, folder, keep=("log_ts",))))
