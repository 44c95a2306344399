"""Reading the landed tables of one deployment from a folder.

A deployment lands each table as ``<folder>/<name>.parquet``: the click topic,
the consumer commit log, the text feed, copies of the two lookup databases, and
the click archive and statistics topic that earlier runs wrote.  Reads are plain Parquet scans, so filters and column selections
reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import require_utc

CLICK_TOPIC = "click_topic"
OFFSET_COMMITS = "offset_commits"
TEXT_LINES = "text_lines"
PAGE_CATALOG = "page_catalog"
SITE_SECTIONS = "site_sections"
CATALOG_CHANGES = "catalog_changes"
CLICK_ARCHIVE = "click_archive"
STATISTICS_TOPIC = "statistics_topic"


def table_path(folder: str, name: str) -> str:
    """Path of a landed table in a deployment folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               spread_by: tuple[str, ...] = ()) -> DataFrame:
    """Batch read of one landed table.

    With ``spread_by`` (a unique key of the table), a scan that yields fewer
    splits than the cluster has cores (a small file, or one written as a
    single row group) is hash-partitioned on that key over
    ``defaultParallelism`` partitions, so that the per-row work after it
    (payload decoding, tokenizing) uses every core.  Hashing a unique key
    spreads evenly and repeats exactly on a retry, without the sort a
    round-robin split needs for that.  Large inputs already scan in many
    splits and are left alone.
    """
    require_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    return spread_thin_scan(df, spread_by) if spread_by else df


def spread_thin_scan(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Hash-partition a scan with fewer splits than cores on a unique key."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *key)
    return df
