"""Lookup, catalog and section queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import catalog as cat
from clickpulse.operators import lookups as lk
from clickpulse.operators import page_stats, page_traffic, sections
from clickpulse.operators.archive import repaired_times
from clickpulse.plans.common import clicks, table
from clickpulse.session import work_path
from clickpulse.sources.catalog import catalog_changes_stream
from clickpulse.sources.jdbc import (LIVE_PAGES_QUERY, Database, partitioned_table_options,
                                     query_options, read_jdbc)
from clickpulse.streaming.catalog_sync import CATALOG_COLUMNS, run_catalog_sync
from clickpulse.streaming.upsert import read_keyed_table
from clickpulse.tables import CATALOG_CHANGES, PAGE_CATALOG, SITE_SECTIONS


#: Spark takes the least path, as databases order text by their own collations.
LIVE_PATHS_QUERY = "SELECT path, is_live FROM page_catalog WHERE is_live"


def lookup_table(spark: SparkSession, folder: str, name: str, database: Database | None = None) -> DataFrame:
    """A lookup table from its database (caller's profile, query timeout) or its landed copy."""
    if database is None:
        return table(spark, folder, name)
    return read_jdbc(spark, query_options(database, f"SELECT * FROM {name}"))


def scalar_lookup(spark: SparkSession, folder: str, database: Database | None = None) -> DataFrame:
    """Every click with the least live path of the page catalog (queried once)."""
    catalog = table(spark, folder, PAGE_CATALOG) if database is None else \
        read_jdbc(spark, query_options(database, LIVE_PATHS_QUERY))
    return lk.scalar_lookup(clicks(spark, folder), lk.smallest_live_path(catalog)).select("src_partition", "src_offset", "result")


def keyed_lookup(spark: SparkSession, folder: str, database: Database | None = None) -> DataFrame:
    """Every valid click with its page's catalog row (nulls when the path is unknown)."""
    catalog = lookup_table(spark, folder, PAGE_CATALOG, database)
    return lk.keyed_lookup(clicks(spark, folder), catalog).select(
        "src_partition", "src_offset", "page", "page_id", "section_id", "title")


def chained_lookup(spark: SparkSession, folder: str, catalog_db: Database | None = None,
                   sections_db: Database | None = None) -> DataFrame:
    """Every valid click with its catalog section and that section's name and owner."""
    catalog = lookup_table(spark, folder, PAGE_CATALOG, catalog_db)
    sect = lookup_table(spark, folder, SITE_SECTIONS, sections_db)
    return lk.chained_lookup(clicks(spark, folder), catalog, sect).select(
        "src_partition", "src_offset", "page", "section_id", "section_name", "owner_team")


def unknown_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Clicked pages that have no catalog row, with their traffic."""
    return page_stats.unknown_pages(clicks(spark, folder), table(spark, folder, PAGE_CATALOG))


def section_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per catalog section per 15-second window."""
    return lk.section_window_counts(clicks(spark, folder), table(spark, folder, PAGE_CATALOG)).select(
        "window_start", "window_end", "section_id", "click_count")


def catalog_db_scan(spark: SparkSession, folder: str, database: Database | None = None,
                    partitions: int = 8) -> DataFrame:
    """Live pages of the page database: ``page_id, path, section_id``.

    With a ``database`` profile (URL, credentials and driver from the
    caller) the live-pages query runs over JDBC in ``partitions`` parallel
    slices of ``page_id``, each cancelled after the profile's query timeout;
    without one, the landed copy in ``folder`` is read.
    """
    if database is None:
        return lk.live_pages(table(spark, folder, PAGE_CATALOG))
    bounds = read_jdbc(spark, query_options(
        database, "SELECT min(page_id) AS lo, max(page_id) AS hi FROM page_catalog")).first()
    options = partitioned_table_options(database, f"({LIVE_PAGES_QUERY}) live", "page_id",
                                        int(bounds["lo"] or 0), int(bounds["hi"] or 0), partitions)
    return read_jdbc(spark, options).select("page_id", "path", "section_id")


def catalog_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalog after the change capture stream is upserted into it.

    The landed change files are read as a stream; each micro-batch is merged
    into the catalog table (see ``clickpulse.streaming.catalog_sync``), and
    the final table version is returned.
    """
    root = work_path(spark, "catalog_apply_changes")
    run_catalog_sync(catalog_changes_stream(spark, folder), lambda: table(spark, folder, PAGE_CATALOG), f"{root}/change_log",
                     f"{root}/catalog", f"{root}/_checkpoint")
    return read_keyed_table(spark, f"{root}/catalog").select(*CATALOG_COLUMNS)


def page_catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every catalog page with the time it was valid."""
    return cat.catalog_versions(table(spark, folder, PAGE_CATALOG), table(spark, folder, CATALOG_CHANGES))


def catalog_asof_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid click with the page owning its path at the click's event time."""
    return cat.asof_lookup(clicks(spark, folder), table(spark, folder, PAGE_CATALOG),
                           table(spark, folder, CATALOG_CHANGES))


def catalog_page_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of every catalog page, other spellings of its path included."""
    return page_traffic.catalog_page_traffic(clicks(spark, folder), table(spark, folder, PAGE_CATALOG))


def page_version_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of every version of every catalog page while it was valid, by the clicks' real time."""
    return page_traffic.version_traffic(repaired_times(clicks(spark, folder, keep=("log_ts", "ts_is_text"))),
                                        page_catalog_history(spark, folder))


def section_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every section with each of its ancestors and the distance."""
    return sections.section_ancestry(table(spark, folder, SITE_SECTIONS))


def section_rollup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Own and subtree clicks per section (clicks are counted per page before the lookup)."""
    sect = table(spark, folder, SITE_SECTIONS)
    per_page = clicks(spark, folder).groupBy("page").agg(F.count(F.lit(1)).alias("clicks"))
    with_section = lk.keyed_lookup(per_page, table(spark, folder, PAGE_CATALOG), columns=("section_id",))
    known = sect.select("section_id")
    direct = (with_section.join(known, "section_id")
              .groupBy("section_id").agg(F.sum("clicks").cast("bigint").alias("direct_clicks")))
    return sections.section_rollup(direct, sect, sections.section_ancestry(sect))
