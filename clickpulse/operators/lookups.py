"""Enrichment of clicks from the lookup databases.

Lookups are joins, not per-row requests: the dimension table is read once
per query (or per micro-batch in a stream) and joined on its key.  A key that
occurs twice in a dimension fails the job instead of multiplying clicks; the
check runs inside the plan, over the aggregated dimension.  Spark chooses the
join: adaptive execution broadcasts a dimension once it has measured that its
bytes are below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyLookupError(RuntimeError):
    """A scalar lookup query returned no row."""


def unique_by(dim: DataFrame, key: str, columns: list[str], what: str) -> DataFrame:
    """``dim`` reduced to ``key`` + ``columns``, failing the query if ``key`` repeats.

    Null keys never match a join and are dropped.  The repeated-key check is
    a ``raise_error`` on the join key itself, so it cannot be pruned away.
    """
    grouped = (dim.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in columns]))
    checked_key = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.concat(F.lit(f"{what}: key occurs more than once: "), F.col(key).cast("string"))),
    ).otherwise(F.col(key))
    return grouped.select(checked_key.alias(key), *columns)


def keyed_lookup(clicks: DataFrame, catalog: DataFrame,
                 columns=("page_id", "section_id", "title")) -> DataFrame:
    """Each click with the catalog row whose ``path`` equals its page byte for byte.

    Every click is kept exactly once; the columns are null when no row matches.
    """
    dim = unique_by(catalog, "path", list(columns), "page catalog path")
    return clicks.join(dim.withColumnRenamed("path", "page"), "page", "left")


def chained_lookup(clicks: DataFrame, catalog: DataFrame, sections: DataFrame,
                   section_columns=("section_name", "owner_team")) -> DataFrame:
    """Page -> catalog section, then section -> its row in the section table.

    Two left joins; the second is keyed on the first one's answer.
    """
    with_section = keyed_lookup(clicks, catalog, columns=("section_id",))
    dim = unique_by(sections, "section_id", list(section_columns), "section id")
    return with_section.join(dim, "section_id", "left")


def scalar_value(query_result: DataFrame) -> str:
    """First row's first column of a lookup query, as text; fails on an empty result.

    The query runs once, not once per click; its single value is then a
    literal of the plan.
    """
    first = query_result.select(F.col(query_result.columns[0]).cast("string")).limit(1).collect()
    if not first:
        raise EmptyLookupError("lookup query returned no row")
    return first[0][0]


def scalar_lookup(clicks: DataFrame, query_result: DataFrame, out_col: str = "result") -> DataFrame:
    """Attach the lookup query's single value to every click."""
    return clicks.withColumn(out_col, F.lit(scalar_value(query_result)).cast("string"))


def smallest_live_path(catalog: DataFrame) -> DataFrame:
    """The default scalar query: least path (binary order) among live pages; no row without a live page."""
    return catalog.where(F.col("is_live")).agg(F.min("path").alias("path")).where(F.col("path").isNotNull())


def live_pages(catalog: DataFrame) -> DataFrame:
    """The catalog query of live pages: ``page_id, path, section_id``."""
    return catalog.where(F.col("is_live")).select("page_id", "path", "section_id")


def section_window_counts(clicks: DataFrame, catalog: DataFrame,
                          duration: str = "15 seconds") -> DataFrame:
    """Clicks per (window, section) for clicks whose page has a catalog section.

    Clicks are first counted per (window, page), which collapses hot pages
    before the join; the join then sees one row per window and page.
    """
    from clickpulse.operators.windows import window_counts

    per_page = window_counts(clicks, duration=duration)
    with_section = keyed_lookup(per_page, catalog, columns=("section_id",))
    return (with_section.where(F.col("section_id").isNotNull())
            .groupBy("window_start", "window_end", "section_id")
            .agg(F.sum("click_count").cast("bigint").alias("click_count")))
