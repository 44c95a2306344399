"""Traffic of catalog pages: over all spellings of a path, and for each version of a page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import plain_path

_HOUR_US = 3_600_000_000


def catalog_page_traffic(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicks per catalog page: ``page_id, path, exact_clicks, variant_clicks, variants``.

    A clicked page belongs to the row with exactly its path, else to one with the
    same plain path (see :func:`plain_path`), and to the least ``page_id`` if there
    are several.  ``variants`` counts the different spellings found by plain path.

    Clicks are counted per page text before anything is joined, so the joins see
    each text once, and each text goes to one page at most.
    """
    texts = valid.groupBy("page").agg(F.count(F.lit(1)).alias("clicks"))
    exact = catalog.groupBy(F.col("path").alias("page")).agg(F.min("page_id").alias("exact_id"))
    plain = catalog.groupBy(plain_path(F.col("path")).alias("plain")).agg(F.min("page_id").alias("plain_id"))
    is_exact = F.col("exact_id").isNotNull()
    owned = (texts.join(exact, "page", "left").withColumn("plain", plain_path(F.col("page"))).join(plain, "plain", "left")
             .groupBy(F.coalesce("exact_id", "plain_id").alias("page_id"))
             .agg(F.sum(F.when(is_exact, F.col("clicks"))).alias("exact_clicks"),
                  F.sum(F.when(~is_exact, F.col("clicks"))).alias("variant_clicks"), F.count_if(~is_exact).alias("variants")))
    return (catalog.select("page_id", "path").join(owned, "page_id", "left")
            .na.fill(0, ["exact_clicks", "variant_clicks", "variants"]))


def version_traffic(clicks: DataFrame, versions: DataFrame) -> DataFrame:
    """Clicks that each version of a page got while it was valid, in total and per hour.

    ``clicks`` has ``page`` and ``true_ts``, ``versions`` the rows of
    :func:`clickpulse.operators.catalog.catalog_versions`.  ``clicks_per_hour``
    counts the hours for which the version was valid between the first and the
    last of all clicks, and is null where there are none.

    Clicks are read once: those of no version are kept in a group of their own,
    as the first or last click may be among them.  Spark broadcasts the versions
    where they are small and splits frequent pages where not.
    """
    versions = versions.checkpoint()  # read twice below
    spans = versions.select("page_id", "version", F.col("path").alias("page"), "valid_from", "valid_to")
    valid = ((clicks["page"] == spans["page"]) & (spans["valid_from"].isNull() | (spans["valid_from"] <= clicks["true_ts"]))
             & (spans["valid_to"].isNull() | (clicks["true_ts"] < spans["valid_to"])))
    counted = (clicks.join(spans, valid, "left").groupBy("page_id", "version")
               .agg(F.count(F.lit(1)).alias("clicks"), F.min("true_ts").alias("first"), F.max("true_ts").alias("last"))).checkpoint()
    period = counted.agg(F.min("first").alias("first"), F.max("last").alias("last"))  # one row
    overlap = (F.unix_micros(F.least("valid_to", "last")) - F.unix_micros(F.greatest("valid_from", "first"))) / _HOUR_US
    return (versions.join(counted.select("page_id", "version", "clicks"), ["page_id", "version"], "left").na.fill(0, ["clicks"])
            .crossJoin(F.broadcast(period))
            .select("page_id", "version", "path", "valid_from", "valid_to", "clicks",
                    F.when(F.col("last").isNotNull() & (overlap > 0), F.col("clicks") / overlap).alias("clicks_per_hour")))
