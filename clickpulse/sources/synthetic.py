"""Deterministic clicks of any size, for load tests and recovery drills.

Row ``i`` has page number ``i mod len(pages)``, event time
``(i div len(pages)) * step_ms`` after ``start_ms`` and sequence number
``i``; with six pages and a 15 ms step every closed 15-second window holds
exactly 1,000 clicks per page, so any loss or duplicate shows.  Rows come
from ``spark.range`` (or the rate source for a stream): nothing is
generated on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages of the generated clicks, in generation order.
DEFAULT_PAGES = ("/help", "/index", "/shop", "/jobs", "/about", "/news")
#: Event-time step between two rounds of clicks over all pages.
STEP_MS = 15


def _clicks_from_ids(ids: DataFrame, id_col: str, pages, step_ms: int, start_ms: int) -> DataFrame:
    page_array = F.array(*[F.lit(p) for p in pages])
    n = len(pages)
    i = F.col(id_col)
    return ids.select(
        F.timestamp_millis(F.lit(start_ms) + (i / n).cast("bigint") * step_ms).alias("event_ts"),
        F.element_at(page_array, (i % n + 1).cast("int")).alias("page"),
        i.cast("bigint").alias("seq"))


def synthetic_clicks(spark: SparkSession, rows: int, pages=DEFAULT_PAGES, step_ms: int = STEP_MS,
                     start_ms: int = 0, partitions: int | None = None) -> DataFrame:
    """``event_ts, page, seq`` for ``rows`` generated clicks."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    return _clicks_from_ids(ids, "id", pages, step_ms, start_ms)


def synthetic_click_stream(spark: SparkSession, rows_per_batch: int, pages=DEFAULT_PAGES,
                           step_ms: int = STEP_MS, start_ms: int = 0) -> DataFrame:
    """The same clicks as an unbounded stream (rate source, fixed rows per micro-batch)."""
    ids = (spark.readStream.format("rate-micro-batch")
           .option("rowsPerBatch", str(rows_per_batch)).load())
    return _clicks_from_ids(ids, "value", pages, step_ms, start_ms)
