"""The streaming lookup job: click page -> catalog section -> section name, printed.

Each micro-batch of clicks is joined to the lookup tables (stream-static
left joins), so the tables are read once per batch, not once per click, and
a change in a table is picked up by the next batch.  Each batch writes its
rows and their printed lines into a new attempt folder under its batch id;
readers take one complete attempt per batch, so a restart neither loses nor
repeats output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.decode import decode_clicks
from clickpulse.operators.lookups import chained_lookup
from clickpulse.streaming.runner import run_to_end, start
from clickpulse.streaming.upsert import read_batches, write_attempt


def lookup_results(clicks: DataFrame, catalog: DataFrame, sections: DataFrame) -> DataFrame:
    """``src_partition, src_offset, page, result`` with result the section name (or null)."""
    enriched = chained_lookup(clicks, catalog, sections, section_columns=("section_name",))
    return enriched.select("src_partition", "src_offset", "page", F.col("section_name").alias("result"))


def printed(results: DataFrame) -> DataFrame:
    """One printed line per result: ``page -> result``, line breaks in them written as ``\\n`` and ``\\r``."""
    line = F.concat_ws(" -> ", F.col("page"), F.coalesce(F.col("result"), F.lit("null")))
    for character, written in (("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(character), F.lit(written))
    return results.select(line.alias("line"))


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """The rows the job wrote."""
    return read_batches(spark, f"{output}/rows")


def run_lookup_job(topic_stream: DataFrame, catalog: Callable[[], DataFrame],
                   sections: Callable[[], DataFrame], output: str, checkpoint: str,
                   live: bool = False) -> StreamingQuery:
    """Enrich every valid click; ``catalog()`` and ``sections()`` read the lookup tables.

    With ``live`` the query runs until stopped, else to the end of the input.
    """
    valid = decode_clicks(topic_stream).where(F.col("error").isNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        results = lookup_results(batch, catalog(), sections()).persist()
        try:
            write_attempt(printed(results), f"{output}/lines/batch={batch_id}", fmt="text")
            write_attempt(results, f"{output}/rows/batch={batch_id}")
        finally:
            results.unpersist()

    writer = valid.writeStream.foreachBatch(write_batch)
    return start(writer, checkpoint, live=True) if live else run_to_end(writer, checkpoint)
