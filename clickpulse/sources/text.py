"""The text feed of the word count, as a table or a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import require_utc

from clickpulse.schemas import TEXT_LINES_SCHEMA
from clickpulse.tables import TEXT_LINES, read_table


def read_text_lines(spark: SparkSession, folder: str, name: str = TEXT_LINES) -> DataFrame:
    """Batch read of the text feed, spread on ``line_id`` when the scan is thin."""
    return read_table(spark, folder, name, spread_by=("line_id",))


def text_lines_stream(spark: SparkSession, folder: str, name: str = TEXT_LINES,
                      max_files_per_trigger: int | None = None,
                      spread_partitions: int | None = None) -> DataFrame:
    """Streaming read of landed text-line files ``<name>*.parquet`` in ``folder``.

    ``spread_partitions`` hash-partitions each micro-batch on ``line_id``
    over that many partitions before tokenizing (see the topic stream).
    """
    require_utc(spark)
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    return stream.repartition(spread_partitions, "line_id") if spread_partitions else stream


def plain_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files as ``line_id, text`` (ids follow file and line order)."""
    from pyspark.sql import functions as F
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.col("value").alias("text"))
