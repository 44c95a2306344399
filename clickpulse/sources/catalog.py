"""The page database's change capture, as landed files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import CATALOG_CHANGES_SCHEMA
from clickpulse.session import require_utc
from clickpulse.tables import CATALOG_CHANGES


def catalog_changes_stream(spark: SparkSession, folder: str, name: str = CATALOG_CHANGES,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed change files ``<name>*.parquet`` in ``folder`` (fixed schema)."""
    require_utc(spark)
    reader = spark.readStream.schema(CATALOG_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
