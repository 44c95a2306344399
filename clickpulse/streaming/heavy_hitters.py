"""Heavy hitters over a stream with bounded memory.

Each micro-batch becomes one frequent-items sketch, which is combined with the
sketch of all batches before it. Both are of a fixed size, so the work and the
stored state don't grow with the stream, and a batch replayed after a failure
starts from the same sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators.sketches import combined_items, frequent_items, items_above
from clickpulse.streaming.runner import run_to_end
from clickpulse.streaming.upsert import read_keyed_table, write_version


def run_heavy_hitters(values: DataFrame, col: str, table: str, checkpoint: str) -> None:
    """Keep the sketch of a streaming column in ``table``, with a version per micro-batch."""
    def add(batch: DataFrame, batch_id: int) -> None:
        sketch = frequent_items(batch, col)
        earlier = read_keyed_table(batch.sparkSession, table, before=batch_id)
        write_version(sketch if earlier is None else combined_items(earlier.unionByName(sketch)), table, batch_id)

    run_to_end(values.writeStream.foreachBatch(add), checkpoint)


def read_heavy_hitters(spark: SparkSession, col: str, table: str, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all values seen so far, with ``est_count``."""
    return items_above(read_keyed_table(spark, table), col, share)
