"""Streaming word counts: the running count per word, and hourly counts.

Each micro-batch is counted like a table, so that even a word with a third of
all tokens is numbered by many tasks. What must outlive the batch is one total
per word, in a keyed table with a version per batch: a batch replayed after a
failure starts from the same totals and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.words import hourly_word_counts, running_word_counts, tokenize_lines, word_totals
from clickpulse.streaming.runner import run_to_end
from clickpulse.streaming.upsert import ADD, merge_batch, read_batches, read_keyed_table, write_attempt


def run_word_count_stream(lines_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Number every token within its word, going on from earlier batches, to the end of the input.

    Lines must arrive in ``line_id`` order from batch to batch; inside one
    their order plays no part.
    """
    totals = f"{output}/totals"

    def number(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize_lines(batch)
        counts = running_word_counts(tokens)
        earlier = read_keyed_table(batch.sparkSession, totals, before=batch_id)
        if earlier is not None:
            counts = (counts.join(earlier.withColumnRenamed("n", "_earlier"), "word", "left")
                      .withColumn("n", F.col("n") + F.coalesce("_earlier", F.lit(0))))
        write_attempt(counts.select("line_id", "pos", "word", "n"), f"{output}/rows/batch={batch_id}")
        merge_batch(word_totals(tokens), batch_id, totals, ["word"], ["n"], ADD)

    run_to_end(lines_stream.writeStream.foreachBatch(number), checkpoint)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """The numbered tokens that the running count has written."""
    return read_batches(spark, f"{output}/rows")


def run_hourly_word_counts(lines_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Tokens per (arrival hour, word) in a keyed table, to which each batch adds its own; late lines count too."""
    def add(batch: DataFrame, batch_id: int) -> None:
        counts = hourly_word_counts(tokenize_lines(batch, keep=("ingest_ts",)))
        merge_batch(counts, batch_id, table, ["window_start", "word"], ["n"], ADD)

    run_to_end(lines_stream.writeStream.foreachBatch(add), checkpoint)
