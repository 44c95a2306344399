"""Tokenizer, totals and the running word count, in batch and as a restartable stream."""

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.text import tokens
from clickpulse.operators.words import running_word_counts, tokenize_lines, top_words, word_totals
from clickpulse.plans.words import word_count_job
from clickpulse.sources.text import text_lines_stream
from clickpulse.streaming.word_count import read_word_counts, run_word_count_stream


@pytest.mark.parametrize("text,expected", [
    ("  Hello, WORLD!", ["hello", "world"]),
    ("don't a_b 3.14", ["don", "t", "a_b", "3", "14"]),
    ("café über", ["caf", "ber"]),
    ("안녕", []),
    ("", []),
    ("   ", []),
    (None, []),
])
def test_tokenizer(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(tokens(F.col("text")).alias("t")).first()
    assert row["t"] == expected


def test_stream_continues_counts_across_batches_and_restarts(spark, scratch, sf001):
    source = f"{scratch}/lines"
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    bounds = [0, 300, 700, 10**9]
    out, checkpoint = f"{scratch}/counts", f"{scratch}/checkpoint"
    for i in range(3):
        part = lines.where((F.col("line_id") >= bounds[i]) & (F.col("line_id") < bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{source}/text_lines-{i:04d}.parquet")
        run_word_count_stream(text_lines_stream(spark, source), out, checkpoint)
    got = read_word_counts(spark, out)
    expected = word_count_job(spark, sf001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
