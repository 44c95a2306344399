"""Word count queries over the text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import sketches
from clickpulse.operators import words as w
from clickpulse.plans.common import table
from clickpulse.session import work_path
from clickpulse.tables import TEXT_LINES


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, TEXT_LINES, spread_by=("line_id",))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of the text feed with its line and position."""
    return w.tokenize_lines(_lines(spark, folder))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over the text feed."""
    return w.word_totals(w.tokenize_lines(_lines(spark, folder)))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words, ranked."""
    return w.top_words(word_totals(spark, folder))


def word_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals per source channel."""
    tokens = w.tokenize_lines(_lines(spark, folder), keep=("source",))
    return w.word_totals(tokens, by=("source",)).select("source", "word", "n")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts held by two or more lines, with the count and the first line id."""
    return w.repeated_lines(_lines(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct words of the text feed."""
    tokens = w.tokenize_lines(_lines(spark, folder))
    return tokens.agg(sketches.approx_distinct(F.col("word")).alias("distinct_words"))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each hour that stand out most against the day before."""
    return w.trending_words(w.tokenize_lines(_lines(spark, folder), keep=("ingest_ts",)))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word, one row per token in (line_id, pos) order.

    Like the job it serves, the run also prints every count as a ``(word,n)``
    line to a text folder below the shared checkpoint folder.
    """
    counts = w.running_word_counts(w.tokenize_lines(_lines(spark, folder)))
    w.print_lines(counts).select("line").write.text(work_path(spark, "word_count_job", "printed"))
    return counts


def word_count_print(spark: SparkSession, folder: str) -> DataFrame:
    """The printed ``(word,n)`` line of every running count."""
    return w.print_lines(word_count_job(spark, folder))
