"""Word counts over text lines.

Tokens are generated with ``posexplode`` over the filtered token array, so
positions count only non-empty tokens.  Totals are hash aggregates with a
partial count before the shuffle, which absorbs the most frequent word.  The
running count (one output per token) is an ordered scan over range slices,
so the most frequent word is split over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.text import count_line, tokens
from clickpulse.operators.scan import RUNNING_COUNT, ordered_scan


def tokenize_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``line_id, pos, word`` (plus ``keep`` columns of the line)."""
    return lines.select(
        "line_id", *keep, F.posexplode(tokens(F.col("text"))).alias("pos", "word")
    ).select("line_id", F.col("pos").cast("int"), "word", *keep)


def word_totals(token_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word (optionally per ``by`` columns too)."""
    return token_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked from 1.

    The limit is a distributed top-k (each task keeps k rows); ranks are
    numbered over the k survivors only.
    """
    top = totals.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def running_word_counts(token_rows: DataFrame) -> DataFrame:
    """Each token with ``n``, its word's count so far in ``(line_id, pos)`` order."""
    scanned = ordered_scan(token_rows.select("line_id", "pos", "word"), ["line_id", "pos"],
                           RUNNING_COUNT, group_col="word", out_col="n")
    return scanned.select("line_id", "pos", "word", "n")


def print_lines(counts: DataFrame) -> DataFrame:
    """The printed form ``(word,n)`` of each running count."""
    return counts.select("line_id", "pos", count_line(F.col("word"), F.col("n")).alias("line"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Texts held by two or more lines, with the count and the first line id."""
    return (lines.where(F.col("text").isNotNull())
            .groupBy("text")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("first_line_id"))
            .where(F.col("n_lines") >= 2))


def hourly_word_counts(token_rows_with_ts: DataFrame, time_col: str = "ingest_ts") -> DataFrame:
    """Tokens per (UTC hour of arrival, word)."""
    return (token_rows_with_ts
            .groupBy(F.window(time_col, "1 hour").start.alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("n")))


def trending_words(token_rows: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """Per hour, the ``k`` words that stand out most against the ``hours`` before it.

    Takes tokens with ``ingest_ts``.  ``score`` is the log-likelihood ratio of a
    word's share in the hour (``n`` tokens) and in the time before (``n_before``).
    Only words whose share has grown are ranked, and an hour with no tokens before
    it has no ranking.

    Tokens are counted per hour and word first.  From then on a word has one row
    per hour, and each task keeps its best ``k`` words of an hour before they meet.
    """
    counts = token_rows.groupBy(F.date_trunc("hour", "ingest_ts").alias("hour_start"), "word").agg(F.count(F.lit(1)).alias("n"))
    hour = F.unix_seconds("hour_start") / 3600
    totals = counts.groupBy("hour_start").agg(F.sum("n").alias("all_n"))  # one row per hour
    totals = totals.withColumn("all_before", F.sum("all_n").over(Window.orderBy(hour.cast("long")).rangeBetween(-hours, -1)))
    earlier = Window.partitionBy("word").orderBy(hour.cast("long")).rangeBetween(-hours, -1)
    both = (counts.withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .join(totals, "hour_start").where("n * all_before > n_before * all_n"))
    share = (F.col("n") + F.col("n_before")) / (F.col("all_n") + F.col("all_before"))
    before = F.when(F.col("n_before") > 0, F.col("n_before") * F.log(F.col("n_before") / (share * F.col("all_before")))).otherwise(0.0)
    scored = both.withColumn("score", 2 * (F.col("n") * F.log(F.col("n") / (share * F.col("all_n"))) + before))
    best = Window.partitionBy("hour_start").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("hour_start", "rank", "word", "n", "n_before", "score"))
