"""Replay of the quarantine, repaired times, statistics read back, lag at commits and page history."""

import datetime as dt

from pyspark.sql import functions as F
from clickpulse.operators.catalog import catalog_versions
from clickpulse.operators.consumers import lag_at_commits
from clickpulse.operators.decode import quarantine

TOPIC = "msg_partition int, msg_offset long, log_ts timestamp, topic string, msg_key binary, payload binary"


def at(hour, minute=0, second=0):
    return dt.datetime(2024, 5, 6, hour, minute, second)


def messages(spark, rows):
    """Made-up messages: (offset, arrival, key, payload)."""
    return spark.createDataFrame([(0, offset, log_ts, "t", key, payload) for offset, log_ts, key, payload in rows], TOPIC)


def test_lag_counts_what_had_arrived(spark):
    topic = messages(spark, [(offset, at(0, offset), None, b"") for offset in (0, 1, 2, 5, 6)])
    commits = spark.createDataFrame([("g", "t", 0, 1, at(0, 2), None), ("g", "t", 0, 1, at(0, 2), "again"), ("g", "t", 0, 9, at(0, 3), None),
                                     ("g", "t", 0, 0, at(0, 59), "reset"), ("h", "t", 1, 4, at(0, 9), None), ("h", "other", 0, 0, at(1), None)],
                                    "group_id string, topic string, msg_partition int, committed_offset long, commit_ts timestamp, commit_meta string")
    got = sorted(tuple(row) for row in lag_at_commits(topic, commits).collect())
    assert got == [("g", "t", 0, at(0, 2), 1, 3, 2), ("g", "t", 0, at(0, 3), 9, 3, 0), ("g", "t", 0, at(0, 59), 0, 7, 5),
                   ("h", "other", 0, at(1), 0, None, 0), ("h", "t", 1, at(0, 9), 4, None, 0)]


def test_history_has_a_gap_while_a_page_is_deleted(spark):
    snapshot = spark.createDataFrame([(1, "/a", 10, None)], "page_id long, path string, section_id int, title string")
    changes = spark.createDataFrame([
        (1, 1, "update", "/a", None, None, at(1)), (2, 1, "update", None, 11, "A", at(2)), (3, 1, "delete", None, None, None, at(3)),
        (4, 1, "update", "/x", None, None, at(4)), (5, 1, "INSERT", "/a", None, None, at(5)), (6, 1, "update", None, 12, None, at(5))],
        "change_id long, page_id long, op string, path string, section_id int, title string, change_ts timestamp")
    assert [tuple(row) for row in catalog_versions(snapshot, changes).orderBy("version").collect()] == [
        (1, 1, "/a", 10, None, None, at(2)), (1, 2, "/a", 11, "A", at(2), at(3)), (1, 3, "/a", 12, None, at(5), None)]


def test_a_frequent_word_goes_on_counting_over_batches_and_restarts(spark, scratch):
    from clickpulse.operators.words import running_word_counts, tokenize_lines
    from clickpulse.sources.text import text_lines_stream
    from clickpulse.streaming.word_count import read_word_counts, run_word_count_stream
    lines = spark.range(300).select(F.col("id").alias("line_id"), F.lit("s").alias("source"), F.lit(1).alias("line_no"),
                                    F.concat(F.lit("the the w"), F.col("id") % 7).alias("text"), F.lit(at(1)).alias("ingest_ts"))
    for part in range(3):
        lines.where(F.floor(F.col("line_id") / 100) == part).coalesce(1).write.parquet(f"{scratch}/in/text_lines-{part}.parquet")
        if part:  # the first run takes two parts, in one batch or more
            run_word_count_stream(text_lines_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    got = read_word_counts(spark, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, running_word_counts(tokenize_lines(lines)).collect()))
