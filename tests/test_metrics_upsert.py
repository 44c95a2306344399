"""Recent-offset histogram, observed counters, keyed-table merges and consumer positions."""

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.consumers import consumer_lag, group_positions, offset_rewinds
from clickpulse.streaming import upsert
from clickpulse.streaming.upsert import ADD, REPLACE, merge_batch, read_keyed_table


def test_merge_is_idempotent_on_replay(spark, scratch):
    table = f"{scratch}/stats"
    b0 = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, n long")
    b1 = spark.createDataFrame([("k1", 5), ("k3", 1)], "k string, n long")
    merge_batch(b0, 0, table, ["k"], ["n"], ADD)
    merge_batch(b1, 1, table, ["k"], ["n"], ADD)
    merge_batch(b1, 1, table, ["k"], ["n"], ADD)  # replay after a failure
    assert sorted(tuple(r) for r in read_keyed_table(spark, table).collect()) == [("k1", 6), ("k2", 2), ("k3", 1)]
    replace = f"{scratch}/totals"
    merge_batch(b0, 0, replace, ["k"], ["n"], REPLACE)
    merge_batch(b1, 1, replace, ["k"], ["n"], REPLACE)
    assert sorted(tuple(r) for r in read_keyed_table(spark, replace).collect()) == [("k1", 5), ("k2", 2), ("k3", 1)]


def test_a_batch_writes_only_its_own_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "FAN_IN", 2)
    table, totals, latest = f"{scratch}/stats", {}, {}
    for batch in range(9):
        rows = [(key, batch + key) for key in range(batch, batch + 3)] + [(None, 1)]
        for key, n in rows:
            totals[key], latest[key] = totals.get(key, 0) + n, n
        df = spark.createDataFrame(rows, "k long, n long")
        for _ in range(1 + batch % 2):  # every other batch is replayed
            merge_batch(df, batch, table, ["k"], ["n"], ADD)
            merge_batch(df, batch, f"{scratch}/latest", ["k"], ["n"], REPLACE)
        assert dict(map(tuple, read_keyed_table(spark, table).collect())) == totals
        assert dict(map(tuple, read_keyed_table(spark, f"{scratch}/latest").collect())) == latest
        own = upsert.complete_attempt(spark, f"{table}/delta={batch}")
        assert sorted(map(tuple, spark.read.parquet(own).collect()), key=str) == sorted(rows, key=str)
    names = upsert.list_children(spark, table)
    assert {"run=0-1", "run=0-3", "run=4-5", "run=0-7"} <= set(names) and len(upsert._pieces(spark, table)) == 2
    assert read_keyed_table(spark, table, before=1).count() == 4


COMMITS = "group_id string, topic string, msg_partition int, committed_offset long, commit_ts timestamp, commit_meta string"


def test_positions_lag_and_rewinds(spark):
    import datetime as dt
    t = [dt.datetime(2024, 5, 6, 0, m) for m in range(6)]
    # Made-up commit log: group g rewinds partition 0 once; one row is logged twice.
    commits = spark.createDataFrame([
        ("g", "t", 0, 10, t[0], None), ("g", "t", 0, 30, t[1], None), ("g", "t", 0, 20, t[2], "reset"),
        ("g", "t", 0, 20, t[2], "reset"), ("g", "t", 1, 5, t[3], None), ("h", "t", 0, 40, t[4], None)], COMMITS)
    topic = spark.createDataFrame([(0, o) for o in list(range(0, 25)) + list(range(2_000_000, 2_000_003))]
                                  + [(1, o) for o in range(3, 9)], "msg_partition int, msg_offset long")
    pos = {(r["group_id"], r["msg_partition"]): r["committed_offset"] for r in group_positions(commits).collect()}
    assert pos == {("g", 0): 20, ("g", 1): 5, ("h", 0): 40}
    lag = {(r["group_id"], r["msg_partition"]): (r["end_offset"], r["lag_messages"])
           for r in consumer_lag(topic, commits).collect()}
    assert lag == {("g", 0): (2_000_003, 8), ("g", 1): (9, 4), ("h", 0): (2_000_003, 3)}
    rewinds = [(r["from_offset"], r["to_offset"]) for r in offset_rewinds(commits).collect()]
    assert rewinds == [(30, 20)]


def test_starting_offsets_resume_the_group(spark):
    import datetime as dt
    import json
    from clickpulse.operators.consumers import starting_offsets
    t = [dt.datetime(2024, 5, 6, 0, m) for m in range(3)]
    commits = spark.createDataFrame([
        ("g", "t", 0, 10, t[0], None), ("g", "t", 0, 7, t[1], "reset"), ("g", "t", 1, 4, t[2], None),
        ("g", "other", 0, 99, t[2], None), ("h", "t", 0, 50, t[2], None)], COMMITS)
    assert json.loads(starting_offsets(commits, "t", "g")) == {"t": {"0": 7, "1": 4}}


def test_replayed_batch_output_is_read_once(spark, scratch):
    from clickpulse.streaming.lookup import read_results
    from clickpulse.streaming.upsert import write_attempt
    rows = spark.createDataFrame([(0, 1, "/a", "news"), (0, 2, "/b", None)],
                                 "src_partition int, src_offset long, page string, result string")
    write_attempt(rows, f"{scratch}/rows/batch=0")
    write_attempt(rows, f"{scratch}/rows/batch=0")  # the same batch written again after a failure
    write_attempt(rows.limit(1).withColumn("src_offset", F.lit(3).cast("long")), f"{scratch}/rows/batch=1")
    got = sorted(r["src_offset"] for r in read_results(spark, scratch).collect())
    assert got == [1, 2, 3]
