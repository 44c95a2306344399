"""Change-capture merge of the page catalog, and as-of lookups."""

import datetime as dt

from clickpulse.operators.catalog import apply_changes, asof_lookup

SNAPSHOT = "page_id long, path string, section_id int, title string"
CHANGES = ("change_id long, page_id long, op string, path string, section_id int, title string, "
           "change_ts timestamp, captured_ts timestamp")


def ts(minute):
    return dt.datetime(2024, 5, 6, 0, minute)


def test_apply_changes_rules(spark):
    # Made-up catalog and change log exercising every rule.
    snapshot = spark.createDataFrame([
        (1, "/a", 10, "A"), (2, "/b", 20, "B"), (3, "/c", None, "C")], SNAPSHOT)
    changes = spark.createDataFrame([
        (103, 1, "update", None, 11, None, ts(3), ts(9)),      # arrives late, applies after 102
        (102, 1, "UPDATE", "/a2", None, None, ts(2), ts(2)),   # upper-case op
        (102, 1, "UPDATE", "/a2", None, None, ts(2), ts(2)),   # delivered twice
        (104, 2, "delete", None, None, None, ts(4), ts(4)),
        (105, 2, "update", "/b2", None, None, ts(5), ts(5)),   # page gone: ignored
        (106, 4, "insert", "/d", None, "D", ts(6), ts(6)),
        (107, 5, "update", "/e", 1, "E", ts(7), ts(7)),        # never existed: ignored
        (108, 3, "insert", "/c2", 30, None, ts(8), ts(8)),     # replaces all fields
    ], CHANGES)
    got = {r["page_id"]: tuple(r)[1:] for r in apply_changes(snapshot, changes).collect()}
    assert got == {1: ("/a2", 11, "A", 103), 3: ("/c2", 30, None, 108), 4: ("/d", None, "D", 106)}


def test_asof_lookup_sees_the_catalog_of_the_click_time(spark):
    snapshot = spark.createDataFrame([(1, "/a", 10, "A"), (2, "/b", 20, "B")], SNAPSHOT)
    changes = spark.createDataFrame([
        (201, 1, "update", "/x", None, None, ts(10), ts(10)),
        (202, 2, "update", "/a", 21, None, ts(20), ts(20)),
        (203, 1, "update", "/a", 12, None, ts(30), ts(30)),
    ], CHANGES)
    clicks = spark.createDataFrame([
        (0, 1, "/a", ts(5)), (0, 2, "/a", ts(15)), (0, 3, "/a", ts(25)), (0, 4, "/a", ts(35)),
        (0, 5, "/x", ts(10)), (0, 6, "/x", ts(31))],
        "src_partition int, src_offset long, page string, event_ts timestamp")
    got = {r["src_offset"]: (r["page_id"], r["section_id"]) for r in asof_lookup(clicks, snapshot, changes).collect()}
    assert got == {1: (1, 10), 2: (None, None), 3: (2, 21), 4: (2, 21), 5: (1, 10), 6: (None, None)}


def test_change_stream_upsert_matches_the_fold_and_tolerates_replay(spark, scratch, sf001):
    from pyspark.sql import functions as F
    from clickpulse.streaming.catalog_sync import sync_batch
    from clickpulse.streaming.upsert import read_keyed_table
    snapshot = spark.read.parquet(f"{sf001}/page_catalog.parquet")
    changes = spark.read.parquet(f"{sf001}/catalog_changes.parquet")
    # Batches in capture order, so change ids arrive out of order across batches.
    cuts = changes.select(F.percentile_approx("captured_ts", [0.3, 0.7]).alias("c")).first()["c"]
    parts = [changes.where(F.col("captured_ts") <= cuts[0]),
             changes.where((F.col("captured_ts") > cuts[0]) & (F.col("captured_ts") <= cuts[1])),
             changes.where(F.col("captured_ts") > cuts[1])]
    log, catalog = f"{scratch}/log", f"{scratch}/catalog"
    for batch_id, part in enumerate(parts):
        sync_batch(part, batch_id, snapshot, log, catalog)
    sync_batch(parts[2], 2, snapshot, log, catalog)  # replay of the last batch
    got = read_keyed_table(spark, catalog)
    expected = apply_changes(snapshot, changes)
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_asof_lookup_with_change_times_out_of_id_order(spark):
    # Made-up history: change 302 happened before change 301 although its id is higher.
    snapshot = spark.createDataFrame([(1, "/a", 10, "A")], SNAPSHOT)
    changes = spark.createDataFrame([
        (301, 1, "update", "/b", None, None, ts(20), ts(20)),
        (302, 1, "update", "/c", 12, None, ts(10), ts(21)),
        (303, 1, "delete", None, None, None, ts(30), ts(30)),
    ], CHANGES)
    clicks = spark.createDataFrame(
        [(0, i, p, ts(m)) for i, (p, m) in enumerate([("/a", 5), ("/c", 15), ("/a", 15), ("/b", 25),
                                                       ("/c", 25), ("/b", 35), ("/a", 35)])],
        "src_partition int, src_offset long, page string, event_ts timestamp")
    got = {r["src_offset"]: (r["page_id"], r["section_id"]) for r in asof_lookup(clicks, snapshot, changes).collect()}
    # t=15: only 302 applies -> /c, 12.  t=25: 301 then 302 -> /c, 12 (302 has the higher id).  t=35: deleted.
    assert got == {0: (1, 10), 1: (1, 12), 2: (None, None), 3: (None, None), 4: (1, 12),
                   5: (None, None), 6: (None, None)}
