"""Page traffic by spelling and by version, trending words and corrected statistics, worked out by hand."""

import datetime as dt
import math
from clickpulse.operators.page_traffic import catalog_page_traffic, version_traffic
from clickpulse.operators.words import trending_words


def at(hour, minute=0, day=6):
    return dt.datetime(2024, 5, day, hour, minute)


def test_each_click_goes_to_one_page_exact_paths_first(spark):
    catalog = spark.createDataFrame([(5, "/a"), (3, "/A/"), (4, "/a"), (7, "/b?x=1"), (8, None), (9, "/")], "page_id long, path string")
    pages = ["/a", "/a", "/A/", "/A", "/a//", "/a?q=/", "/B/", "/b?x=1", "/c", "", "?", "/ä"]
    clicks = spark.createDataFrame([(page,) for page in pages], "page string")
    got = sorted(map(tuple, catalog_page_traffic(clicks, catalog).collect()))
    assert got == [(3, "/A/", 1, 3, 3), (4, "/a", 2, 0, 0), (5, "/a", 0, 0, 0), (7, "/b?x=1", 1, 1, 1), (8, None, 0, 0, 0), (9, "/", 0, 2, 2)]
    assert {row["exact_clicks"] for row in catalog_page_traffic(clicks.limit(0), catalog).collect()} == {0}


def test_versions_get_the_clicks_of_their_time(spark):
    versions = spark.createDataFrame([
        (1, 1, "/a", None, at(2)), (1, 2, "/b", at(2), None), (2, 1, "/a", at(1), at(1, 30)), (3, 1, None, None, None), (4, 1, "/a", at(9), None)],
        "page_id long, version int, path string, valid_from timestamp, valid_to timestamp")
    clicks = spark.createDataFrame([("/x", at(0)), ("/a", at(1)), ("/a", at(1)), ("/a", at(1, 30)), ("/a", at(2)), ("/b", at(2)), ("/x", at(4))],
                                   "page string, true_ts timestamp")
    got = {(row["page_id"], row["version"]): (row["clicks"], row["clicks_per_hour"]) for row in version_traffic(clicks, versions).collect()}
    assert got == {(1, 1): (3, 1.5), (1, 2): (1, 0.5), (2, 1): (2, 4.0), (3, 1): (0, 0.0), (4, 1): (0, None)}
    assert {row["clicks_per_hour"] for row in version_traffic(clicks.limit(0), versions).collect()} == {None}


def test_trending_words_compare_an_hour_with_the_day_before(spark):
    hours = {at(0): "new " * 9, at(1): "old old new", at(1, day=7): "old new new new", at(0, day=9): "alone"}
    tokens = spark.createDataFrame([(when, word) for when, text in hours.items() for word in text.split()], "ingest_ts timestamp, word string")
    got = [tuple(row) for row in trending_words(tokens).orderBy("hour_start", "rank").collect()]
    # 01:00: 2 of 3 against 0 of 9; a day later, 3 of 4 against 1 of 3, as 00:00 is more than 24 hours back.
    old = 2 * 2 * math.log(2 / (2 / 12 * 3))
    new = 2 * (3 * math.log(3 / (4 / 7 * 4)) + math.log(1 / (4 / 7 * 3)))
    assert [row[:5] for row in got] == [(at(1), 1, "old", 2, 0), (at(1, day=7), 1, "new", 3, 1)]
    assert all(math.isclose(row[5], score) for row, score in zip(got, (old, new)))


def test_equal_words_rank_in_binary_order(spark):
    words = [f"w{n}" for n in range(12)] + ["W", "a"]
    tokens = spark.createDataFrame([(at(0), "x")] + [(at(1), word) for word in words], "ingest_ts timestamp, word string")
    assert [row["word"] for row in trending_words(tokens).orderBy("rank").collect()] == sorted(words)[:10]
