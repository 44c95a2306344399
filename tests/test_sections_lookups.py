"""Section tree resolution, lookups that must not multiply clicks, and scalar lookups."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickpulse.operators.lookups import EmptyLookupError, keyed_lookup, scalar_lookup
from clickpulse.operators.sections import section_ancestry

SECTIONS = "section_id int, section_name string, parent_id int, owner_team string, tier string"


def test_ancestry_stops_at_missing_parents_and_cycles(spark):
    # Made-up tree: 1 <- 2 <- 3, 4 points to a missing section, 5 <-> 6 form a cycle.
    sections = spark.createDataFrame([
        (1, "root", None, None, None), (2, "a", 1, None, None), (3, "b", 2, None, None),
        (4, "lost", 99, None, None), (5, "x", 6, None, None), (6, "y", 5, None, None)], SECTIONS)
    got = sorted(tuple(r) for r in section_ancestry(sections).collect())
    assert got == [(1, 1, 0, 1), (2, 1, 1, 1), (2, 2, 0, 1), (3, 1, 2, 1), (3, 2, 1, 1), (3, 3, 0, 1),
                   (4, 4, 0, 4), (5, 5, 0, 6), (5, 6, 1, 6), (6, 5, 1, 5), (6, 6, 0, 5)]


def _clicks(spark):
    return spark.createDataFrame([(0, i, p) for i, p in enumerate(["/a", "/A", "/a/", "/b", "/a"])],
                                 "src_partition int, src_offset long, page string")


def test_keyed_lookup_keeps_every_click(spark):
    catalog = spark.createDataFrame([(1, "/a", 10, "A"), (2, "/b", None, "B")],
                                    "page_id long, path string, section_id int, title string")
    got = sorted(tuple(r) for r in keyed_lookup(_clicks(spark), catalog).select(
        "src_offset", "page_id", "section_id").collect())
    assert got == [(0, 1, 10), (1, None, None), (2, None, None), (3, 2, None), (4, 1, 10)]


def test_keyed_lookup_fails_on_repeated_path(spark):
    catalog = spark.createDataFrame([(1, "/a", 10, "A"), (2, "/a", 11, "A2")],
                                    "page_id long, path string, section_id int, title string")
    with pytest.raises(PySparkException):
        keyed_lookup(_clicks(spark), catalog).collect()


def test_scalar_lookup(spark):
    value = spark.createDataFrame([("/z",)], "path string")
    assert {r["result"] for r in scalar_lookup(_clicks(spark), value).collect()} == {"/z"}
    empty = spark.createDataFrame([], "path string")
    with pytest.raises(EmptyLookupError):
        scalar_lookup(_clicks(spark), empty)
    assert _clicks(spark).where(F.col("page") == "/a").count() == 2
