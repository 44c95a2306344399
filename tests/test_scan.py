"""The range-sliced ordered scan equals window functions, including under heavy skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.operators.scan import MAX_BEFORE, PREVIOUS, RUNNING_COUNT, ordered_scan


@pytest.fixture(scope="module")
def skewed(spark):
    # One group holds a third of the rows; the rest spread over 50 groups.
    return spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        (F.rand(11) * 100).cast("bigint").alias("t"), F.col("id"),
        (F.rand(5) * 1e6).cast("bigint").alias("v"))


def _pairs(df, col):
    return sorted((r["id"], r[col]) for r in df.select("id", col).collect())


def test_running_count(spark, skewed):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "257")
    got = ordered_scan(skewed, ["t", "id"], RUNNING_COUNT, group_col="g", out_col="n", num_slices=7)
    exp = skewed.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")))
    assert _pairs(got, "n") == _pairs(exp, "n")


def test_max_before_grouped_and_global(spark, skewed):
    got = ordered_scan(skewed, ["t", "id"], MAX_BEFORE, group_col="g", value_col="v", out_col="m", num_slices=5)
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    assert _pairs(got, "m") == _pairs(skewed.withColumn("m", F.max("v").over(w)), "m")
    got = ordered_scan(skewed, ["t", "id"], MAX_BEFORE, value_col="v", out_col="m", num_slices=6)
    w = Window.orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    assert _pairs(got, "m") == _pairs(skewed.withColumn("m", F.max("v").over(w)), "m")


def test_previous(spark, skewed):
    got = ordered_scan(skewed, ["t", "id"], PREVIOUS, group_col="g", value_col="v", out_col="p", num_slices=9)
    exp = skewed.withColumn("p", F.lag("v").over(Window.partitionBy("g").orderBy("t", "id")))
    assert _pairs(got, "p") == _pairs(exp, "p")


def test_offset_buckets_match_window_functions(spark):
    from clickpulse.operators.offset_scan import with_max_before, with_previous_offset
    # Made-up offsets with gaps; tiny buckets so that carries cross many bucket borders.
    rows = spark.range(0, 5000).where("id % 7 != 3 AND id % 101 != 5").select(
        (F.col("id") % 3).cast("int").alias("p"), F.col("id").alias("o"),
        (F.rand(3) * 1000).cast("bigint").alias("v"))
    w = Window.partitionBy("p").orderBy("o")
    exp = rows.select("p", "o", F.lag("o").over(w).alias("prev"),
                      F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got = with_max_before(with_previous_offset(rows, "p", "o", "prev", width=64), "p", "o", "v", "m", width=64)
    assert sorted(map(tuple, got.select("p", "o", "prev", "m").collect())) == sorted(map(tuple, exp.collect()))


def test_other_columns_pass_through_unchanged(spark):
    rows = spark.range(50).select("id", F.expr("TIMESTAMP'9000-01-01 00:00:00' + make_interval(0, 0, 0, CAST(id AS INT))").alias("far"),
                                  F.expr("IF(id % 3 = 0, NULL, id)").alias("gaps"))
    scanned = ordered_scan(rows, ["id"], MAX_BEFORE, value_col="id")
    assert sorted(scanned.select("id", F.unix_micros("far"), "gaps").collect()) == sorted(rows.select("id", F.unix_micros("far"), "gaps").collect())
    assert scanned.where("scan IS DISTINCT FROM IF(id = 0, NULL, id - 1)").isEmpty()
