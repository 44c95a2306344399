"""Bounded-memory estimates stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from clickpulse.operators.sketches import approx_distinct, approx_quantiles_bigint, heavy_hitters
from clickpulse.plans.clicks import approx_distinct_pages_per_hour, approx_window_count_quantiles, heavy_hitter_pages
from clickpulse.plans.common import click_counts, clicks


def test_heavy_hitters_bounds(spark):
    # Made-up skew: item 0 holds about a third, then a long tail.
    values = spark.range(0, 60000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("0")).otherwise((F.col("id") % 997).cast("string")).alias("item"))
    n = 60000
    exact = {r["item"]: r["count"] for r in values.groupBy("item").count().collect()}
    got = {r["item"]: r["est_count"] for r in heavy_hitters(values, "item", share=0.01).collect()}
    for item, f in exact.items():
        if f >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] <= est <= exact[item] + 0.001 * n
        assert exact[item] >= 0.009 * n


def test_heavy_hitters_among_very_many_items(spark):
    # Made up: two heavy items, and a tail far longer than the sketch.
    values = spark.range(0, 600000, numPartitions=12).select(F.when(F.col("id") % 50 == 0, "a").when(F.col("id") % 50 == 1, "b")
                                                             .otherwise(F.col("id").cast("string")).alias("item"))
    got = {r["item"]: r["est_count"] for r in heavy_hitters(values, "item").collect()}
    assert set(got) == {"a", "b"} and all(12000 <= n <= 12600 for n in got.values())
    assert heavy_hitters(values.limit(0), "item").count() == 0


def test_heavy_hitter_pages_within_bounds(spark, sf001):
    valid = clicks(spark, sf001)
    n = valid.count()
    exact = {r["page"]: r["count"] for r in valid.groupBy("page").count().collect()}
    got = {r["page"]: r["est_clicks"] for r in heavy_hitter_pages(spark, sf001).collect()}
    assert {p for p, f in exact.items() if f >= 0.01 * n} <= set(got)
    for page, est in got.items():
        assert exact[page] >= 0.009 * n
        assert exact[page] <= est <= exact[page] + 0.001 * n


def test_distinct_pages_within_five_percent(spark, sf001):
    exact = {r["h"]: r["d"] for r in clicks(spark, sf001)
             .groupBy(F.date_trunc("hour", "event_ts").alias("h")).agg(F.countDistinct("page").alias("d")).collect()}
    for r in approx_distinct_pages_per_hour(spark, sf001).collect():
        assert abs(r["distinct_pages"] - exact[r["hour_start"]]) <= 0.05 * exact[r["hour_start"]]


def test_window_count_quantiles_within_rank_error(spark, sf001):
    per_page = {}
    for r in click_counts(spark, sf001).collect():
        per_page.setdefault(r["page"], []).append(r["click_count"])
    for r in approx_window_count_quantiles(spark, sf001).collect():
        counts = sorted(per_page[r["page"]])
        m = len(counts)
        assert r["windows"] == m
        for q, value in ((0.5, r["p50_count"]), (0.99, r["p99_count"])):
            ranks = [k + 1 for k, c in enumerate(counts) if c == value]
            assert any(abs(k - q * m) <= 0.01 * m + 1 for k in ranks)


def test_sketch_expressions(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("x"))
    row = df.agg(approx_distinct(F.col("x")).alias("d"), *[c.alias(f"q{i}") for i, c in
                 enumerate(approx_quantiles_bigint(F.col("x"), (0.5,)))]).first()
    assert abs(row["d"] - 5000) <= 250
    assert abs(row["q0"] - 2500) <= 100


def test_heavy_hitters_over_a_stream_of_batches(spark, scratch):
    from clickpulse.streaming.heavy_hitters import read_heavy_hitters, run_heavy_hitters
    # Made-up skewed page stream landed as three files.
    source = f"{scratch}/pages"
    for i in range(3):
        spark.range(i * 20000, (i + 1) * 20000, numPartitions=6).select(
            F.when(F.col("id") % 4 == 0, F.lit("/hot")).otherwise(
                F.concat(F.lit("/p"), (F.col("id") % (50 + 400 * i)).cast("string"))).alias("page")
        ).write.parquet(f"{source}/pages-{i}.parquet")
    stream = spark.readStream.schema("page string").parquet(f"{source}/pages-*.parquet")
    run_heavy_hitters(stream, "page", f"{scratch}/heavy", f"{scratch}/checkpoint")
    got = {r["page"]: r["est_count"] for r in read_heavy_hitters(spark, "page", f"{scratch}/heavy").collect()}
    all_rows = spark.read.parquet(f"{source}/pages-*.parquet")
    n = all_rows.count()
    exact = {r["page"]: r["count"] for r in all_rows.groupBy("page").count().collect()}
    assert {p for p, f in exact.items() if f >= 0.01 * n} <= set(got)
    for page, est in got.items():
        assert exact[page] <= est <= exact[page] + 0.001 * n
