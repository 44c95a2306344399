"""Nothing is lost silently: odd payloads, small pages, long chains, large numbers, restarts."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickpulse.operators import forecast, lookups, sections
from clickpulse.operators.decode import decode_clicks
from clickpulse.sources.topic import kafka_options
from clickpulse.streaming import upsert
from clickpulse.streaming.lookup import printed

GOOD = '{"timestamp":1715000000000,"page":"/a","offset":1}'


def test_lost_kafka_messages_stop_the_query():
    assert kafka_options("broker:9092", "input")["failOnDataLoss"] == "true"
    assert kafka_options("broker:9092", "input", extra={"failOnDataLoss": "false"})["failOnDataLoss"] == "false"


def test_another_query_cannot_take_over_a_keyed_table(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/in").select("id", F.lit(1).alias("n"))

    def run(checkpoint):
        (stream.writeStream.option("checkpointLocation", f"{scratch}/{checkpoint}").trigger(availableNow=True)
         .foreachBatch(upsert.merger(f"{scratch}/table", ["id"], ["n"])).start().awaitTermination())

    run("first")
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        run("second")
    run("first")
    assert upsert.read_keyed_table(spark, f"{scratch}/table").agg(F.sum("n")).first()[0] == 5


def test_scalar_query_without_a_live_page_fails(spark):
    catalog = spark.createDataFrame([("/a", False)], "path string, is_live boolean")
    with pytest.raises(lookups.EmptyLookupError):
        lookups.scalar_value(lookups.smallest_live_path(catalog))


def test_printed_results_keep_to_their_line(spark):
    rows = spark.createDataFrame([("/a\nb\r", None)], "page string, result string")
    assert printed(rows).first()["line"] == "/a\\nb\\r -> null"


def test_no_clicks_no_forecast(spark):
    empty = spark.createDataFrame([], "page string, hour_start timestamp, clicks long")
    assert forecast.forecast_hourly(empty).count() == 0


def test_a_chain_of_sections_ends_at_its_root(spark):
    tree = spark.createDataFrame([(n, n - 1 if n else None) for n in range(7)], "section_id int, parent_id int")
    rows = sections.section_ancestry(tree).where("section_id = 6").collect()
    assert {row["depth"]: row["ancestor_id"] for row in rows} == {n: 6 - n for n in range(7)}
    assert {row["root_id"] for row in rows} == {0}
