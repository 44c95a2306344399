"""Source options and generated clicks."""

from pyspark.sql import functions as F

from clickpulse.sources.jdbc import Database, partitioned_table_options, query_options
from clickpulse.sources.synthetic import synthetic_clicks
from clickpulse.sources.topic import as_topic_envelope, kafka_options


def test_kafka_options_and_envelope(spark):
    opts = kafka_options("broker:9092", "input", group_id="click-counter", starting_offsets="earliest",
                         max_offsets_per_trigger=1000, min_partitions=16)
    assert opts["subscribe"] == "input" and opts["kafka.group.id"] == "click-counter"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "16"
    rows = spark.createDataFrame([(b"k", b"v", "input", 1, 7, None)],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert as_topic_envelope(rows).columns == ["msg_partition", "msg_offset", "log_ts", "topic", "msg_key", "payload"]


def test_jdbc_options_keep_credentials_out_of_repr():
    # Made-up credentials for the test only.
    db = Database("jdbc:postgresql://db:5432/sql-demo", "reader", "not-a-real-secret", query_timeout_s=1)
    assert "not-a-real-secret" not in repr(db)
    q = query_options(db, "SELECT now()")
    assert q["query"] == "SELECT now()" and q["queryTimeout"] == "1" and q["user"] == "reader"
    t = partitioned_table_options(db, "page_catalog", "page_id", 0, 1000, 8)
    assert (t["partitionColumn"], t["numPartitions"], t["lowerBound"], t["upperBound"]) == ("page_id", "8", "0", "1000")


def test_synthetic_clicks_follow_the_generator_rule(spark):
    rows = {r["seq"]: (r["page"], r["ms"]) for r in synthetic_clicks(spark, 6001)
            .select("seq", "page", F.unix_millis("event_ts").alias("ms")).collect()}
    assert rows[0] == ("/help", 0) and rows[5] == ("/news", 0) and rows[6] == ("/help", 15)
    assert rows[5999] == ("/news", 14985) and rows[6000] == ("/help", 15000)


def test_archive_key_is_partition_and_offset(spark):
    from clickpulse.functions.wire import archive_message_key
    row = spark.createDataFrame([(3, 42)], "p int, o long").select(
        archive_message_key(F.col("p"), F.col("o")).cast("string").alias("k")).first()
    assert row["k"] == "3:42"
