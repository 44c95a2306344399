"""The click topic as a table or a stream.

Production reads the topic from Kafka; the landed copy of the same topic is a
folder of Parquet files with the envelope columns of :data:`TOPIC_SCHEMA`.
Both give the same columns, so every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import require_utc
from pyspark.sql import functions as F

from clickpulse.schemas import TOPIC_SCHEMA
from clickpulse.tables import CLICK_TOPIC, read_table

#: A message's position: unique within the topic.
TOPIC_KEY = ("msg_partition", "msg_offset")


def read_topic(spark: SparkSession, folder: str, name: str = CLICK_TOPIC) -> DataFrame:
    """Batch read of the landed topic ``<folder>/<name>.parquet``, spread over all cores."""
    return read_table(spark, folder, name, spread_by=TOPIC_KEY)


def topic_stream(spark: SparkSession, folder: str, name: str = CLICK_TOPIC,
                 max_files_per_trigger: int | None = None,
                 spread_partitions: int | None = None) -> DataFrame:
    """Streaming read of landed topic files in ``folder``.

    New files (or folders of part files) named ``<name>.parquet`` or
    ``<name>-*.parquet`` become new input; the schema is fixed, never inferred.
    ``max_files_per_trigger`` bounds the work of one micro-batch.
    ``spread_partitions`` hash-partitions each micro-batch on the message
    position over that many partitions before decoding, for landings whose
    files are few or written as single row groups; a replayed batch is split
    the same way.
    """
    require_utc(spark)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    return stream.repartition(spread_partitions, *TOPIC_KEY) if spread_partitions else stream


def landed_messages(spark: SparkSession, folder: str, name: str = CLICK_TOPIC) -> int:
    """Messages in the files that :func:`topic_stream` finds now; Parquet knows their number without reading them."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder.rstrip('/')}/{name}*.parquet").count()


def kafka_options(bootstrap_servers: str, topic: str, *, group_id: str | None = None,
                  starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of the Kafka source for one topic.

    Each streaming query must have its own consumer group; Spark tracks the
    position in the query checkpoint and uses ``starting_offsets`` only on the
    first start.  ``max_offsets_per_trigger`` is the flow-control knob;
    A start position that the topic no longer holds stops the query, so that
    lost messages don't go unnoticed; ``extra`` can set ``failOnDataLoss``.
    ``min_partitions`` splits the offset ranges of few topic partitions over
    more tasks without a shuffle.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra or {})
    return options


def kafka_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Streaming read of a Kafka topic, renamed to the landed-topic envelope.

    Needs the Spark Kafka connector on the classpath.  The source's own
    ``offset`` and ``timestamp`` columns are renamed before any payload field
    is flattened, because the click record uses the same names.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return as_topic_envelope(raw)


def as_topic_envelope(kafka_rows: DataFrame) -> DataFrame:
    """Rename Kafka source columns to :data:`TOPIC_SCHEMA`."""
    return kafka_rows.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )
