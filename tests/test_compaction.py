"""Compaction of the click archive: the same rows in few files, whatever happens on the way."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickpulse.streaming import compaction as comp

COLUMNS = ["src_partition", "src_offset", "event_ts", "page", "seq", "event_date", "payload"]


def archived(spark, first, last, days=3):
    """Made-up clicks; every tenth is alike but for its position, and dates don't follow from times."""
    return spark.range(first, last).select(
        F.lit(1).alias("src_partition"), F.col("id").alias("src_offset"),
        F.timestamp_micros(F.lit(1_700_000_000_000_001)).alias("event_ts"),
        F.when(F.col("id") % 10 == 0, "").otherwise(F.concat(F.lit("/päge/"), F.col("id"))).alias("page"),
        F.lit(7).cast("long").alias("seq"), F.date_add(F.lit(dt.date(2024, 5, 6)), (F.col("id") % days).cast("int")).alias("event_date"),
        F.encode(F.lit("x\u0000"), "utf-8").alias("payload"))


def add_files(clicks, archive, files=8):
    clicks.repartition(files, "src_offset").write.mode("append").partitionBy("event_date").parquet(archive)


def rows(spark, archive, compacted):
    return sorted(tuple(row) for row in comp.read_archive(spark, archive, compacted).select(*COLUMNS).collect())


def files_per_date(spark, archive, compacted):
    return sorted(row["count"] for row in comp.live_files(spark, archive, compacted).groupBy("event_date").count().collect())


def test_small_files_become_one_per_date_and_new_ones_are_taken_later(spark, scratch):
    archive, compacted = f"{scratch}/archive", f"{scratch}/compacted"
    add_files(archived(spark, 0, 300), archive)
    before = sorted(tuple(row) for row in archived(spark, 0, 300).select(*COLUMNS).collect())
    assert rows(spark, archive, compacted) == before and files_per_date(spark, archive, compacted) == [8, 8, 8]
    assert comp.compact(spark, archive, compacted) == 3
    assert rows(spark, archive, compacted) == before and files_per_date(spark, archive, compacted) == [1, 1, 1]
    assert comp.compact(spark, archive, compacted) == 0  # all dates are compact already
    add_files(archived(spark, 300, 340, days=1), archive, files=2)  # late clicks of the first date
    after = sorted(tuple(row) for row in archived(spark, 0, 300).union(archived(spark, 300, 340, days=1)).select(*COLUMNS).collect())
    assert rows(spark, archive, compacted) == after and files_per_date(spark, archive, compacted) == [1, 1, 3]
    assert comp.compact(spark, archive, compacted) == 1
    assert rows(spark, archive, compacted) == after and files_per_date(spark, archive, compacted) == [1, 1, 1]


def test_large_dates_get_several_files_of_about_the_target_size(spark, scratch):
    archive, compacted = f"{scratch}/archive", f"{scratch}/compacted"
    add_files(archived(spark, 0, 60_000, days=1), archive, files=40)
    size = comp.live_files(spark, archive, compacted).agg(F.sum("length")).first()[0]
    assert comp.compact(spark, archive, compacted, target_bytes=size // 5) == 5
    lengths = [row["length"] for row in comp.live_files(spark, archive, compacted).collect()]
    assert len(lengths) == 5 and max(lengths) < 1.2 * min(lengths)
    assert comp.compact(spark, archive, compacted, target_bytes=size // 5) == 0


@pytest.mark.parametrize("stopped_at", ["/replaced", "/data"])
def test_a_run_cut_short_changes_nothing(spark, scratch, monkeypatch, stopped_at):
    archive, compacted = f"{scratch}/archive", f"{scratch}/compacted"
    add_files(archived(spark, 0, 100), archive)
    before = rows(spark, archive, compacted)
    write = DataFrameWriter.parquet

    def stop(writer, path, *args, **kwargs):
        if path.endswith(stopped_at):
            raise InterruptedError("stopped for the test")
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(InterruptedError):
        comp.compact(spark, archive, compacted)
    monkeypatch.undo()
    assert rows(spark, archive, compacted) == before
    assert comp.compact(spark, archive, compacted) == 3
    assert rows(spark, archive, compacted) == before


def test_files_of_a_streaming_sink_and_an_empty_archive(spark, scratch):
    archive, compacted = f"{scratch}/archive", f"{scratch}/compacted"
    for part in range(3):
        archived(spark, 100 * part, 100 * part + 100).coalesce(1).write.parquet(f"{scratch}/in/{part}")
    stream = (spark.readStream.schema(archived(spark, 0, 1).schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
              .writeStream.partitionBy("event_date").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True))
    stream.start(archive).awaitTermination()
    before = sorted(tuple(row) for row in archived(spark, 0, 300).select(*COLUMNS).collect())
    assert rows(spark, archive, compacted) == before and files_per_date(spark, archive, compacted) == [3, 3, 3]
    assert comp.compact(spark, archive, compacted) == 3 and rows(spark, archive, compacted) == before
    archived(spark, 0, 0).write.parquet(f"{scratch}/empty")
    assert comp.compact(spark, f"{scratch}/empty", f"{scratch}/none") == 0
    assert rows(spark, f"{scratch}/empty", f"{scratch}/none") == []
