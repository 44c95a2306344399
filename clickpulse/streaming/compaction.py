"""Compaction of the click archive, which a streaming job leaves as many small files per date.

A run takes the small files of each date and writes their rows again as few
files of about the target size.  It writes below a folder of its own and removes
nothing:

    <compacted>/run=<n>/attempt=<id>/replaced   the files whose rows this run holds
    <compacted>/run=<n>/attempt=<id>/data       these rows, by event date

A run counts from the moment Spark has put ``_SUCCESS`` into its ``data``, the
last thing a write does.  Readers take the files of the archive and of all
finished runs except those that a finished run has replaced.  They see a run
as a whole or not at all, and one that was cut short leaves everything as it was.
The streaming job can go on writing meanwhile: new files are simply not replaced yet.

Only one compaction of an archive may run at a time.  Replaced files can be
cleared away by whoever runs the archive once no reader uses them any more.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.streaming.runner import exists, list_children

#: About how large a compacted file gets.
TARGET_BYTES = 256 * 1024 * 1024
DATE = "event_date"
_FILES = "path string, length long, event_date date"


def finished_runs(spark: SparkSession, compacted: str) -> list[str]:
    """Folders of the runs that count, oldest first."""
    runs = sorted((name for name in list_children(spark, compacted) if name.startswith("run=")),
                  key=lambda name: int(name[len("run="):]))
    attempts = [f"{compacted}/{run}/{name}" for run in runs for name in list_children(spark, f"{compacted}/{run}")]
    return [attempt for attempt in attempts if exists(spark, f"{attempt}/data/_SUCCESS")]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder by event date; only their names and sizes are read."""
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("ignoreMissingFiles", True)
              .load(folder))
    if DATE not in listed.columns:  # a folder without any file yet
        return spark.createDataFrame([], _FILES)
    return listed.select("path", "length", F.col(DATE).cast("date").alias(DATE))


def replaced_files(spark: SparkSession, compacted: str) -> DataFrame:
    """The files that finished runs have replaced: ``path``, ``length`` and ``event_date``."""
    runs = finished_runs(spark, compacted)
    return (spark.read.schema(_FILES).parquet(*[f"{run}/replaced" for run in runs]) if runs
            else spark.createDataFrame([], _FILES))


def live_files(spark: SparkSession, archive: str, compacted: str) -> DataFrame:
    """The files that hold the archive's rows now, each row once."""
    folders = [archive, *[f"{run}/data" for run in finished_runs(spark, compacted)]]
    files = reduce(DataFrame.unionByName, [_files(spark, folder) for folder in folders])
    return files.join(replaced_files(spark, compacted).select("path"), "path", "left_anti")


def _read_files(spark: SparkSession, files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of the listed files.  Their names go through Spark's driver, which plans every scan from them."""
    folders: dict[str, list[str]] = {}
    for row in files.select("path").toLocalIterator():
        folders.setdefault(row["path"].rpartition(f"/{DATE}=")[0], []).append(row["path"])
    parts = [spark.read.schema(schema).option("basePath", base).parquet(*paths) for base, paths in folders.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_archive(spark: SparkSession, archive: str, compacted: str) -> DataFrame:
    """The rows of an archive, from compacted files where there are some."""
    return _read_files(spark, live_files(spark, archive, compacted), spark.read.parquet(archive).schema)


def _new_files(small: DataFrame, target_bytes: int) -> DataFrame:
    """Per date with two or more small files: how many files replace them, and the number of the first one."""
    dates = (small.groupBy(DATE).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes")).where("n > 1")
             .withColumn("files", F.greatest(F.lit(1), F.round(F.col("bytes") / target_bytes).cast("int"))))
    before = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)  # one row per date
    return dates.select(DATE, "files", F.coalesce(F.sum("files").over(before), F.lit(0)).cast("int").alias("first_file"))


def compact(spark: SparkSession, archive: str, compacted: str, target_bytes: int = TARGET_BYTES) -> int:
    """Write the small files of each date again as few large ones; return how many files were written.

    Small means less than half of ``target_bytes``.  Large files stay as they
    are, and so do dates with only one small file, so a second run finds nothing
    to do and a row is written again only while it lies in small files.  Every
    new file is written by a task of its own, which gets an equal share of its
    date's rows, however unevenly the dates are filled.
    """
    small = live_files(spark, archive, compacted).where(F.col("length") < target_bytes / 2).persist()
    try:
        plan = spark.createDataFrame(_new_files(small, target_bytes).collect(), f"{DATE} date, files int, first_file int")
        files = plan.agg(F.sum("files")).first()[0]
        if not files:
            return 0
        number = 1 + max((int(name[len("run="):]) for name in list_children(spark, compacted) if name.startswith("run=")), default=0)
        run = f"{compacted}/run={number}/attempt={uuid.uuid4().hex}"
        small.join(F.broadcast(plan), DATE, "left_semi").select("path", "length", DATE).write.parquet(f"{run}/replaced")
    finally:
        small.unpersist()
    replaced = spark.read.schema(_FILES).parquet(f"{run}/replaced")
    rows = _read_files(spark, replaced, spark.read.parquet(archive).schema)
    share = F.pmod(F.xxhash64("src_partition", "src_offset"), F.col("files")).cast("int")
    (rows.join(F.broadcast(plan), DATE).repartitionById(files, F.col("first_file") + share)
     .sortWithinPartitions("event_ts", "src_partition", "src_offset").select(*rows.columns)
     .write.partitionBy(DATE).parquet(f"{run}/data"))
    return files
