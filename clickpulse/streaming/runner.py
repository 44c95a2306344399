"""Running streaming queries to the end of the available input, and folder helpers.

Jobs are ordinary ``writeStream`` queries with a checkpoint location.  In
production they run with a processing-time trigger; for backfills and tests
they run with ``availableNow``, which processes everything present, commits
and stops.  A second run on the same checkpoint resumes where the first one
stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Checkpoint interval of the live jobs.
LIVE_TRIGGER = {"processingTime": "1 second"}


def start(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
          live: bool = False) -> StreamingQuery:
    """Start a query with its own checkpoint; ``live`` runs continuously, else to the end."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**LIVE_TRIGGER) if live else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Run a query over all available input and wait for it; errors are raised here."""
    query = start(writer, checkpoint, name)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name or query.id} failed: {error}")
    return query


def run_all_to_end(writers: list[tuple[DataStreamWriter, str]]) -> list[StreamingQuery]:
    """Start several queries (each with its own checkpoint) together and wait for all of them."""
    queries = [start(writer, checkpoint) for writer, checkpoint in writers]
    failures = []
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            failures.append(f"{query.id}: {query.exception()}")
    if failures:
        raise RuntimeError("streaming queries failed: " + "; ".join(failures))
    return queries


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (any Hadoop file system); empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists (any Hadoop file system)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))
