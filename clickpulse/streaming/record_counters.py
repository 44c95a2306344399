"""Record counters of the running click count job as a table, one row per micro-batch.

Messages read, accepted and rejected are counted by the job itself while they
pass (``DataFrame.observe``) and reach Spark's driver with each progress report.
What the watermark drops is not reported in clicks: Spark drops rows that are
partly counted already and tells only how many.  But every accepted click is
published in a window, still open in the job's state, or dropped, so

    late = valid - published - (open now - open before)

The clicks in open windows come from the state store as the batch left it.  They
are read after the batch is committed and never hold the job up.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from clickpulse.streaming.checkpoint_audit import open_windows
from clickpulse.streaming.click_count import PUBLISHED_METRICS, STAGE_METRICS, ClickCountPaths
from clickpulse.streaming.runner import exists
from clickpulse.streaming.upsert import read_batches, write_attempt

_COUNTERS = "batch_id long, messages long, valid long, rejected long, published long, open long"


class RecordCounters(StreamingQueryListener):
    """Writes the counters of one click count job, batch by batch.

    Add it with ``spark.streams.addListener``, or use :func:`counting_records`.
    """

    def __init__(self, spark: SparkSession, paths: ClickCountPaths) -> None:
        self._spark, self._paths = spark, paths
        self._id: str | None = None
        self.ended = threading.Event()
        self.error: Exception | None = None

    def _is_own(self, query_id: object) -> bool:
        """Whether this is the query that counts the windows of the job; its id lies in its checkpoint."""
        metadata = f"{self._paths.checkpoint('statistics')}/metadata"
        if self._id is None and exists(self._spark, metadata):
            self._id = self._spark.read.json(metadata).first()["id"]
        return str(query_id) == self._id

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        try:
            if self._is_own(progress.id) and STAGE_METRICS in progress.observedMetrics:
                self._write(progress.batchId, progress.observedMetrics)
        except Exception as error:  # listeners can't fail a query, so whoever waits for the counters gets it
            self.error = self.error or error

    def onQueryTerminated(self, event) -> None:
        if self._is_own(event.id):
            self.ended.set()

    def _write(self, batch_id: int, metrics: dict) -> None:
        stages, published = metrics[STAGE_METRICS], metrics.get(PUBLISHED_METRICS)
        still_open = open_windows(self._spark, self._paths, batch_id).agg(F.sum("click_count")).first()[0]
        row = (batch_id, stages["read"], stages["valid"], stages["rejected"], published and published["clicks"] or 0, still_open or 0)
        write_attempt(self._spark.createDataFrame([row], _COUNTERS).coalesce(1), f"{self._paths.counters}/batch={batch_id}")


@contextmanager
def counting_records(spark: SparkSession, paths: ClickCountPaths, timeout: float = 600) -> Iterator[RecordCounters]:
    """Keep the counters of a job that is run to its end, or stopped, inside the ``with`` block."""
    counters = RecordCounters(spark, paths)
    spark.streams.addListener(counters)
    try:
        yield counters
        if not counters.ended.wait(timeout):
            raise TimeoutError(f"the job below {paths.root} has not ended")
    finally:
        spark.streams.removeListener(counters)
    if counters.error is not None:
        raise counters.error


def read_record_counters(spark: SparkSession, paths: ClickCountPaths) -> DataFrame:
    """``batch_id, messages, valid, rejected, late`` of every batch that read messages, each batch once."""
    before = F.lag("open", 1, 0).over(Window.orderBy("batch_id"))  # one row per batch
    return (read_batches(spark, paths.counters, _COUNTERS)
            .withColumn("late", F.col("valid") - F.col("published") - (F.col("open") - before))
            .where("messages > 0").select("batch_id", "messages", "valid", "rejected", "late"))
