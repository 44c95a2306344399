"""Keeping the current page catalog up to date from its change capture stream.

Each micro-batch of captured changes is first merged into a change log keyed
by ``change_id`` (a redelivered change replaces itself).  The pages the
batch touches are then folded again from the snapshot and their full change
history, in ``change_id`` order, and their rows replace (or, for deleted
pages, remove) the old rows of the current catalog table.  Refolding the
touched pages makes late and out-of-order changes land where their id puts
them; every table version is rebuilt from the previous version and the
batch, so a replayed batch writes the same tables again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.catalog import FIELDS, apply_changes
from clickpulse.streaming.runner import run_to_end
from clickpulse.streaming.upsert import REPLACE, merge_batch, read_keyed_table, write_version

CATALOG_COLUMNS = ("page_id", "path", "section_id", "title", "last_change_id")
_CHANGE_VALUES = ("page_id", "op", *FIELDS, "change_ts", "captured_ts")


def sync_batch(changes: DataFrame, batch_id: int, snapshot: DataFrame, log_table: str,
               catalog_table: str) -> None:
    """Apply one micro-batch of changes to the change log and the current catalog."""
    spark = changes.sparkSession
    merge_batch(changes.dropDuplicates(["change_id"]), batch_id, log_table, ["change_id"],
                list(_CHANGE_VALUES), REPLACE)
    log = read_keyed_table(spark, log_table, before=batch_id + 1)
    touched = changes.select("page_id").distinct()
    refolded = apply_changes(snapshot.join(touched, "page_id", "left_semi"),
                             log.join(touched, "page_id", "left_semi"))
    current = read_keyed_table(spark, catalog_table, before=batch_id)
    if current is None:
        current = snapshot.select(*CATALOG_COLUMNS[:-1], F.lit(None).cast("bigint").alias("last_change_id"))
    kept = current.select(*CATALOG_COLUMNS).join(touched, "page_id", "left_anti")
    write_version(kept.unionByName(refolded.select(*CATALOG_COLUMNS)), catalog_table, batch_id)


def run_catalog_sync(changes_stream: DataFrame, snapshot: Callable[[], DataFrame], log_table: str,
                     catalog_table: str, checkpoint: str) -> None:
    """Run the change stream to its end; ``snapshot()`` reads the catalog snapshot."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sync_batch(batch, batch_id, snapshot(), log_table, catalog_table)

    run_to_end(changes_stream.writeStream.foreachBatch(write_batch), checkpoint)
