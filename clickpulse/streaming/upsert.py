"""Tables that streaming jobs keep up to date batch by batch, idempotent on replay.

A merged table is a log of deltas: a micro-batch writes its own keys and values
as ``<table>/delta=<batch id>`` and nothing else, however large the table has
become.  Readers merge the deltas by key.  To keep them few, every
``FAN_IN`` deltas are merged into a run, every ``FAN_IN`` such runs into a
longer one, and so on, so a row is rewritten once per level and a reader meets a
number of pieces that grows with the logarithm of the batches.  Which deltas a
run covers follows from the batch id alone, and a missing run only means that
its parts are read instead.

Three merge rules are offered: ``add`` adds the values of a key up (per-batch
counts), ``replace`` takes those of its newest batch (the running totals a
streaming aggregation emits in update mode), ``least`` keeps the least (what
came first).  Columns carry their part in the
merge as metadata, which Parquet keeps.

Small tables that each batch computes anew are written whole instead, as
``<table>/version=<batch id>`` (:func:`write_version`).

Each attempt at a piece writes its own folder, nothing is overwritten or
deleted, and readers take the first complete attempt: a batch replayed after a
failure changes nothing.  Batch ids only count within one streaming query:
attempts carry the id of the query that wrote them, and a query with a new
checkpoint can't merge into a table that another one keeps.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.streaming.runner import exists, list_children

ADD = "add"
REPLACE = "replace"
LEAST = "least"
_KEY = "key"
#: Deltas, or runs, that are merged into the next longer run.
FAN_IN = 8
_VERSION = "version="
_DELTA = "delta="
_RUN = "run="
_ATTEMPT = "attempt="


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt below ``folder`` whose write completed, or None."""
    for name in sorted(list_children(spark, folder)):
        if name.startswith(_ATTEMPT) and exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def write_attempt(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` into a new attempt folder below ``folder``; return its path."""
    path = f"{folder}/{_ATTEMPT}{_writer(df.sparkSession)}.{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    return path


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """What a job wrote below ``folder`` batch by batch: one complete attempt of each.

    With a ``schema`` there may be no complete batch yet.
    """
    paths = [complete_attempt(spark, f"{folder}/{name}") for name in sorted(list_children(spark, folder))]
    complete = [path for path in paths if path]
    if schema and not complete:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*complete)


def _numbers(names: list[str], prefix: str) -> list[int]:
    """The numbers behind a prefix, greatest first."""
    return sorted((int(name[len(prefix):]) for name in names if name.startswith(prefix)), reverse=True)


def _pieces(spark: SparkSession, table: str, before: int | None = None, since: int = 0) -> list[str]:
    """The runs and deltas, newest first, that hold the batches from ``since`` up to ``before``, each batch once."""
    names = list_children(spark, table)
    runs = sorted(tuple(map(int, name[len(_RUN):].split("-"))) for name in names if name.startswith(_RUN))
    pieces, reached = [], before
    for batch in _numbers(names, _DELTA):
        if batch < since or reached is not None and batch >= reached:
            continue
        covers = [(first, f"{_RUN}{first}-{last}") for first, last in runs if last == batch and first >= since]
        for first, name in [*covers, (batch, f"{_DELTA}{batch}")]:
            path = complete_attempt(spark, f"{table}/{name}")
            if path:
                pieces.append(path)
                reached = first
                break
    return pieces


def read_keyed_table(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The table after its newest batch (older than ``before`` if given), or None."""
    pieces = _pieces(spark, table, before)
    if pieces:
        return _merged(spark, pieces)
    for version in _numbers(list_children(spark, table), _VERSION):
        path = (before is None or version < before) and complete_attempt(spark, f"{table}/{_VERSION}{version}")
        if path:
            return spark.read.parquet(path)
    return None


def _merged(spark: SparkSession, pieces: list[str]) -> DataFrame:
    """Pieces of a merged table, newest first, as one table with each key once."""
    schema = spark.read.parquet(pieces[0]).schema
    part = {field.name: field.metadata["merge"] for field in schema}
    rows = [spark.read.schema(schema).parquet(path).withColumn("_age", F.lit(age)) for age, path in enumerate(pieces)]
    merged = {name: F.coalesce(F.sum(name), F.lit(0)).cast(schema[name].dataType) if rule == ADD else
              F.min(name) if rule == LEAST else F.min_by(name, "_age") for name, rule in part.items() if rule != _KEY}
    if len(rows) == 1:
        return rows[0].drop("_age")
    return (reduce(DataFrame.unionByName, rows).groupBy(*[name for name, rule in part.items() if rule == _KEY])
            .agg(*[value.alias(name) for name, value in merged.items()])
            .select(*[F.col(name).alias(name, metadata={"merge": rule}) for name, rule in part.items()]))


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt of version ``batch_id`` of ``table``."""
    write_attempt(df, f"{table}/{_VERSION}{batch_id}")


def _writer(spark: SparkSession) -> str:
    """Id of the streaming query that runs now (it lives as long as its checkpoint), or ``batch``."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def merge_batch(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str],
                values: Sequence[str], rule: str = ADD) -> None:
    """Merge one micro-batch, which has each key once, into the keyed table."""
    if rule not in (ADD, REPLACE, LEAST):
        raise ValueError(f"unknown merge rule {rule!r}")
    spark = batch.sparkSession
    writer = _writer(spark)
    newest = _pieces(spark, table, since=max(_numbers(list_children(spark, table), _DELTA), default=0))
    if newest and (other := newest[0].rpartition(_ATTEMPT)[2].partition(".")[0]) != writer:
        raise ValueError(f"{table} is kept by streaming query {other}; {writer} started with a "
                         "new checkpoint and needs a table of its own")
    delta = f"{table}/{_DELTA}{batch_id}"
    if not complete_attempt(spark, delta):
        part = {**dict.fromkeys(keys, _KEY), **dict.fromkeys(values, rule)}
        write_attempt(batch.select(*[F.col(name).alias(name, metadata={"merge": own}) for name, own in part.items()]), delta)
    _merge_runs(spark, table, batch_id)


def _merge_runs(spark: SparkSession, table: str, batch_id: int) -> None:
    """Write the longest run that ends with this batch, if one does."""
    size = 1
    while (batch_id + 1) % (size * FAN_IN) == 0:
        size *= FAN_IN
    first = batch_id + 1 - size
    run = f"{table}/{_RUN}{first}-{batch_id}"
    if size > 1 and not complete_attempt(spark, run):
        write_attempt(_merged(spark, _pieces(spark, table, batch_id + 1, first)), run)


def merger(table: str, keys: Sequence[str], values: Sequence[str], rule: str = ADD):
    """A ``foreachBatch`` function merging each micro-batch into ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table, keys, values, rule)
    return merge
