"""Ordered scans within groups that may be very large.

Running counts, running maxima and "previous row" values need the rows of a
group in order.  ``Window.partitionBy(group)`` would put each group into one
task, so a page or word holding a third of all rows would run on one core and
hold its rows in one task.  The scan here stays parallel whatever the skew:

1. Range-partition on ``(group, order...)``.  The order columns make the key
   unique, so the partitioner cuts even one huge group into equal slices.
2. Sort each slice, record its index and checkpoint it to the shared
   checkpoint folder.  Both passes below then see the same slices, and the
   lineage is cut, so a lost executor costs one slice, not the whole sort.
3. Aggregate per ``(slice, group)`` (a small table) and derive, for the
   first group of each slice, the value carried in from earlier slices.
   Only the first group of a slice can continue from an earlier slice, so
   the carry table has at most one row per slice: a proven bound, and the
   only data that goes through the driver.
4. Scan every slice in order over Arrow batches with numpy, starting the
   first group from its carried value.  Only this step runs Python; there is
   no built-in operator for a scan that spans partitions.  It looks at the
   group and the value alone; all other columns pass through as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.worker import ship_by_value

#: 1-based position of the row within its group.
RUNNING_COUNT = "count"
#: Greatest value among strictly earlier rows of the group (null for the first).
MAX_BEFORE = "max_before"
#: Value of the previous row of the group (null for the first).
PREVIOUS = "previous"

#: Target upper size of one slice; more rows get more slices.
ROWS_PER_SLICE = 20_000_000

_SLICE = "_scan_slice"
_GROUP = "_scan_group"

ship_by_value(__name__)


def ordered_scan(df: DataFrame, order_cols: Sequence[str], mode: str, *,
                 group_col: str | None = None, value_col: str | None = None,
                 out_col: str = "scan", num_slices: int | None = None) -> DataFrame:
    """Add ``out_col`` (bigint) computed by ``mode`` over rows ordered by ``order_cols``.

    ``order_cols`` must order the rows of a group totally (end with a unique
    key).  ``group_col`` (optional, never null) restarts the scan per group.
    ``value_col`` (a non-null bigint) feeds ``MAX_BEFORE`` and ``PREVIOUS``.
    """
    if mode not in (RUNNING_COUNT, MAX_BEFORE, PREVIOUS):
        raise ValueError(f"unknown scan mode {mode!r}")
    if mode != RUNNING_COUNT and value_col is None:
        raise ValueError(f"mode {mode!r} needs value_col")
    spark = df.sparkSession
    group = group_col or _GROUP
    if group_col is None:
        df = df.withColumn(_GROUP, F.lit(0))
    keys = [group, *order_cols]

    # The range partitioner samples its input and the checkpoint writes what
    # it counted: caching both sides lets each upstream row be computed once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    sliced = None
    try:
        slices = num_slices or slice_count(spark, source.count())
        sliced = (source.repartitionByRange(slices, *keys)
                  .sortWithinPartitions(*keys)
                  .withColumn(_SLICE, F.spark_partition_id())
                  .persist(StorageLevel.MEMORY_AND_DISK))
        checkpointed = sliced.checkpoint(eager=True)
    finally:
        if sliced is not None:
            sliced.unpersist()
        source.unpersist()
    sliced = checkpointed

    carries = _carry_in(sliced, group, order_cols, mode, value_col)
    carry_bc = spark.sparkContext.broadcast(carries)

    out_schema = T.StructType([f for f in sliced.schema.fields] + [T.StructField(out_col, T.LongType())])
    scanned = sliced.mapInArrow(_slice_scanner(mode, group, value_col, out_col, carry_bc), out_schema)
    drop = [_SLICE] + ([_GROUP] if group_col is None else [])
    return scanned.drop(*drop)


def slice_count(spark, rows: int) -> int:
    """Slices for ``rows`` rows: at least the shuffle partitions, at most ``ROWS_PER_SLICE`` rows each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_SLICE))


def _carry_in(sliced: DataFrame, group: str, order_cols: Sequence[str], mode: str,
              value_col: str | None) -> dict[int, int]:
    """Value carried into the first group of each slice from earlier slices."""
    if mode == RUNNING_COUNT:
        part = F.count(F.lit(1))
    elif mode == MAX_BEFORE:
        part = F.max(value_col)
    else:
        part = F.max_by(value_col, F.struct(*order_cols))
    summary = sliced.groupBy(_SLICE, group).agg(part.alias("_part"))
    earlier = Window.partitionBy(group).orderBy(_SLICE)
    if mode == RUNNING_COUNT:
        carry = F.sum("_part").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    elif mode == MAX_BEFORE:
        carry = F.max("_part").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    else:
        carry = F.lag("_part", 1).over(earlier)
    first_group = F.min(group).over(Window.partitionBy(_SLICE))
    rows = (summary.select(_SLICE, group, carry.alias("_carry"), first_group.alias("_first"))
            .where((F.col(group) == F.col("_first")) & F.col("_carry").isNotNull())
            .select(_SLICE, "_carry")
            .collect())
    return {int(r[_SLICE]): int(r["_carry"]) for r in rows}


def _slice_scanner(mode, group, value_col, out_col, carry_bc):
    def scan(batches):
        carries = carry_bc.value
        started = False
        last_group = None
        state = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            groups = batch.column(group).to_numpy(zero_copy_only=False)
            if not started:
                started = True
                state = carries.get(batch.column(_SLICE)[0].as_py())
                last_group = groups[0] if state is not None else None
            continuing = state is not None and groups[0] == last_group
            new_run = np.empty(n, dtype=bool)
            new_run[0] = not continuing
            if n > 1:
                new_run[1:] = groups[1:] != groups[:-1]
            run = np.cumsum(new_run)
            in_first_run = run == run[0]
            idx = np.arange(n)
            if mode == RUNNING_COUNT:
                run_start = np.maximum.accumulate(np.where(new_run, idx, 0))
                out = idx - run_start + 1
                if continuing:
                    out = np.where(in_first_run, out + state, out)
                result = pd.Series(out, dtype="int64")
                state = int(out[-1])
            else:
                values = pd.Series(batch.column(value_col).to_numpy(zero_copy_only=False), dtype="Int64")
                keyed = values.groupby(run)
                if mode == MAX_BEFORE:
                    inclusive = keyed.cummax()
                    result = inclusive.groupby(run).shift(1)
                    if continuing:
                        first = result[in_first_run]
                        result[in_first_run] = first.where(first.isna() | (first >= state), state).fillna(state)
                        last_incl = inclusive.iat[-1]
                        state = int(max(last_incl, state)) if bool(in_first_run[-1]) else int(last_incl)
                    else:
                        state = int(inclusive.iat[-1])
                else:
                    result = keyed.shift(1)
                    if continuing:
                        result.iat[0] = state
                    state = int(values.iat[-1])
            last_group = groups[-1]
            scanned = pa.array(result.astype("Int64"), type=pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scanned], names=[*batch.schema.names, out_col])
    return scan
