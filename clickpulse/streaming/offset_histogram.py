"""The recent-offset histogram as a live metric.

Per page, the state holds the all-time click count and the latest
``RESERVOIR_SIZE`` clicks by ``(seq, src_partition, src_offset)``.  Each
micro-batch merges its clicks into that sample (a partial selection, not a
sort of the batch), updates the count and emits the page's statistics in
update mode; a keyed table keeps the newest row per page.  At the end of the
input the table equals the table form of the histogram.  The tasks that read a
micro-batch pass on only the latest clicks of each page and how many there
were, so a page with many clicks is not left to the one task with its state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickpulse.functions.worker import ship_by_value
from clickpulse.operators.metrics import HISTOGRAM_QUANTILES, RESERVOIR_SIZE
from clickpulse.streaming.runner import run_to_end
from clickpulse.streaming.upsert import REPLACE, merger

ship_by_value(__name__)

STATS_SCHEMA = ("page string, n_total long, n long, min_seq long, max_seq long, mean_seq double, "
                "stddev_seq double, p50 double, p75 double, p95 double, p98 double, p99 double, p999 double")
STATE_SCHEMA = "n_total long, seqs array<long>, parts array<int>, offsets array<long>"
_VALUES = ("n_total", "n", "min_seq", "max_seq", "mean_seq", "stddev_seq",
           "p50", "p75", "p95", "p98", "p99", "p999")

#: Clicks that a reading task holds before it thins them out.
TASK_CLICKS = 1 << 18


def _thinned(clicks: pd.DataFrame) -> pd.DataFrame:
    """Each page's latest clicks; the very latest also counts those left out."""
    clicks = clicks.iloc[np.lexsort((clicks["src_offset"], clicks["src_partition"], clicks["seq"]))]
    pages = clicks.groupby("page", sort=False, dropna=False)
    later = pages.cumcount(ascending=False)
    clicks = clicks.assign(clicks=pages["clicks"].transform("sum").where(later == 0, 0))
    return clicks[later < RESERVOIR_SIZE]


def latest_clicks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The latest clicks per page of one task's input, with ``clicks`` adding up to all of them."""
    held, size = [], 0
    for chunk in chunks:
        held.append(chunk.assign(clicks=1))
        size += len(chunk)
        if size >= TASK_CLICKS:
            held = [_thinned(pd.concat(held))]
            size = len(held[0])
            if size > TASK_CLICKS // 2:  # many pages with few clicks each
                yield held[0]
                held, size = [], 0
    if size:
        yield _thinned(pd.concat(held))


def _latest(seqs: np.ndarray, parts: np.ndarray, offsets: np.ndarray, size: int):
    """The ``size`` greatest rows by (seq, part, offset)."""
    if len(seqs) > size:
        order = np.lexsort((offsets, parts, seqs))[-size:]
        seqs, parts, offsets = seqs[order], parts[order], offsets[order]
    return seqs, parts, offsets


def _update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        n_total, seqs, parts, offsets = state.get
        seqs = np.asarray(seqs, dtype="int64")
        parts = np.asarray(parts, dtype="int32")
        offsets = np.asarray(offsets, dtype="int64")
    else:
        n_total, seqs = 0, np.empty(0, dtype="int64")
        parts, offsets = np.empty(0, dtype="int32"), np.empty(0, dtype="int64")
    for chunk in chunks:
        n_total += int(chunk["clicks"].sum())
        seqs = np.concatenate([seqs, chunk["seq"].to_numpy(dtype="int64")])
        parts = np.concatenate([parts, chunk["src_partition"].to_numpy(dtype="int32")])
        offsets = np.concatenate([offsets, chunk["src_offset"].to_numpy(dtype="int64")])
        seqs, parts, offsets = _latest(seqs, parts, offsets, RESERVOIR_SIZE)
    state.update((int(n_total), seqs.tolist(), parts.tolist(), offsets.tolist()))
    sample = np.sort(seqs)
    n = len(sample)
    mean = float(sample.sum(dtype=object)) / n
    above = np.array([int(seq) - int(sample[0]) for seq in sample], dtype="float64")
    stddev = float(above.std(ddof=1)) if n > 1 else None
    quantiles = np.quantile(sample.astype("float64"), HISTOGRAM_QUANTILES, method="weibull")
    row = {"page": key[0], "n_total": n_total, "n": n, "min_seq": int(sample[0]), "max_seq": int(sample[-1]),
           "mean_seq": mean, "stddev_seq": stddev}
    row.update({name: float(q) for name, q in zip(("p50", "p75", "p95", "p98", "p99", "p999"), quantiles)})
    yield pd.DataFrame([row])


def offset_histogram_stream(valid_clicks: DataFrame) -> DataFrame:
    """Per-page histogram rows, re-emitted whenever a page gets clicks (update mode)."""
    return (valid_clicks.select("page", "seq", "src_partition", "src_offset")
            .mapInPandas(latest_clicks, "page string, seq long, src_partition int, src_offset long, clicks long")
            .groupBy("page")
            .applyInPandasWithState(_update, STATS_SCHEMA, STATE_SCHEMA, "update",
                                    GroupStateTimeout.NoTimeout))


def run_offset_histogram(valid_clicks: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the newest histogram row per page in a keyed table."""
    writer = offset_histogram_stream(valid_clicks).writeStream.outputMode("update").foreachBatch(
        merger(table, ["page"], list(_VALUES), REPLACE))
    run_to_end(writer, checkpoint)
