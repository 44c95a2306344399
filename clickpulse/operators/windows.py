"""Clicks per key per time window.

Windows are epoch aligned, start inclusive and end exclusive, built with
``F.window`` so that the same expression serves tables and streams.  Counting
is a hash aggregate with a partial (map-side) count before the shuffle, which
also absorbs hot pages: a page with a third of all clicks still sends only one
partial row per window and map task over the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Window length of the click count job.
CLICK_WINDOW = "15 seconds"


def window_counts(clicks: DataFrame, time_col: str = "event_ts", key: str = "page",
                  duration: str = CLICK_WINDOW, slide: str | None = None,
                  count_col: str = "click_count") -> DataFrame:
    """Rows per (window, key): ``window_start, window_end, <key>, <count_col>``.

    ``slide`` shorter than ``duration`` gives overlapping (hopping) windows, in
    which every row is counted once per window that holds it.  Windows without
    rows are omitted.
    """
    window = F.window(F.col(time_col), duration, slide) if slide else F.window(F.col(time_col), duration)
    return (clicks.groupBy(window.alias("window"), F.col(key))
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    F.col(key), F.col(count_col)))


def sliding_counts(clicks: DataFrame, seconds: int = 60, slide_seconds: int = 15, time_col: str = "event_ts") -> DataFrame:
    """Clicks per page in windows of ``seconds`` that begin every ``slide_seconds``, a divisor of it.

    Clicks are counted once, in windows as long as a slide; each of these counts
    then goes to the sliding windows that hold it.
    """
    short = window_counts(clicks, time_col, duration=f"{slide_seconds} seconds")
    back = F.explode(F.array(*[F.expr(f"INTERVAL {n} SECONDS") for n in range(0, seconds, slide_seconds)]))
    return (short.select("window_start", "page", "click_count", back.alias("back"))
            .groupBy((F.col("window_start") - F.col("back")).alias("window_start"), "page")
            .agg(F.sum("click_count").alias("click_count"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
                    "page", "click_count"))


def truncate_ts(ts: Column, unit: str) -> Column:
    """Start of the epoch-aligned ``unit`` (``second``, ``minute``, ``hour``) holding ``ts``."""
    return F.date_trunc(unit, ts)


def page_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per page over the whole input, repeats included."""
    return clicks.groupBy("page").agg(F.count(F.lit(1)).alias("click_count"))


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """One click per distinct ``(event_ts, page, seq)``: repeated deliveries count once.

    The distinct is a hash aggregate on the three values, partial before the
    shuffle, so a burst of retries of one click collapses map-side.
    """
    return clicks.select("event_ts", "page", "seq").distinct()
