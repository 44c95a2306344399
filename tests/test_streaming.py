"""Streaming jobs: closed windows, late rows, restarts without loss or repeats."""

import os

from pyspark.sql import functions as F

from clickpulse.functions.wire import encode_click_payload
from clickpulse.operators.windows import window_counts
from clickpulse.sources.synthetic import synthetic_clicks


def land_topic(clicks, folder, name, partition=0, first_offset=0):
    """Write generated clicks as a landed topic file (one message per click)."""
    msgs = clicks.select(
        F.lit(partition).cast("int").alias("msg_partition"),
        (F.col("seq") + first_offset).alias("msg_offset"),
        F.col("event_ts").alias("log_ts"),
        F.lit("click-input").alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        encode_click_payload(F.col("event_ts"), F.col("page"), F.col("seq")).alias("payload"))
    msgs.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_generated_clicks_count_exactly(spark):
    counts = window_counts(synthetic_clicks(spark, 24000)).collect()
    assert len(counts) == 24 and {r["click_count"] for r in counts} == {1000}


def test_reading_tasks_pass_on_only_the_latest_clicks_of_a_page(monkeypatch):
    import pandas as pd
    from clickpulse.streaming import offset_histogram
    monkeypatch.setattr(offset_histogram, "TASK_CLICKS", 3000)
    clicks = pd.DataFrame({"page": ["hot"] * 9999 + ["cold"], "seq": range(10000), "src_partition": 0, "src_offset": range(10000)})
    clicks = clicks.sample(frac=1, random_state=1)
    got = pd.concat(offset_histogram.latest_clicks(clicks[at:at + 700] for at in range(0, 10000, 700)))
    assert got.groupby("page")["clicks"].sum().to_dict() == {"hot": 9999, "cold": 1}
    assert sorted(got["seq"]) == list(range(9499, 10000))
