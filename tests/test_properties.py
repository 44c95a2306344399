"""Laws that hold for any input: lossless round trips, conservation of counts, partition independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.functions.wire import WIRE_TS_PATTERN_24H, decode_click_payloads, encode_click_payload
from clickpulse.operators.windows import window_counts
from clickpulse.operators.words import running_word_counts, tokenize_lines, word_totals

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
EPOCH = dt.datetime(1970, 1, 1)

clicks_strategy = st.lists(
    st.tuples(st.integers(min_value=0, max_value=4_102_444_800_000),   # up to 2100-01-01
              st.text(max_size=12),
              st.integers(min_value=-2**63, max_value=2**63 - 1)),
    min_size=1, max_size=40)


@SETTINGS
@given(clicks_strategy)
def test_24_hour_layout_round_trips_exactly(spark, rows):
    df = spark.createDataFrame(rows, "ms long, page string, seq long")
    encoded = df.select("ms", encode_click_payload(F.timestamp_millis("ms"), F.col("page"), F.col("seq"),
                                                   WIRE_TS_PATTERN_24H).alias("payload"))
    back = decode_click_payloads(encoded, ts_pattern=WIRE_TS_PATTERN_24H).select(
        F.unix_millis("event_ts").alias("ms"), "page", "seq", "error")
    assert sorted(tuple(r) for r in back.collect()) == sorted((ms, p, s, None) for ms, p, s in rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**9), st.sampled_from(["/a", "/A", "/a/", "", "/b"])),
                min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_window_counts_conserve_clicks_and_ignore_partitioning(spark, rows, parts):
    clicks = spark.createDataFrame(rows, "ms long, page string").select(
        F.timestamp_millis("ms").alias("event_ts"), "page")
    one = sorted(tuple(r) for r in window_counts(clicks.repartition(1)).collect())
    many = sorted(tuple(r) for r in window_counts(clicks.repartition(parts)).collect())
    assert one == many
    assert sum(r[3] for r in one) == len(rows)
