"""Wire codec: decoding rules, rejection reasons and the re-encoded bytes."""

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.wire import (decode_click_payloads, encode_click_payload,
                                       encode_statistics_payload, statistics_message_key)

# Made-up payloads covering each wire rule (not taken from any real topic).
CASES = [
    (b'{"timestamp":"01-01-1970 12:00:00:000","page":"/help","offset":0}', (0, "/help", 0, None)),
    (b'{"timestamp":"01-01-1970 01:00:00:000","page":"/a","offset":1}', (3600000, "/a", 1, None)),
    (b'{"timestamp":15000,"page":"/a","offset":1}', (15000, "/a", 1, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a"}', (15, "/a", 0, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":null}', (15, "/a", 0, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":"7"}', (15, "/a", 7, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":"-7"}', (15, "/a", -7, None)),
    (b'{ "offset" : 2 , "page" : "/A/" , "timestamp" : 5 }', (5, "/A/", 2, None)),
    (b'{"timestamp":5,"page":"","offset":2}', (5, "", 2, None)),
    (b'{"timestamp":5,"page":"/caf\\u00e9","offset":2}', (5, "/café", 2, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":1,"z":1}', (None, None, None, "unknown_field")),
    (b'{"timestamp":"32-01-1970 01:00:00:000","page":"/a","offset":1}', (None, None, None, "bad_timestamp")),
    (b'{"timestamp":"01-01-1970 13:00:00:000","page":"/a","offset":1}', (None, None, None, "bad_timestamp")),
    (b'{"timestamp":"01-01-1970 00:00:00:000","page":"/a","offset":1}', (None, None, None, "bad_timestamp")),
    (b'{"timestamp":"1970-01-01T00:00:00Z","page":"/a","offset":1}', (None, None, None, "bad_timestamp")),
    (b'{"timestamp":1.5,"page":"/a","offset":1}', (None, None, None, "bad_timestamp")),
    (b'{"page":"/a"}', (None, None, None, "missing_field")),
    (b'{"timestamp":15000}', (None, None, None, "missing_field")),
    (b'{"timestamp":15000,"page":null}', (None, None, None, "missing_field")),
    (b'{"timestamp":true,"page":"/a"}', (None, None, None, "missing_field")),
    (b'{"timestamp":15000,"page":7}', (None, None, None, "missing_field")),
    (b'{"timestamp":15000,"page":"/a","offset":""}', (None, None, None, "bad_offset")),
    (b'{"timestamp":15000,"page":"/a","offset":true}', (None, None, None, "bad_offset")),
    (b'{"timestamp":15000,"page":"/a","offset":[1]}', (None, None, None, "bad_offset")),
    (b'{"timestamp":15000,"page":"/a","offset":"1e3"}', (None, None, None, "bad_offset")),
    (b'{bad', (None, None, None, "not_json")),
    (b'null', (None, None, None, "not_json")),
    (b'[1]', (None, None, None, "not_json")),
    (b'', (None, None, None, "not_json")),
    (None, (None, None, None, "not_json")),
    (b'\xff\xfe{\x00', (None, None, None, "not_json")),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offs', (None, None, None, "not_json")),
]


def test_decode_rules(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "i int, payload binary")
    out = decode_click_payloads(df).select("i", F.unix_millis("event_ts").alias("ms"), "page", "seq", "error")
    got = {r["i"]: (r["ms"], r["page"], r["seq"], r["error"]) for r in out.collect()}
    for i, (payload, expected) in enumerate(CASES):
        assert got[i] == expected, payload


# Made-up payloads that look, or nearly look, like what the encoder writes.
NEARLY_PLAIN = [
    (b'{"timestamp":"29-02-2024 12:30:59:999","page":"/a:b}","offset":999999999999999999}', (1709166659999, "/a:b}", 999999999999999999, None)),
    ('{"timestamp":"31-12-1899 11:00:00:001","page":"/caf\u00e9 \U0001f600","offset":10}'.encode(), (-2209035599999, "/caf\u00e9 \U0001f600", 10, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"","offset":0}', (15, "", 0, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":9223372036854775807}', (15, "/a", 2**63 - 1, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":-7}', (15, "/a", -7, None)),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a\\"b","offset":7}', (15, '/a"b', 7, None)),
    (b'{"timestamp":"29-02-2023 12:30:59:999","page":"/a","offset":7}', (None, None, None, "bad_timestamp")),
    (b'{"timestamp":"01-01-0000 12:00:00:015","page":"/a","offset":7}', (-62167219199985, "/a", 7, None)),
    (b'{"timestamp":"01-01-1970 12:60:00:015","page":"/a","offset":7}', (None, None, None, "bad_timestamp")),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":07}', (None, None, None, "not_json")),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a\xff","offset":7}', (None, None, None, "not_json")),
    (b'{"timestamp":"01-01-1970 12:00:00:015","page":"/a","offset":7}}', (None, None, None, "not_json")),
]


def test_plain_clicks_are_read_as_a_json_parser_reads_them(spark):
    # A space before the brace takes a payload past the reading by place.
    rows = [(i, p, b" " + p) for i, (p, _) in enumerate(NEARLY_PLAIN)]
    df = spark.createDataFrame(rows, "i int, plain binary, spaced binary")
    for column in ("plain", "spaced"):
        out = decode_click_payloads(df, column).select("i", F.unix_millis("event_ts").alias("ms"), "page", "seq", "error", "ts_is_text")
        for r in out.collect():
            payload, expected = NEARLY_PLAIN[r["i"]]
            assert (r["ms"], r["page"], r["seq"], r["error"]) == expected, (column, payload)
            assert r["ts_is_text"] == (None if r["error"] else True)


def test_plain_clicks_never_reach_the_json_parser(spark):
    plan = decode_click_payloads(spark.createDataFrame([(CASES[0][0],)], "payload binary"))._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN NOT _plain" in plan


def test_encode_click_matches_wire_layout(spark):
    df = spark.createDataFrame([(0, "/help", 0), (13 * 3600000 + 5 * 60000, '/q"x\\', 7)],
                               "ms long, page string, seq long")
    out = df.select(encode_click_payload(F.timestamp_millis("ms"), F.col("page"), F.col("seq"))
                    .cast("string").alias("p")).collect()
    assert out[0]["p"] == '{"timestamp":"01-01-1970 12:00:00:000","page":"/help","offset":0}'
    assert out[1]["p"] == '{"timestamp":"01-01-1970 01:05:00:000","page":"/q\\"x\\\\","offset":7}'


def test_encode_statistics_and_key(spark):
    df = spark.createDataFrame([(0, "/help", 1000)], "ms long, page string, n long")
    start = F.timestamp_millis("ms")
    row = df.select(
        encode_statistics_payload(start, start + F.expr("INTERVAL 15 SECONDS"), F.col("page"), F.col("n"))
        .cast("string").alias("p"),
        statistics_message_key(start, F.col("page")).cast("string").alias("k")).first()
    assert row["p"] == ('{"windowStart":"01-01-1970 12:00:00:000","windowEnd":"01-01-1970 12:00:15:000",'
                        '"page":"/help","count":1000}')
    assert row["k"] == "0|/help"


@pytest.mark.parametrize("hour", [0, 5, 11, 12, 13, 23])
def test_round_trip_loses_only_the_afternoon(spark, hour):
    ms = hour * 3600000 + 123
    df = spark.createDataFrame([(ms, "/r", 3)], "ms long, page string, seq long")
    encoded = df.select(encode_click_payload(F.timestamp_millis("ms"), F.col("page"), F.col("seq")).alias("payload"))
    back = decode_click_payloads(encoded).select(F.unix_millis("event_ts").alias("ms"), "page", "seq").first()
    expected = ms if hour < 12 else ms - 12 * 3600000
    assert (back["ms"], back["page"], back["seq"]) == (expected, "/r", 3)
