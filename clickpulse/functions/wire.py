"""Wire format of the click and statistics records, as column expressions.

A click message is one UTF-8 JSON object ``{"timestamp":…,"page":…,"offset":…}``.
The timestamp is written ``dd-MM-yyyy hh:mm:ss:SSS`` in UTC on a 12-hour clock
without an AM/PM marker (13:05 is written 01:05 and reads back as 01:05), or
sent as a number of epoch milliseconds.  The offset is the producer's sequence
number, not the topic offset.

Decoding is a short chain of projections of built-in expressions (JSON parsing
into variant fields, type checks, ``try_`` conversions), so it runs on the
executors next to the scan and never raises on bad input: every message gets
either a typed click or the first failing check.  Messages exactly as
:func:`encode_click_payload` writes them are nearly all of a topic; their fields
stand at known places and are read from there, without a JSON parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import require_utc

#: Timestamp text of the wire format: 12-hour clock, no AM/PM marker.
WIRE_TS_PATTERN = "dd-MM-yyyy hh:mm:ss:SSS"
#: Lossless 24-hour variant of the same layout, for pipelines that own both ends.
WIRE_TS_PATTERN_24H = "dd-MM-yyyy HH:mm:ss:SSS"

#: The only keys a click object may carry.
CLICK_FIELDS = ("timestamp", "page", "offset")

#: Rejection reasons, in the order the checks run.
NOT_JSON = "not_json"
UNKNOWN_FIELD = "unknown_field"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_OFFSET = "bad_offset"
REJECT_REASONS = (NOT_JSON, UNKNOWN_FIELD, MISSING_FIELD, BAD_TIMESTAMP, BAD_OFFSET)

# Exact shape of the timestamp text; the pattern alone would accept less strict input.
_TS_TEXT_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}\z"
_SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
#: Timestamp text that faulty producers send instead, which names one moment all the same.
ISO_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_ISO_TEXT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# A click as this library writes it.  The page has no character that JSON would escape.
_PLAIN_CLICK = (r'^\{"timestamp":"[0-3][0-9]-[01][0-9]-(?!0000)[0-9]{4} (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9]:[0-9]{3}",'
                r'"page":"[^"\\\x00-\x1f]*+","offset":(?:0|[1-9][0-9]{0,17})\}\z')
# Places in it, from 1: of the timestamp's text and of the page.
_PLAIN_TS, _PLAIN_PAGE = 15, 48
_TO_END = 2**31 - 1
# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
_MIN_EPOCH_MS = -62135596800000
_MAX_EPOCH_MS = 253402300799999

_CLICK_FIELDS_DDL = "struct<timestamp: variant, page: variant, offset: variant>"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_number_type(type_name: Column) -> Column:
    return (type_name.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE")
            | type_name.startswith("DECIMAL"))


def _plain_ts(text: Column) -> Column:
    """Time of a plain click, null if there is no such date; 12 o'clock is hour 0."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, _PLAIN_TS + start, length)

    hour = F.when(part(11, 2) == "12", F.lit("00")).otherwise(part(11, 2))
    return F.concat(part(6, 4), F.lit("-"), part(3, 2), F.lit("-"), part(0, 2), F.lit(" "), hour, part(13, 6),
                    F.lit("."), part(20, 3)).try_cast("timestamp")


def decode_click_payloads(df: DataFrame, payload: str = "payload",
                          ts_pattern: str = WIRE_TS_PATTERN, lenient: bool = False) -> DataFrame:
    """Add ``event_ts``, ``page``, ``seq``, ``error`` and ``ts_is_text`` decoded from a binary payload column.

    ``ts_is_text`` tells timestamps written as text, whose clock may leave the
    half of the day open, from exact numbers.

    Valid payloads give ``error`` null and the values set; others give
    the values null and ``error`` set to the first failing check:

    * ``not_json``: null, empty, not UTF-8, or not one JSON object;
    * ``unknown_field``: a key other than timestamp, page and offset;
    * ``missing_field``: timestamp or page absent, null or of the wrong JSON type;
    * ``bad_timestamp``: not an integer number of epoch milliseconds and not a
      real date in ``ts_pattern`` (hours 01-12, where 12 is hour 0);
    * ``bad_offset``: offset is not absent, null, an integer, or a string
      holding a signed decimal integer.

    ``lenient`` accepts what a faulty producer wrote if its meaning is clear:
    other keys are passed over, and timestamp text may also be on a 24-hour
    clock with hour 00 or 13-23, or in ISO form.

    The work is staged over a few projections so that each payload is parsed
    once and every stage stays small enough for whole-stage code generation.
    Timestamps are read in UTC: the session time zone is pinned to UTC.
    """
    require_utc(df.sparkSession)
    passthrough = [F.col(c) for c in df.columns]
    # Stage 1: parse once.  Keys decide "is one object", variant fields keep JSON types.
    # Plain clicks are null to the parser.
    valid_text = F.when(F.is_valid_utf8(F.col(payload).cast("string")), F.col(payload).cast("string"))
    plain = F.coalesce(F.col("_text").rlike(_PLAIN_CLICK), F.lit(False)) if ts_pattern == WIRE_TS_PATTERN else F.lit(False)
    texts = df.select(*passthrough, valid_text.alias("_text")).select(*passthrough, "_text", plain.alias("_plain"))
    text = F.when(~F.col("_plain"), F.col("_text"))
    parsed = texts.select(
        *passthrough, "_plain", F.when(F.col("_plain"), F.col("_text")).alias("_plain_text"),
        F.col("_text").isNull().alias("_bad_bytes"),
        F.json_object_keys(text).alias("_keys"),
        # Inside brackets, text after the object would make a second element or no JSON at all.
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).alias("_objects"),
        F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v: {_CLICK_FIELDS_DDL}>",
                    {"allowSingleQuotes": "false"})["v"].alias("_f"),
    ).select(
        *passthrough, "_plain", "_plain_text", "_bad_bytes", "_f",
        F.when((F.col("_objects") == 1) & F.col("_f").isNotNull(), F.col("_keys")).alias("_keys"),
    )
    # Stage 2: JSON type and raw value of each field.
    typed = parsed.select(
        *passthrough, "_plain", "_plain_text", "_bad_bytes", "_keys",
        F.schema_of_variant("_f.timestamp").alias("_ts_type"),
        F.schema_of_variant("_f.page").alias("_page_type"),
        F.schema_of_variant("_f.offset").alias("_offset_type"),
        "_f",
    )
    # Stage 3: raw values, each read only when its JSON type fits (failed casts are costly).
    ts_type, page_type, offset_type = F.col("_ts_type"), F.col("_page_type"), F.col("_offset_type")
    valued = typed.select(
        *passthrough, "_plain", "_plain_text", "_bad_bytes", "_keys", "_ts_type", "_page_type", "_offset_type",
        F.when(ts_type == "STRING", F.variant_get("_f.timestamp", "$", "string")).alias("_ts_text"),
        F.when(ts_type.isin(*_INTEGER_TYPES), F.variant_get("_f.timestamp", "$", "bigint")).alias("_ts_long"),
        F.when(page_type == "STRING", F.variant_get("_f.page", "$", "string")).alias("_page"),
        F.when(offset_type == "STRING", F.variant_get("_f.offset", "$", "string")).alias("_offset_text"),
        F.when(offset_type.isin(*_INTEGER_TYPES), F.variant_get("_f.offset", "$", "bigint"))
        .alias("_offset_long"),
    )
    ts_text, ts_long = F.col("_ts_text"), F.col("_ts_long")
    offset_text = F.col("_offset_text")
    # Stage 4: converted values and the checks.
    event_ts = (
        F.when(ts_type == "STRING",
               F.when(ts_text.rlike(_TS_TEXT_SHAPE), F.try_to_timestamp(ts_text, F.lit(ts_pattern))))
        .when(ts_type.isin(*_INTEGER_TYPES) & ts_long.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS),
              F.timestamp_millis(ts_long))
    )
    if lenient:
        clear = F.when(ts_text.rlike(_TS_TEXT_SHAPE), F.try_to_timestamp(ts_text, F.lit(WIRE_TS_PATTERN_24H))).when(
            ts_text.rlike(_ISO_TEXT_SHAPE), F.try_to_timestamp(ts_text, F.lit(ISO_TS_PATTERN)))
        event_ts = F.coalesce(event_ts, clear)
    seq = (
        F.when(offset_type.isNull() | (offset_type == "VOID"), F.lit(0).cast("bigint"))
        .when(offset_type.isin(*_INTEGER_TYPES), F.col("_offset_long"))
        .when((offset_type == "STRING") & offset_text.rlike(_SIGNED_INTEGER_TEXT),
              offset_text.try_cast("bigint"))
    )
    keys = F.col("_keys")
    missing_field = (
        ts_type.isNull() | ~((ts_type == "STRING") | _is_number_type(ts_type))
        | page_type.isNull() | (page_type != "STRING")
    )
    is_plain, plain_text = F.col("_plain"), F.col("_plain_text")
    unknown_field = F.lit(not lenient) & (F.size(F.array_except(keys, F.array(*[F.lit(k) for k in CLICK_FIELDS]))) > 0)
    checked = valued.select(
        *passthrough,
        F.when(is_plain, F.substring_index(F.substring(plain_text, _PLAIN_PAGE, _TO_END), '"', 1)).otherwise(F.col("_page")).alias("_page"),
        F.when(is_plain, _plain_ts(plain_text)).otherwise(event_ts).alias("_event_ts"),
        F.when(is_plain, F.rtrim(F.substring_index(plain_text, ":", -1), F.lit("}")).try_cast("bigint")).otherwise(seq).alias("_seq"),
        (~is_plain & (F.col("_bad_bytes") | keys.isNull())).alias("_not_json"),
        (~is_plain & unknown_field).alias("_unknown_field"),
        (~is_plain & missing_field).alias("_missing_field"),
        (is_plain | (ts_type == "STRING")).alias("_ts_is_text"),
    )
    error = (
        F.when(F.col("_not_json"), F.lit(NOT_JSON))
        .when(F.col("_unknown_field"), F.lit(UNKNOWN_FIELD))
        .when(F.col("_missing_field"), F.lit(MISSING_FIELD))
        .when(F.col("_event_ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("_seq").isNull(), F.lit(BAD_OFFSET))
    )
    flagged = checked.select(*passthrough, "_event_ts", "_page", "_seq", "_ts_is_text", error.alias("error"))
    valid = F.col("error").isNull()
    decoded = F.struct(
        F.when(valid, F.col("_event_ts")).alias("event_ts"),
        F.when(valid, F.col("_page")).alias("page"),
        F.when(valid, F.col("_seq")).alias("seq"),
        F.col("error"),
        F.when(valid, F.col("_ts_is_text")).alias("ts_is_text"),
    )
    # The one-row generator is a barrier for the optimizer: a later filter on
    # the decoded columns (say ``error IS NULL``) stays above it instead of
    # being rewritten into the parsing expressions and evaluated twice.
    return flagged.select(*passthrough, F.inline(F.array(decoded)))


def decode_statistics_messages(df: DataFrame, key: str = "msg_key", payload: str = "payload") -> DataFrame:
    """Add ``window_start``, ``page`` and ``click_count`` read from statistics messages; all null if invalid.

    The key gives the window and the page, which may hold further bars.  The
    payload must be one JSON object with an integer ``count``; its own times
    are on a clock that leaves the half of the day open and aren't used.
    """
    require_utc(df.sparkSession)
    name, text = F.col("_name"), F.col("_text")
    start = F.substring_index(name, "|", 1)
    texts = df.select("*", *[F.when(F.is_valid_utf8(F.col(column).cast("string")), F.col(column).cast("string")).alias(to)
                             for column, to in ((key, "_name"), (payload, "_text"))])
    parsed = texts.select(
        *df.columns,
        F.when(F.contains(name, F.lit("|")) & start.rlike(r"^-?[0-9]+\z"), start.try_cast("bigint")).alias("_start"),
        F.substring(name, F.length(start) + 2, F.length(name)).alias("_page"),
        # Inside brackets, text after the object would make a second element or no JSON at all.
        F.when((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.json_object_keys(text).isNotNull(),
               F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v: struct<count: variant>>",
                           {"allowSingleQuotes": "false"})["v"]["count"]).alias("_count"))
    count = F.when(F.schema_of_variant("_count").isin(*_INTEGER_TYPES), F.variant_get("_count", "$", "bigint"))
    counted = parsed.select(*df.columns, "_start", "_page", count.alias("_count"))
    valid = F.col("_start").between(_MIN_EPOCH_MS, _MAX_EPOCH_MS) & F.col("_count").isNotNull()
    return counted.select(*df.columns, F.when(valid, F.timestamp_millis("_start")).alias("window_start"),
                          F.when(valid, F.col("_page")).alias("page"), F.when(valid, F.col("_count")).alias("click_count"))


def format_wire_ts(ts: Column, ts_pattern: str = WIRE_TS_PATTERN) -> Column:
    """Render a timestamp in the wire layout (UTC session time zone assumed)."""
    return F.date_format(ts, ts_pattern)


def encode_click_payload(event_ts: Column, page: Column, seq: Column,
                         ts_pattern: str = WIRE_TS_PATTERN) -> Column:
    """UTF-8 bytes of ``{"timestamp":T,"page":P,"offset":N}``, keys in that order.

    JSON string escaping is the standard one: quote, backslash and control
    characters are escaped; slashes and non-ASCII characters are written as is.
    """
    body = F.to_json(F.struct(
        format_wire_ts(event_ts, ts_pattern).alias("timestamp"),
        page.alias("page"),
        seq.cast("bigint").alias("offset"),
    ), {"ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")


def encode_statistics_payload(window_start: Column, window_end: Column, page: Column,
                              count: Column, ts_pattern: str = WIRE_TS_PATTERN) -> Column:
    """UTF-8 bytes of ``{"windowStart":S,"windowEnd":E,"page":P,"count":N}``."""
    body = F.to_json(F.struct(
        format_wire_ts(window_start, ts_pattern).alias("windowStart"),
        format_wire_ts(window_end, ts_pattern).alias("windowEnd"),
        page.alias("page"),
        count.cast("bigint").alias("count"),
    ), {"ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")


def statistics_message_key(window_start: Column, page: Column) -> Column:
    """Deterministic message key ``<window start epoch ms>|<page>`` as bytes.

    Topic sinks deliver at least once; readers drop repeats by this key.
    """
    return F.encode(F.concat(F.unix_millis(window_start).cast("string"), F.lit("|"), page), "UTF-8")


def archive_message_key(src_partition: Column, src_offset: Column) -> Column:
    """Deterministic key ``<partition>:<offset>`` of an archived click, as bytes."""
    return F.encode(F.concat(src_partition.cast("string"), F.lit(":"), src_offset.cast("string")), "UTF-8")
