"""Validation and decoding of raw topic messages.

``decode_clicks`` turns every message into a typed click or a rejection
reason.  It is a narrow projection: no shuffle, no Python, so it streams
through the scan and fuses with whatever follows in the same stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.wire import decode_click_payloads

DECODED_COLUMNS = ("src_partition", "src_offset", "event_ts", "page", "seq", "error")


def decode_clicks(topic: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per message: topic position, ``event_ts``, ``page``, ``seq`` and ``error``.

    ``keep`` names envelope columns to carry along (for example ``log_ts`` or
    ``payload``), or the decoder's ``ts_is_text``.
    """
    envelope = topic.select(
        F.col("msg_partition").alias("src_partition"),
        F.col("msg_offset").alias("src_offset"),
        *[F.col(c) for c in dict.fromkeys([*keep, "payload"]) if c != "ts_is_text"],
    )
    decoded = decode_click_payloads(envelope, "payload")
    return decoded.select(*DECODED_COLUMNS, *[F.col(c) for c in keep])


def valid_clicks(topic: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded clicks without rejections; producer retries stay separate rows."""
    return decode_clicks(topic, keep).where(F.col("error").isNull()).drop("error")


def quarantine(topic: DataFrame) -> DataFrame:
    """Side output of invalid messages with position, arrival time, reason and original bytes."""
    return (decode_clicks(topic, keep=("log_ts", "payload"))
            .where(F.col("error").isNotNull())
            .select("src_partition", "src_offset", "log_ts", "error", "payload"))


def reject_reason_counts(topic: DataFrame) -> DataFrame:
    """Messages per rejection reason; reasons that do not occur are omitted."""
    return (decode_clicks(topic).where(F.col("error").isNotNull())
            .groupBy("error").agg(F.count(F.lit(1)).alias("messages")))
