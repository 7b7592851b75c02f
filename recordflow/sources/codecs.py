"""Typed ingest of keyed records.

:func:`decode_records` turns raw byte records into typed ones using each
topic's declared key and value formats from the topic catalog, and tags every
record that cannot be decoded with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.wire import bytes_to_int, bytes_to_long, utf8_decode
from recordflow.sources.tables import distinct_records

# Rejection reasons, in the order they are tested.
UNKNOWN_TOPIC = "unknown_topic"
BAD_KEY_LENGTH = "bad_key_length"
BAD_VALUE_LENGTH = "bad_value_length"
UNKNOWN_FORMAT = "unknown_format"

# Formats that keys and values can be decoded from.
FORMATS = ("string", "int", "long")


def _width(fmt) -> F.Column:
    return F.when(fmt == "int", F.lit(4)).when(fmt == "long", F.lit(8))


def tag_decoded(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode distinct raw records by their topic's formats, tagging rejects.

    Output: topic, partition_id, log_offset, created_at, key, value (bytes as
    read), key_string, key_int, key_long, value_string, value_int, value_long, reason.  ``reason``
    is null for decoded records; otherwise the first failing rule:
    unknown topic, then a non-null int/long key of the wrong length, then a
    non-null int/long value of the wrong length, then a format that cannot be
    decoded (rather than decoding to nothing).  Invalid UTF-8 is repaired,
    never rejected.  Each field is decoded into the column of its own format.
    """
    formats = catalog.select(
        "topic",
        F.lower(F.trim("key_format")).alias("_kf"),
        F.lower(F.trim("value_format")).alias("_vf"),
    )
    df = distinct_records(raw).join(formats, "topic", "left")
    kf, vf = F.col("_kf"), F.col("_vf")
    key, value = F.col("key"), F.col("value")
    reason = (
        F.when(kf.isNull(), F.lit(UNKNOWN_TOPIC))
        .when(key.isNotNull() & (F.length(key) != _width(kf)), F.lit(BAD_KEY_LENGTH))
        .when(value.isNotNull() & (F.length(value) != _width(vf)), F.lit(BAD_VALUE_LENGTH))
        .when(~kf.isin(*FORMATS) | ~vf.isin(*FORMATS), F.lit(UNKNOWN_FORMAT))
    )
    ok = reason.isNull()
    return df.select(
        "topic", "partition_id", "log_offset", "created_at", "key", "value",
        F.when(ok & (kf == "string"), utf8_decode(key)).alias("key_string"),
        F.when(ok & (kf == "int"), bytes_to_int(key)).alias("key_int"),
        F.when(ok & (kf == "long"), bytes_to_long(key)).alias("key_long"),
        F.when(ok & (vf == "string"), utf8_decode(value)).alias("value_string"),
        F.when(ok & (vf == "int"), bytes_to_int(value)).alias("value_int"),
        F.when(ok & (vf == "long"), bytes_to_long(value)).alias("value_long"),
        reason.alias("reason"),
    )


def decode_records(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted records with typed key and value columns (see :func:`tag_decoded`)."""
    return (tag_decoded(raw, catalog).where(F.col("reason").isNull())
            .select("topic", "partition_id", "log_offset", "created_at",
                    "key_string", "key_int", "key_long", "value_string", "value_int", "value_long"))


def decode_rejects(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records set aside by :func:`tag_decoded`, with their bytes and reason."""
    return (tag_decoded(raw, catalog).where(F.col("reason").isNotNull())
            .select("topic", "partition_id", "log_offset", "key", "value", "reason"))


def decode_int_keyed(raw: DataFrame) -> DataFrame:
    """Decode int keys and UTF-8 values of one topic's raw records.

    Adds ``key_ok``: false when a non-null key is not exactly 4 bytes.
    """
    key = F.col("key")
    key_ok = key.isNull() | (F.length(key) == 4)
    return raw.select(
        "topic", "partition_id", "log_offset", "created_at",
        F.when(key_ok, bytes_to_int(key)).alias("key"),
        utf8_decode(F.col("value")).alias("value"),
        key_ok.alias("key_ok"),
    )


def decode_text(raw: DataFrame) -> DataFrame:
    """Decode UTF-8 keys and values of raw records, repairing invalid bytes."""
    return raw.select(
        "topic", "partition_id", "log_offset", "created_at",
        utf8_decode(F.col("key")).alias("key"),
        utf8_decode(F.col("value")).alias("value"),
    )
