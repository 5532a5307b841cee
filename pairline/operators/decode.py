"""Decoding broker records into typed events, and setting aside records that cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairline.functions.payload import decode_payload, is_json_object, key_text, payload_text
from pairline.sources.topics import distinct_records
from pairline.spec import ORDER_SCHEMA, PAYMENT_SCHEMA

# Quarantine reasons, in the order they are tested.
UNREADABLE = "unreadable"
NO_KEY = "no_key"
TYPE_MISMATCH = "type_mismatch"


def decode_records(records: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events from broker records, one row per input row.

    Columns: ``keep`` columns, partition, offset, arrived_at (the broker
    timestamp), key_text, then the schema's fields, then ``readable`` (the
    value is one JSON object) and ``type_error`` (a field lost its value to a
    type mismatch).
    """
    text = payload_text("value")
    parsed = decode_payload(text, schema)
    return records.select(
        *keep,
        "partition",
        "offset",
        F.col("timestamp").alias("arrived_at"),
        key_text("key").alias("key_text"),
        *[parsed[f.name].alias(f.name) for f in schema.fields],
        is_json_object(text).alias("readable"),
        parsed["type_error"].alias("type_error"),
    )


def decode_distinct(records: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records decoded with ``schema``.

    Copies of a record are identical, so decoding comes first, on the map
    side, and only the decoded fields are shuffled to remove the copies; a
    payload's unused fields (notes of several kilobytes) never cross the
    network.
    """
    keep = tuple(dict.fromkeys(("topic",) + tuple(keep)))
    return distinct_records(decode_records(records, schema, keep))


def decode_orders(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order records decoded with the fixed order schema."""
    return decode_distinct(records, ORDER_SCHEMA, keep)


def decode_payments(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct payment records decoded with the fixed payment schema."""
    return decode_distinct(records, PAYMENT_SCHEMA, keep)


def quarantine_reason(decoded: DataFrame) -> F.Column:
    """Why a decoded record cannot take part in matching, or NULL when it can.

    unreadable: the value is NULL, empty or not a single JSON object; no_key:
    the order id is NULL; type_mismatch: a field held a non-null value of the
    wrong type and was set to NULL.
    """
    return (
        F.when(~F.col("readable"), F.lit(UNREADABLE))
        .when(F.col("order_id").isNull(), F.lit(NO_KEY))
        .when(F.col("type_error"), F.lit(TYPE_MISMATCH))
    )


def with_quarantine_reason(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Records decoded with ``schema``, with ``reason`` (copies not removed)."""
    decoded = decode_records(records, schema, keep=("topic",))
    return decoded.withColumn("reason", quarantine_reason(decoded))


def quarantine(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Distinct records that cannot be used, with the reason and the value as text.

    The reason is decided on the map side and only quarantined records are
    shuffled to remove copies.
    """
    decoded = decode_records(records.withColumn("value_text", payload_text("value")), schema,
                             keep=("topic", "value_text"))
    flagged = decoded.withColumn("reason", quarantine_reason(decoded)).where(F.col("reason").isNotNull())
    return distinct_records(flagged).select("topic", "partition", "offset", "arrived_at", "reason", "value_text")
