"""The matching specification: which events open and close a cycle, and for how long.

One immutable spec names the key, the two event kinds with their payload
fields, the output names and the expiry. Orders and payments are the preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Payload of an order record, as the producers send it.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.IntegerType()),
    ]
)

# Payload of a payment record, as the producers send it.
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("amount", T.IntegerType()),
    ]
)

# Columns of a match document, in order.
MATCH_COLUMNS = (
    "order_id",
    "order_date",
    "created_at",
    "customer_id",
    "order_amount",
    "payment_id",
    "payment_date",
    "payment_amount",
)

# Columns of the combined feed of both kinds.
TAGGED_COLUMNS = (
    "kind",
    "topic",
    "partition",
    "offset",
    "arrived_at",
    "order_id",
    "order_date",
    "created_at",
    "customer_id",
    "amount",
    "payment_id",
    "payment_date",
)

# Broker record columns of a landed topic.
RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

OUTCOMES = (
    "accepted",
    "extra_order",
    "duplicate_order",
    "matched",
    "extra_payment",
    "orphan_payment",
    "expired",
    "invalid",
)


@dataclass(frozen=True)
class MatchSpec:
    """How two kinds of keyed events are paired.

    ``ttl_seconds`` is how long an opening event stays matchable; ``None`` means
    forever. The deadline is inclusive: a closing event at exactly
    ``opened + ttl`` still matches.
    """

    key: str = "order_id"
    opening: str = "order"
    closing: str = "payment"
    ttl_seconds: float | None = 900.0
    opening_schema: T.StructType = field(default=ORDER_SCHEMA)
    closing_schema: T.StructType = field(default=PAYMENT_SCHEMA)

    @property
    def ttl_micros(self) -> int | None:
        if self.ttl_seconds is None:
            return None
        return int(round(self.ttl_seconds * 1_000_000))

    def with_ttl(self, ttl_seconds: float | None) -> "MatchSpec":
        return MatchSpec(self.key, self.opening, self.closing, ttl_seconds, self.opening_schema, self.closing_schema)


ORDERS_AND_PAYMENTS = MatchSpec()
