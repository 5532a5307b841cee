"""Tables derived from resolved events: the audit trail, match documents and matching cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairline.functions.clock import utc_day
from pairline.operators.matching import EVENT_COLUMNS, SPAN_SECONDS
from pairline.session import saved
from pairline.spec import ORDERS_AND_PAYMENTS, MatchSpec

AUDIT_COLUMNS = ("topic", "partition", "offset", "kind", "order_id", "at", "outcome", "order_partition", "order_offset")

# The records that a match comes from.
PAIR = ("order_partition", "order_offset", "payment_partition", "payment_offset")


def deadline(spec: MatchSpec, opened_micros: Column) -> Column:
    """The expiry time of an order opened at ``opened_micros``; NULL without a ttl."""
    if spec.ttl_micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(opened_micros + F.lit(spec.ttl_micros))


def ending(resolved: DataFrame, spec: MatchSpec, as_of: Column) -> Column:
    """How an accepted order's cycle ended as seen at ``as_of``: matched, expired or pending."""
    due = deadline(spec, F.col("_t"))
    return (
        F.when(F.col("paid"), F.lit("matched"))
        .when(due.isNotNull() & (due < as_of), F.lit("expired"))
        .otherwise(F.lit("pending"))
    )


def audit(resolved: DataFrame, invalid: DataFrame, spec: MatchSpec = ORDERS_AND_PAYMENTS,
          as_of: Column | None = None) -> DataFrame:
    """One row per event with its outcome, one per NULL-key event (``invalid``), and one per expiry.

    An accepted order that no payment matched and whose deadline lies before
    ``as_of`` adds a row with outcome ``expired`` at the deadline. The expiry
    row is generated beside its order's row (``inline`` over a one- or
    two-element array), so the matcher runs once.
    """
    matched = F.col("outcome") == "matched"
    none_int, none_long = F.lit(None).cast("int"), F.lit(None).cast("bigint")

    def row(at: Column, outcome: Column, order_partition: Column, order_offset: Column) -> Column:
        return F.struct(F.col("topic").alias("topic"), F.col("partition").alias("partition"),
                        F.col("offset").alias("offset"), F.col("kind").alias("kind"),
                        F.col("order_id").alias("order_id"), at.alias("at"), outcome.alias("outcome"),
                        order_partition.alias("order_partition"), order_offset.alias("order_offset"))

    event = row(F.col("t"), F.col("outcome"), F.when(matched, F.col("anchor.partition")),
                F.when(matched, F.col("anchor.offset")))
    rows = [event]
    source = resolved
    if as_of is not None and spec.ttl_micros is not None:
        # The flag is a column of its own: as_of may be a subquery, which cannot sit inside filter().
        expires = (F.col("outcome") == "accepted") & (ending(resolved, spec, as_of) == "expired")
        source = resolved.withColumn("_expires", expires)
        rows.append(F.when(F.col("_expires"), row(deadline(spec, F.col("_t")), F.lit("expired"), none_int, none_long)))
    events = source.select(F.inline(F.filter(F.array(*rows), lambda r: r.isNotNull())))
    bad = invalid.select(
        "topic", "partition", "offset", "kind", "order_id", F.col("arrived_at").alias("at"),
        F.lit("invalid").alias("outcome"), none_int.alias("order_partition"), none_long.alias("order_offset"),
    )
    return events.unionByName(bad)


def match_documents(resolved: DataFrame, extra: tuple[Column, ...] = ()) -> DataFrame:
    """The match documents: one per matched payment, with the order it paired with.

    Order fields come from the accepted order, payment fields from the payment;
    the payment's own created_at and order id are not kept.
    """
    a = F.col("anchor")
    return resolved.where(F.col("outcome") == "matched").select(
        F.col("order_id"),
        a["order_date"].alias("order_date"),
        a["created_at"].alias("created_at"),
        a["customer_id"].alias("customer_id"),
        a["amount"].alias("order_amount"),
        F.col("payment_id"),
        F.col("payment_date"),
        F.col("amount").alias("payment_amount"),
        *extra,
    )


def documents(resolved: DataFrame) -> DataFrame:
    """The matches as documents, with an ``_id`` made from the two records that they come from, and these records."""
    a = F.col("anchor")
    records = (a["topic"], a["partition"], a["offset"], F.col("topic"), F.col("partition"), F.col("offset"))
    name = F.substring(F.sha2(F.to_json(F.array(*(c.cast("string") for c in records))), 256), 1, 32)
    sides = (a["partition"], a["offset"], F.col("partition"), F.col("offset"))
    return match_documents(resolved, (name.alias("_id"), *(c.alias(n) for c, n in zip(sides, PAIR))))


def outcome_rows(resolved: DataFrame) -> DataFrame:
    """What a live job needs of resolved events: each event with its outcome, and of a match its order (``anchor``).

    The other events that each one was compared with are left out; they make a row several times as large.
    """
    matched = F.when(F.col("outcome") == "matched", F.col("anchor"))
    return resolved.select(*EVENT_COLUMNS, "outcome", "paid", matched.alias("anchor"))


def paired_matches(resolved: DataFrame) -> DataFrame:
    """The match documents with the order record and the payment record that each comes from, and the payment's UTC day."""
    sides = (F.col("anchor.partition"), F.col("anchor.offset"), F.col("partition"), F.col("offset"))
    return match_documents(resolved, (*(c.alias(n) for c, n in zip(sides, PAIR)), utc_day("arrived_at").alias("day")))


def cycles(resolved: DataFrame, spec: MatchSpec = ORDERS_AND_PAYMENTS, as_of: Column | None = None) -> DataFrame:
    """One row per accepted order: a matching cycle of its key.

    Columns: order_id, opened_at, ending, closed_at, payment_id, ignored
    (orders ignored while it was open), plus partition, offset, customer_id, amount of the accepted order and
    payment_amount and paid_at of the matching payment.

    Every order row names the pending order it met (``anchor``), so one
    grouped pass by (key, anchor) yields each cycle with its ignored orders.
    """
    as_of_col = as_of if as_of is not None else F.lit(None).cast("timestamp")
    end = ending(resolved, spec, as_of_col)
    due = deadline(spec, F.col("_t"))
    accepted = F.col("outcome") == "accepted"
    own = F.struct(
        F.col("_t").alias("_t"), F.col("arrived_at").alias("arrived_at"), F.col("customer_id").alias("customer_id"),
        F.col("amount").alias("amount"), F.col("t").alias("opened_at"), end.alias("ending"),
        F.when(end == "matched", F.col("next_payment.t")).when(end == "expired", due).alias("closed_at"),
        F.when(end == "matched", F.col("next_payment.payment_id")).alias("payment_id"),
        F.when(end == "matched", F.col("next_payment.amount")).alias("payment_amount"),
        F.when(end == "matched", F.col("next_payment.arrived_at")).alias("paid_at"),
    )
    grouped = (
        resolved.where(F.col("kind") == spec.opening)
        .groupBy("order_id", F.col("anchor.partition").alias("partition"), F.col("anchor.offset").alias("offset"))
        .agg(F.max(F.when(accepted, own)).alias("c"), F.count(F.when(~accepted, 1)).alias("ignored"))
    )
    return grouped.select(
        "order_id", "c.opened_at", "c.ending", "c.closed_at", "c.payment_id",
        F.col("ignored").cast("bigint").alias("ignored"),
        "partition", "offset", "c.customer_id", "c.amount", "c.payment_amount", "c.paid_at", "c._t", "c.arrived_at",
    )


def numbered(rows: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Number each key's cycles 1, 2, ... in handling order (``cycle``).

    Cycles are numbered within spans of time, and each span starts after the
    total of those before it, so no task sorts all cycles of one key.
    """
    rows = saved(rows.withColumn("_span", F.floor(F.unix_seconds("opened_at") / span_seconds)))
    earlier = Window.partitionBy("order_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("order_id", "_span").agg(F.count("*").alias("_cycles")).select(
        "order_id", "_span", F.sum("_cycles").over(earlier).alias("_before")).where("_before is not null")
    in_span = Window.partitionBy("order_id", "_span").orderBy("_t", "arrived_at", "partition", "offset")
    place = F.row_number().over(in_span) + F.coalesce("_before", F.lit(0))
    return rows.join(totals, ["order_id", "_span"], "left").withColumn("cycle", place.cast("int")).drop("_span", "_before")
