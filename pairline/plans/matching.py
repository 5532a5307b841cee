"""Matching jobs over the landed history: the audit trail, match documents and their views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.functions.clock import seconds_between
from pairline.operators.audit import AUDIT_COLUMNS, audit, cycles, deadline, ending, match_documents, numbered
from pairline.operators.matching import ARRIVAL, CREATED, resolve
from pairline.plans.feeds import Events, matching_events, order_records, payment_records
from pairline.spec import MATCH_COLUMNS, ORDERS_AND_PAYMENTS, MatchSpec


def _ts(value: dt.datetime | str | Column | None) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


class History:
    """The resolved history of one run: built once, shared by the views below."""

    def __init__(self, spark: SparkSession, folder: str, spec: MatchSpec = ORDERS_AND_PAYMENTS,
                 clock: str = ARRIVAL, as_of: dt.datetime | str | Column | None = None, upto_as_of: bool = False):
        self.spec = spec
        orders, payments = order_records(spark, folder), payment_records(spark, folder)
        as_of_col = _ts(as_of)
        self.events: Events = matching_events(orders, payments, clock, as_of=as_of_col,
                                              upto=as_of_col if upto_as_of else None)
        self.resolved = resolve(self.events.valid, spec)
        self.as_of = self.events.as_of

    def audit(self) -> DataFrame:
        return audit(self.resolved, self.events.invalid, self.spec, self.as_of).select(*AUDIT_COLUMNS)

    def matches(self, *extra: Column) -> DataFrame:
        return match_documents(self.resolved, extra)

    def cycles(self) -> DataFrame:
        return cycles(self.resolved, self.spec, self.as_of)


def audit_trail(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every event's outcome under the matching rules with a 15-minute expiry, plus one row per expiry."""
    return History(spark, folder, as_of=as_of).audit()


def paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Which orders were paid within 15 minutes of arriving, and by which payment: the match documents."""
    return History(spark, folder).matches()


def match_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Matches without expiry: an order stays matchable until a payment arrives."""
    return History(spark, folder, spec=ORDERS_AND_PAYMENTS.with_ttl(None)).matches()


def match_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Matches on the producers' created_at instead of arrival time."""
    return History(spark, folder, clock=CREATED).matches()


def stamped_matches(spark: SparkSession, folder: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Match documents with ``processed_at``: the given time, or the time of the run."""
    stamp = _ts(at) if at is not None else F.current_timestamp()
    return History(spark, folder).matches(stamp.alias("processed_at"))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that found no live order when they arrived and were dropped."""
    r = History(spark, folder).resolved
    return r.where(F.col("outcome") == "orphan_payment").select(
        "partition", "offset", "arrived_at", "order_id", "payment_id", "amount")


def accepted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that opened a matching cycle; repeats while one is pending are left out."""
    r = History(spark, folder).resolved
    return r.where(F.col("outcome") == "accepted").select(
        "partition", "offset", "arrived_at", "order_id", "order_date", "created_at", "customer_id", "amount")


def pending_orders(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Orders waiting for payment at ``as_of``: the state a stream would hold then."""
    h = History(spark, folder, as_of=as_of, upto_as_of=as_of is not None)
    r = h.resolved
    end = ending(r, h.spec, h.as_of)
    return r.where((F.col("outcome") == "accepted") & (end == "pending")).select(
        "order_id", "partition", "offset", F.col("t").alias("opened_at"),
        deadline(h.spec, F.col("_t")).alias("deadline"),
        "order_date", "created_at", "customer_id", "amount")


def expired_orders(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Orders evicted unpaid once their 15 minutes passed before ``as_of``."""
    h = History(spark, folder, as_of=as_of, upto_as_of=as_of is not None)
    r = h.resolved
    end = ending(r, h.spec, h.as_of)
    return r.where((F.col("outcome") == "accepted") & (end == "expired")).select(
        "order_id", "partition", "offset", F.col("t").alias("opened_at"),
        deadline(h.spec, F.col("_t")).alias("expired_at"), "customer_id", "amount")


def order_cycles(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each order id's successive cycles: when each opened, how it ended and by which payment."""
    return numbered(History(spark, folder, as_of=as_of).cycles()).select(
        "order_id", "cycle", "opened_at", "ending", "closed_at", "payment_id", "ignored")


__all__ = [
    "History",
    "MATCH_COLUMNS",
    "accepted_orders",
    "audit_trail",
    "expired_orders",
    "match_event_time",
    "match_replay",
    "orphan_payments",
    "order_cycles",
    "paid_orders",
    "pending_orders",
    "seconds_between",
    "stamped_matches",
]
