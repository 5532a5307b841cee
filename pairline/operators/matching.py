"""The consume-once matcher over history tables.

Rules, per key (``order_id``, compared byte for byte), with events handled in
order of (clock, openings before closings, arrival, partition, offset):

* An order with no live pending order is accepted and becomes pending at its
  time ``t0``; it stays live for events at ``t <= t0 + ttl``.
* An order while one is live is ignored: ``extra_order`` when it shares the
  pending order's time, else ``duplicate_order``. It does not refresh the
  deadline.
* A payment while an order is live is ``matched`` to it, and the key is empty
  again, so a later order reopens it.
* Any other payment is dropped: ``extra_payment`` when it shares the time of
  the key's last match, else ``orphan_payment``.
* An accepted order never matched expires at ``t0 + ttl``.

A key's history is dealt into spans of time, so that no task holds a whole key
however much of the traffic it has. The events are shuffled once, by key and
span, and saved sorted. Windows over each span remove re-landed copies and cut
the history into clusters: runs of orders with no payment between them and no
gap above the ttl. What a span must know of the others (the event before it,
the cluster open at its start, the next order and payment after its end) comes
from a table with one row per key and span.

A cluster that spans at most the ttl has exactly one accepted order, its
first, so nearly every row is resolved by running windows alone. Only the
part of a longer cluster after its first order's deadline must be read in
order; that happens on a side path, as a stream that gathers nothing, and the
few orders it accepts are joined back. Every outcome is then a row-local
expression.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairline.session import saved
from pairline.spec import ORDERS_AND_PAYMENTS, MatchSpec

# Workers need not have this package: what runs there is sent to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRIVAL = "arrival"
CREATED = "created"

# Columns every event row carries into the matcher.
EVENT_COLUMNS = (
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
    "t",
)

SPAN_SECONDS = 3600

_ORDER = ["_t", "_k", "_tie", "partition", "offset", "topic"]


def _anchor_struct() -> Column:
    return F.struct(
        F.col("_t").alias("_t"),
        F.col("_tie").alias("_tie"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("topic").alias("topic"),
        F.col("t").alias("t"),
        F.col("arrived_at").alias("arrived_at"),
        F.col("order_date").alias("order_date"),
        F.col("created_at").alias("created_at"),
        F.col("customer_id").alias("customer_id"),
        F.col("amount").alias("amount"),
    )


def _payment_struct() -> Column:
    return F.struct(
        F.col("_t").alias("_t"),
        F.col("t").alias("t"),
        F.col("arrived_at").alias("arrived_at"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("payment_id").alias("payment_id"),
        F.col("payment_date").alias("payment_date"),
        F.col("amount").alias("amount"),
    )


def resolve(events: DataFrame, spec: MatchSpec = ORDERS_AND_PAYMENTS, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Give every event its outcome under the matching rules.

    ``events`` has the columns of :data:`EVENT_COLUMNS`, a non-NULL key and a
    non-NULL clock ``t``. Rows repeating a (topic, partition, offset) count
    once. ``span_seconds`` is the longest stretch of a key's history that one
    task sorts; it changes no row. Returns the event columns plus:

    * ``outcome``: accepted, extra_order, duplicate_order, matched,
      extra_payment or orphan_payment;
    * ``anchor``: for an order, the pending order it opened or was ignored
      against; for a matched or extra payment, the order it found live;
    * ``next_payment``, ``next_order``: the key's next payment and order;
    * ``missed``: for an orphan payment, the key's latest accepted order if
      that had expired unpaid;
    * ``paid``: for an accepted order, whether its next payment matched it.
    """
    return resolve_arranged(arrange(events, spec, span_seconds), spec, span_seconds)


def _in_span(key: str, descending: bool = False) -> Window:
    return Window.partitionBy(key, "_span").orderBy(*[F.col(c).desc() if descending else F.col(c) for c in _ORDER])


def arrange(events: DataFrame, spec: MatchSpec = ORDERS_AND_PAYMENTS, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """The events without their copies, saved by key and span in handling order: what :func:`resolve_arranged` reads.

    The ttl plays no part in it, so the same arrangement can be matched with several.
    """
    in_span = _in_span(spec.key)
    ev = events.select(
        *EVENT_COLUMNS,
        F.unix_micros("t").alias("_t"),
        F.when(F.col("kind") == spec.opening, 0).otherwise(1).alias("_k"),
        F.unix_micros("arrived_at").alias("_tie"),
        F.floor(F.unix_seconds("t") / span_seconds).alias("_span"),
    )
    record = F.struct("topic", "partition", "offset")
    ev = ev.withColumn("_copy", F.lag(record).over(in_span).eqNullSafe(record)).where(~F.col("_copy")).drop("_copy")
    return saved(ev.withColumn("_before", F.lag(F.struct("_t", "_k")).over(in_span)))


def resolve_arranged(ev: DataFrame, spec: MatchSpec = ORDERS_AND_PAYMENTS, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """:func:`resolve` for events that :func:`arrange` has saved with the same ``span_seconds``."""
    key, ttl = spec.key, spec.ttl_micros
    running = _in_span(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coming = _in_span(key, descending=True).rowsBetween(Window.unboundedPreceding, -1)
    is_order = F.col("_k") == 0

    ev = ev.join(_other_spans(ev, key, ttl), [key, "_span"], "left")
    ev = ev.withColumn("_before", F.coalesce("_before", "_event_before"))
    same_tick = F.coalesce((F.col("_before._k") == 1) & (F.col("_before._t") == F.col("_t")), F.lit(False))
    ev = ev.select(
        "*",
        (is_order & (F.col("_before").isNull() | _starts(F.col("_t"), F.col("_before"), ttl))).alias("_cstart"),
        (~is_order & ~same_tick).alias("_first_pay"),
        F.coalesce(F.col("_before._k") == 0, F.lit(False)).alias("_after_order"),
    )

    def latest(when: Column, value: Column) -> Column:
        return F.last(F.when(when, value), ignorenulls=True)

    # The first order of the row's cluster, the span of the latest order, whether the row's payment tick started right after an order (only then can
    # it find a live order), and when the first payment after the cluster came.
    ev = ev.select(
        "*",
        F.coalesce(latest(F.col("_cstart"), _anchor_struct()).over(running), "_open").alias("_first"),
        latest(F.col("_first_pay"), F.col("_after_order")).over(running).alias("_tick_live"),
        F.coalesce(latest(~is_order & F.col("_after_order"), F.col("_t")).over(running), "_closed_before").alias("_closed"),
        F.coalesce(latest(is_order, F.col("_span")).over(running), "_order_span_before").alias("_order_span"),
        F.coalesce(latest(~is_order, _payment_struct()).over(coming), "_payment_after").alias("next_payment"),
        F.coalesce(latest(is_order, _anchor_struct()).over(coming), "_order_after").alias("next_order"),
    )
    return _outcomes(_with_anchor(ev, key, ttl, span_seconds), ttl)


def _starts(t: Column, before: Column, ttl: int | None) -> Column:
    """Whether an order at ``t`` starts a cluster, given the event before it."""
    return (before["_k"] == 1) | (t > before["_t"] + F.lit(ttl) if ttl is not None else F.lit(False))


def _other_spans(ev: DataFrame, key: str, ttl: int | None) -> DataFrame:
    """What each span of a key must know of the key's other spans. Keys with a single span need no row."""
    is_order, t, before = F.col("_k") == 0, F.col("_t"), F.col("_before")
    edges = ev.groupBy(key, "_span").agg(
        F.min(F.struct("_t", "_k")).alias("head"),
        F.max(F.struct("_t", "_k")).alias("tail"),
        F.max(F.when(is_order & _starts(t, before, ttl), _anchor_struct())).alias("start"),
        F.max(F.when(~is_order & (before["_k"] == 0), t)).alias("closed"),
        F.min(F.when(is_order, _anchor_struct())).alias("order"),
        F.min(F.when(~is_order, _payment_struct())).alias("payment"),
    )
    by_span = Window.partitionBy(key).orderBy("_span")
    earlier = by_span.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.col("_span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    head, last = F.col("head"), F.col("_event_before")
    opens = (head["_k"] == 0) & (last.isNull() | _starts(head["_t"], last, ttl))
    closes = (head["_k"] == 1) & (last["_k"] == 0)
    edges = edges.withColumn("_event_before", F.lag("tail").over(by_span)).select(
        "*",
        F.coalesce("start", F.when(opens, F.col("order"))).alias("last_start"),
        F.coalesce("closed", F.when(closes, head["_t"])).alias("last_closed"),
    )
    known = edges.select(
        key, "_span", "_event_before",
        F.last("last_start", ignorenulls=True).over(earlier).alias("_open"),
        F.last("last_closed", ignorenulls=True).over(earlier).alias("_closed_before"),
        F.last(F.when(F.col("order").isNotNull(), F.col("_span")), ignorenulls=True).over(earlier).alias("_order_span_before"),
        F.last("order", ignorenulls=True).over(later).alias("_order_after"),
        F.last("payment", ignorenulls=True).over(later).alias("_payment_after"),
    )
    return known.where(F.coalesce(F.col("_event_before").isNotNull() | F.col("_order_after").isNotNull()
                                  | F.col("_payment_after").isNotNull(), F.lit(False)))


def _with_anchor(ev: DataFrame, key: str, ttl: int | None, span_seconds: int) -> DataFrame:
    """Attach to each row the pending order it meets (``anchor``).

    Rows up to the deadline of their cluster's first order meet that order.
    The later orders of long clusters are read in handling order, as a stream
    of which only the current deadline is remembered, and those that find no
    order pending are kept: at most one per ttl. Each is then handed to the
    spans in which it can be met, so a row searches only the few of its span.
    """
    if ttl is None:
        return ev.withColumn("anchor", F.col("_first"))
    ev = ev.withColumn("_opened", F.col("_first._t"))
    late = ev.where((F.col("_k") == 0) & (F.col("_t") > F.col("_opened") + F.lit(ttl)))
    order = _anchor_struct()
    late = late.select(F.col(key).alias("_key"), "_opened", "_t", order.alias("_order"))
    accepted = (
        late.repartition("_key", "_opened")
        .sortWithinPartitions("_key", "_opened", "_order")
        .mapInArrow(lambda batches: _reopening(batches, ttl), late.schema)
    )
    span = lambda t: F.floor(t / F.lit(span_seconds * 1_000_000))
    met_in = F.explode(F.sequence(span(F.col("_t")), span(F.col("_t") + F.lit(ttl))))
    chain = (
        accepted.select(F.col("_key").alias(key), "_opened", met_in.alias("_order_span"), "_order")
        .groupBy(key, "_opened", "_order_span")
        .agg(F.array_sort(F.collect_list("_order")).alias("_chain"))
    )
    met = F.filter("_chain", lambda a: a["_t"] <= F.col("_t"))
    return ev.join(chain, [key, "_opened", "_order_span"], "left").withColumn(
        "anchor", F.coalesce(F.try_element_at(met, F.lit(-1)), F.col("_first")))


def _reopening(batches: Iterator[pa.RecordBatch], ttl: int) -> Iterator[pa.RecordBatch]:
    """Of sorted orders, keep each that comes after the deadline of the one kept before it in its cluster."""
    cluster = due = None
    for batch in batches:
        keys, opened = batch.column("_key"), batch.column("_opened").to_numpy()
        times = batch.column("_t").to_numpy()
        if not len(times):
            continue
        changes = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False) | (opened[1:] != opened[:-1])
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), len(times)]
        kept = []
        for begin, end in zip(bounds, bounds[1:]):
            if (keys[begin], opened[begin]) != cluster:
                cluster, due = (keys[begin], opened[begin]), opened[begin] + ttl
            at = begin + int(np.searchsorted(times[begin:end], due, side="right"))
            while at < end:
                kept.append(at)
                due = times[at] + ttl
                at += int(np.searchsorted(times[at:end], due, side="right"))
        yield batch.take(pa.array(kept, pa.int64()))


def _outcomes(rows: DataFrame, ttl: int | None) -> DataFrame:
    is_order = F.col("_k") == 0
    anchor = F.col("anchor")
    is_anchor = (
        (anchor["topic"] == F.col("topic"))
        & (anchor["partition"] == F.col("partition"))
        & (anchor["offset"] == F.col("offset"))
    )
    if ttl is None:
        live = F.col("_tick_live") & anchor.isNotNull()
        paid = F.col("next_payment").isNotNull()
    else:
        live = F.col("_tick_live") & anchor.isNotNull() & (F.col("_t") <= anchor["_t"] + F.lit(ttl))
        paid = F.col("next_payment").isNotNull() & (F.col("next_payment._t") <= F.col("_t") + F.lit(ttl))
    outcome = (
        F.when(is_order & is_anchor, F.lit("accepted"))
        .when(is_order & (F.col("_t") == anchor["_t"]), F.lit("extra_order"))
        .when(is_order, F.lit("duplicate_order"))
        .when(F.coalesce(live, F.lit(False)) & F.col("_first_pay"), F.lit("matched"))
        .when(F.coalesce(live, F.lit(False)), F.lit("extra_payment"))
        .otherwise(F.lit("orphan_payment"))
    )
    out = rows.select(*EVENT_COLUMNS, "_t", "_closed", outcome.alias("outcome"), "anchor", "next_payment", "next_order",
                      F.when(is_order & is_anchor, paid).alias("paid"))
    orphan = F.col("outcome") == "orphan_payment"
    expired = F.col("_closed") > anchor["_t"] + F.lit(ttl)
    return out.select(*EVENT_COLUMNS, "_t", "outcome", F.when(~orphan, anchor).alias("anchor"), "next_payment",
                      "next_order", F.when(orphan & expired, anchor).alias("missed"), "paid")
