"""Jobs that save what the matching would lose: dropped payments, broken records, and a badly chosen timeout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairline.functions.clock import seconds_between
from pairline.functions.ids import canonical_id
from pairline.operators.audit import PAIR, ending, paired_matches
from pairline.operators.matching import EVENT_COLUMNS, arrange, resolve, resolve_arranged
from pairline.operators.mend import mend_records
from pairline.operators.nearest import nearest
from pairline.plans.feeds import matching_events, order_records, payment_records
from pairline.plans.matching import History
from pairline.session import saved
from pairline.sources.sinks import stored
from pairline.sources.topics import IDENTITY
from pairline.spec import MATCH_COLUMNS, ORDER_SCHEMA, ORDERS_AND_PAYMENTS, PAYMENT_SCHEMA

MINUTES = (5, 10, 15, 30, 60, 120)
# Event fields that no outcome depends on.
DESCRIPTIVE = ("order_date", "created_at", "customer_id", "amount", "payment_id", "payment_date")


def repaired_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a table of the quarantined records that can be repaired with certainty, with their decoded fields."""
    orders = mend_records(order_records(spark, folder), ORDER_SCHEMA)
    payments = mend_records(payment_records(spark, folder), PAYMENT_SCHEMA)
    return stored(orders.unionByName(payments, allowMissingColumns=True), "repaired_records", out).select(
        "topic", "partition", "offset", "reason", *ORDER_SCHEMA.fieldNames(), "payment_id", "payment_date")


def payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """For each payment that was dropped, the unpaid order that it most likely pays: the nearest in time whose id differs
    at most in case and spaces. Payments that were resent count once, and not at all if one of them was matched."""
    rows = saved(History(spark, folder).resolved.select("outcome", "paid", "partition", "offset", "arrived_at", "order_id", "payment_id", "customer_id", "amount")
                 .where("outcome in ('orphan_payment', 'matched') or (outcome = 'accepted' and not paid)")
                 .withColumn("canonical", canonical_id("order_id")))
    unnamed = F.when(F.col("payment_id").isNull(), F.struct("partition", "offset"))
    payment = F.struct("arrived_at", "partition", "offset", "canonical", F.col("order_id").alias("quoted_order_id"), F.col("amount").alias("payment_amount"))
    dropped = (
        rows.where("outcome != 'accepted'").groupBy("payment_id", unnamed.alias("unnamed"))
        .agg(F.min(F.when(F.col("outcome") == "orphan_payment", payment)).alias("first"), F.bool_or(F.col("outcome") == "matched").alias("matched"))
        .where("not matched").select("payment_id", "first.*"))
    unpaid = rows.where("outcome = 'accepted'").select("canonical", "arrived_at", "partition", "offset", "order_id", "customer_id", F.col("amount").alias("order_amount"))
    found = nearest(dropped, unpaid, "canonical", "arrived_at", ["partition", "offset"])
    return found.select(
        "partition", "offset", "payment_id", "quoted_order_id", "payment_amount", F.col("other.partition").alias("order_partition"),
        F.col("other.offset").alias("order_offset"), "other.order_id", "other.customer_id", "other.order_amount",
        seconds_between(F.col("arrived_at"), F.col("other.arrived_at")).alias("gap_seconds"))


def most_at_once(intervals: DataFrame, begin: str = "begin", end: str = "end") -> DataFrame:
    """The largest number of intervals that hold one moment, both ends included; one row, ``most``. Times are in microseconds.

    Openings and endings are counted by moment, then summed minute by minute, so that no task sorts them all.
    """
    steps = intervals.select(F.inline(F.array(F.struct(F.col(begin).alias("at"), F.lit(1).alias("step")), F.struct((F.col(end) + 1).alias("at"), F.lit(-1).alias("step")))))
    minute = F.floor(F.col("at") / 60_000_000).alias("minute")
    moments = steps.groupBy("at").agg(F.sum("step").alias("step")).select("at", "step", minute)
    running = moments.select("minute", "step", F.sum("step").over(Window.partitionBy("minute").orderBy("at")).alias("running"))
    minutes = running.groupBy("minute").agg(F.sum("step").alias("step"), F.max("running").alias("highest"))
    before = F.sum("step").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    tops = minutes.select((F.col("highest") + F.coalesce(before, F.lit(0))).alias("top"))
    return tops.agg(F.coalesce(F.max("top"), F.lit(0)).cast("long").alias("most"))


def timeout_comparison(spark: SparkSession, folder: str, minutes: Sequence[int] = MINUTES) -> DataFrame:
    """How many orders would be matched or expire under other timeouts, and how many would be pending at once.

    The events are sorted once for all timeouts, without the fields that only describe an order or a payment.
    """
    events = matching_events(order_records(spark, folder), payment_records(spark, folder))
    bare = {name: F.lit(None).cast(events.valid.schema[name].dataType) for name in DESCRIPTIVE}
    arranged, found = arrange(events.valid.withColumns(bare)), None
    for length in minutes:
        spec = ORDERS_AND_PAYMENTS.with_ttl(length * 60)
        resolved = resolve_arranged(arranged, spec).where("outcome in ('accepted', 'matched', 'orphan_payment')")
        paid_at = F.when(F.col("paid"), F.unix_micros("next_payment.t"))
        rows = saved(resolved.select("outcome", "paid", "_t", F.coalesce(paid_at, F.col("_t") + spec.ttl_micros).alias("end"))
                     .withColumn("ending", F.when(F.col("outcome") == "accepted", ending(resolved, spec, events.as_of))))
        count = lambda condition: F.count(F.when(condition, 1))
        counts = rows.agg(*(count(F.col("outcome") == x).alias(x) for x in ("accepted", "matched")),
                          count(F.col("ending") == "expired").alias("expired"), count(F.col("outcome") == "orphan_payment").alias("orphan_payment"))
        peak = most_at_once(rows.where("outcome = 'accepted'"), "_t")
        row = counts.select(F.lit(length).alias("minutes"), "*", peak.scalar().alias("peak_pending"))
        found = row if found is None else found.unionByName(row)
    return found


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the matches ``before`` into those ``after``: one row per match to ``withdraw``, ``add`` or ``update``.

    Both come from :func:`pairline.operators.audit.paired_matches`; a match is known by its two records.
    """
    old, new = (rows.select(*PAIR, F.struct(*MATCH_COLUMNS).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("new").isNull(), "withdraw").when(F.col("old").isNull(), "add").otherwise("update")
    both = old.join(new, list(PAIR), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(change.alias("change"), *PAIR, F.inline(F.array(F.coalesce("new", "old"))))


def corrected(matches: DataFrame, changes: DataFrame) -> DataFrame:
    """The match table after its corrections. Applying them again changes nothing."""
    columns = (*PAIR, *MATCH_COLUMNS)
    return matches.select(*columns).join(changes, list(PAIR), "left_anti").unionByName(changes.where("change != 'withdraw'").select(*columns))


def match_corrections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Which matches no longer hold, are new, or differ once the quarantined records are repaired.

    Only ids that a repaired record names, before or after its repair, are matched again. Writes the corrected match table
    to ``out`` and returns the corrections.
    """
    orders, payments = order_records(spark, folder), payment_records(spark, folder)
    events = matching_events(orders, payments).valid.select(*EVENT_COLUMNS)
    mended = [mend_records(records, schema).withColumn("kind", F.lit(kind)) for records, schema, kind in (
        (orders, ORDER_SCHEMA, "order"), (payments, PAYMENT_SCHEMA, "payment"))]
    arrivals = orders.union(payments).select(*IDENTITY, F.col("timestamp").alias("arrived_at"), F.col("timestamp").alias("t"))
    repaired = saved(mended[0].unionByName(mended[1], allowMissingColumns=True)
                     .join(arrivals.dropDuplicates(IDENTITY), IDENTITY).select(*EVENT_COLUMNS))
    named = events.join(repaired, IDENTITY, "left_semi").select("order_id").union(repaired.select("order_id")).distinct()
    before = saved(paired_matches(resolve(events)))
    others = events.join(named, "order_id", "left_semi").join(repaired, IDENTITY, "left_anti")
    after = paired_matches(resolve(others.unionByName(repaired)))
    changes = saved(corrections(before.join(named, "order_id", "left_semi"), after))
    stored(corrected(before, changes), "match_corrections", out)
    return changes.select("change", "order_partition", "order_offset", "payment_partition", "payment_offset", *MATCH_COLUMNS)
