"""Jobs over decoded broker records: decoding, validation, id hygiene and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairline.functions.clock import event_time, seconds_between, utc_day
from pairline.functions.fields import field_types
from pairline.functions.ids import canonical_id
from pairline.functions.payload import is_json_object, payload_text
from pairline.operators.decode import (
    decode_distinct,
    decode_records,
    decode_orders as _decode_orders,
    decode_payments as _decode_payments,
    quarantine,
    with_quarantine_reason,
)
from pairline.operators.tag import tagged_feed
from pairline.operators.ticks import first_per_tick, surplus
from pairline.plans.feeds import order_records, payment_records
from pairline.sources.sinks import stored
from pairline.sources.topics import IDENTITY, distinct_records
from pairline.spec import ORDER_SCHEMA, PAYMENT_SCHEMA, TAGGED_COLUMNS

DECODED = ("partition", "offset", "arrived_at", "key_text")


def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order records as typed order events, one row per distinct record."""
    return _decode_orders(order_records(spark, folder)).select(*DECODED, *ORDER_SCHEMA.fieldNames())


def decode_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payment records as typed payment events, one row per distinct record."""
    return _decode_payments(payment_records(spark, folder)).select(*DECODED, *PAYMENT_SCHEMA.fieldNames())


def _distinct_both(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records of both topics, decoded and tagged."""
    o = decode_distinct(order_records(spark, folder), ORDER_SCHEMA, extra)
    p = decode_distinct(payment_records(spark, folder), PAYMENT_SCHEMA, extra)
    return tagged_feed(o, p, ("key_text", "readable", "type_error") + extra)


def tagged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics as one feed in the wide schema, told apart by ``kind``."""
    o = decode_distinct(order_records(spark, folder), ORDER_SCHEMA)
    p = decode_distinct(payment_records(spark, folder), PAYMENT_SCHEMA)
    return tagged_feed(o, p)


def quarantine_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a table of the records that cannot take part in matching, or lost a field to a type error, with the reason."""
    found = quarantine(order_records(spark, folder), ORDER_SCHEMA).unionByName(
        quarantine(payment_records(spark, folder), PAYMENT_SCHEMA))
    return stored(found, "quarantine_records", out)


def record_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, distinct records by quarantine reason (``ok`` when clean), plus the surplus landing copies."""
    def per_topic(records: DataFrame, schema) -> DataFrame:
        decoded = with_quarantine_reason(records, schema)
        # One row per record identity: its status and how many rows carried it.
        per_record = decoded.groupBy(*IDENTITY).agg(
            F.first(F.coalesce("reason", F.lit("ok"))).alias("status"), F.count(F.lit(1)).alias("rows"))
        counts = per_record.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("records"))
        relanded = (per_record.groupBy("topic").agg(F.sum(F.col("rows") - 1).alias("records"))
                    .where(F.col("records") > 0).select("topic", F.lit("relanded").alias("status"), "records"))
        return counts.unionByName(relanded)

    return per_topic(order_records(spark, folder), ORDER_SCHEMA).unionByName(
        per_topic(payment_records(spark, folder), PAYMENT_SCHEMA)).select(
        "topic", "status", F.col("records").cast("bigint").alias("records"))


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Readable records whose broker key differs from the order id in the payload (NULL equal only to NULL)."""
    both = _distinct_both(spark, folder)
    return both.where(F.col("readable") & ~F.col("key_text").eqNullSafe(F.col("order_id"))).select(
        "topic", "partition", "offset", "key_text", "order_id")


def _id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL decoded order ids of both topics with the number of distinct records per topic kind."""
    both = _distinct_both(spark, folder).where(F.col("order_id").isNotNull())
    return both.groupBy("order_id").agg(
        F.count(F.when(F.col("kind") == "order", 1)).alias("orders"),
        F.count(F.when(F.col("kind") == "payment", 1)).alias("payments"),
    )


def order_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that differ from their canonical form (no invisible or surrounding spaces, upper case)."""
    ids = _id_counts(spark, folder).select("order_id", (F.col("orders") + F.col("payments")).alias("records"))
    variants = ids.select("order_id", canonical_id("order_id").alias("canonical"), "records").where(
        F.col("order_id") != F.col("canonical"))
    known = ids.select(F.col("order_id").alias("canonical"), F.lit(True).alias("canonical_seen"))
    return variants.join(known, on="canonical", how="left").select(
        "order_id", "canonical", "records", F.coalesce("canonical_seen", F.lit(False)).alias("canonical_seen"))


def busiest_order_ids(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` order ids with the most records, ties broken by id in byte order."""
    counts = _id_counts(spark, folder).withColumn("events", F.col("orders") + F.col("payments"))
    ranked = counts.orderBy(F.col("events").desc(), F.col("order_id").asc()).limit(top)
    w = Window.orderBy(F.col("events").desc(), F.col("order_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "order_id",
                         F.col("orders").cast("bigint").alias("orders"),
                         F.col("payments").cast("bigint").alias("payments"),
                         F.col("events").cast("bigint").alias("events"))


def heavy_order_ids_approx(spark: SparkSession, folder: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Order ids holding an outsized share of the records, found before the matching shuffle.

    A sketch of ``tracked`` ids is filled in one pass, so nothing is grouped by id. Its counts are off by at most
    3.5 / ``tracked`` of all records. Ids are kept from three quarters of ``share`` up, the middle of the band between
    reporting every id at ``share`` and none below half of it.
    """
    least = 0.75 * share
    ids = _distinct_both(spark, folder).where(F.col("order_id").isNotNull())
    top = ids.agg(F.count("*").alias("n"), F.call_function("approx_top_k", F.col("order_id"), F.lit(int(1 / least) + 1), F.lit(tracked)).alias("top"))
    return top.select("n", F.inline("top")).where(F.col("count") >= F.lit(least) * F.col("n")).select(
        F.col("item").alias("order_id"), (F.col("count") / F.col("n")).alias("share"))


def unknown_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments quoting an order id that never appears on the order topic."""
    orders = _decode_orders(order_records(spark, folder)).where(F.col("order_id").isNotNull())
    order_ids = orders.select("order_id").distinct()
    canon = order_ids.select(canonical_id("order_id").alias("canonical")).distinct().withColumn("known", F.lit(True))
    pays = _decode_payments(payment_records(spark, folder)).where(F.col("order_id").isNotNull())
    unknown = pays.join(order_ids, on="order_id", how="left_anti")
    return unknown.withColumn("canonical", canonical_id("order_id")).join(canon, on="canonical", how="left").select(
        "partition", "offset", "arrived_at", "order_id", "payment_id", "amount",
        F.coalesce("known", F.lit(False)).alias("canonical_known"))


# Reference SQL for landing_completeness over the landed tables (DuckDB dialect).
LANDING_COMPLETENESS_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", count(*) AS n, min("timestamp") AS ts
  FROM (SELECT topic, "partition", "offset", "timestamp" FROM order_feed
        UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM payment_feed)
  GROUP BY topic, "partition", "offset")
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, sum(n) - count(*) AS copies,
       min(ts) AS first_at, max(ts) AS last_at
FROM recs GROUP BY topic, "partition"
"""


def landing_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, distinct records, gaps in the range and surplus copies."""
    both = order_records(spark, folder).select(*IDENTITY, "timestamp").unionByName(
        payment_records(spark, folder).select(*IDENTITY, "timestamp"))
    per_offset = both.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("ts"))
    g = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"),
        F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
    return g.select(
        "topic", "partition", "first_offset", "last_offset", F.col("records").cast("bigint").alias("records"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).cast("bigint").alias("missing"),
        (F.col("rows") - F.col("records")).cast("bigint").alias("copies"), "first_at", "last_at")


# Reference SQL for producer_resends over the landed tables (DuckDB dialect).
PRODUCER_RESENDS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM (SELECT * FROM order_feed UNION ALL SELECT * FROM payment_feed)),
r AS (
  SELECT topic, "partition", value IS NOT NULL AND octet_length(value) > 0 AS eligible,
         row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM d)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE eligible AND rn > 1) AS resends
FROM r GROUP BY topic, "partition"
"""


def producer_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct records, and how many repeat an earlier record's key and value bytes."""
    both = distinct_records(order_records(spark, folder).unionByName(payment_records(spark, folder)))
    eligible = F.col("value").isNotNull() & (F.length("value") > 0)
    per_partition = both.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(eligible, 1)).alias("eligible"))
    firsts = (
        both.where(eligible)
        .groupBy("topic", "key", "value")
        .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
        .groupBy("topic", F.col("first.partition").alias("partition"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return per_partition.join(firsts, on=["topic", "partition"], how="left").select(
        "topic", "partition", F.col("records").cast("bigint").alias("records"),
        (F.col("eligible") - F.coalesce("firsts", F.lit(0))).cast("bigint").alias("resends"))


def daily_customers_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per UTC day of arrival (HyperLogLog++, ``rsd`` error).

    Copies of a record carry the same customer, so they need not be removed
    for a distinct count, and no shuffle beyond the sketch merge is needed.
    """
    o = decode_records(order_records(spark, folder), ORDER_SCHEMA).where(F.col("customer_id").isNotNull())
    return o.groupBy(utc_day("arrived_at").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    both = tagged_feed(decode_distinct(order_records(spark, folder), ORDER_SCHEMA),
                       decode_distinct(payment_records(spark, folder), PAYMENT_SCHEMA))
    created = event_time("created_at")
    return both.withColumn("created", created).where(F.col("created").isNotNull()).withColumn(
        "lag", seconds_between("arrived_at", "created"))


def arrival_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per topic: records with a readable created_at and approximate median and 99th percentile of arrival lag."""
    return _lags(spark, folder).groupBy("topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("q")).select(
        "topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def late_records(spark: SparkSession, folder: str, threshold_seconds: float = 900.0) -> DataFrame:
    """Records that reached the broker more than ``threshold_seconds`` after their producer created them."""
    return _lags(spark, folder).where(F.col("lag") > threshold_seconds).select(
        "topic", "partition", "offset", "order_id", "created", "arrived_at", F.col("lag").alias("lag_seconds"))


def first_order_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    """For each order id and arrival instant, the order with the lowest (partition, offset)."""
    o = decode_records(order_records(spark, folder), ORDER_SCHEMA)
    return first_per_tick(o, ["order_date", "created_at", "customer_id", "amount"])


def first_payment_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    """For each order id and arrival instant, the payment with the lowest (partition, offset)."""
    p = decode_records(payment_records(spark, folder), PAYMENT_SCHEMA)
    return first_per_tick(p, ["payment_id", "payment_date", "amount"])


def surplus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extra orders and payments that arrived for one key in the same instant."""
    return surplus(tagged_events(spark, folder))


def double_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids paid under more than one payment id, with those ids and one amount per payment id."""
    p = decode_records(payment_records(spark, folder), PAYMENT_SCHEMA).where(
        F.col("order_id").isNotNull() & F.col("payment_id").isNotNull())
    per_payment = p.groupBy("order_id", "payment_id").agg(
        F.min(F.struct("arrived_at", "partition", "offset", "amount")).alias("first"))
    g = per_payment.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.array_sort(F.collect_list("payment_id")).alias("payment_ids"),
        F.sum("first.amount").alias("amount"))
    return g.where(F.col("payments") >= 2).select(
        "order_id", F.col("payments").cast("bigint").alias("payments"), "payment_ids",
        F.coalesce(F.col("amount").cast("bigint"), F.lit(0).cast("bigint")).alias("amount"))


__all__ = [n for n in dir() if not n.startswith("_")] + ["TAGGED_COLUMNS"]


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the producers really send, with which JSON types and since when.

    The fixed schemas turn a renamed field, or one of a new type, into NULLs without a word; here it shows.
    """
    def fields(records: DataFrame, schema) -> DataFrame:
        objects = records.select(*IDENTITY, "timestamp", payload_text("value").alias("text")).where(is_json_object(F.col("text")))
        found = distinct_records(objects.select(*IDENTITY, "timestamp", field_types(F.col("text")).alias("fields")))
        return found.select("topic", "timestamp", F.inline("fields")).groupBy("topic", "field", "type").agg(
            F.count("*").alias("records"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
        ).withColumn("in_schema", F.col("field").isin(schema.fieldNames()))

    return fields(order_records(spark, folder), ORDER_SCHEMA).unionByName(fields(payment_records(spark, folder), PAYMENT_SCHEMA))
