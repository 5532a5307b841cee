"""Landing, backfill and publishing jobs: they write tables and topics and return what they wrote.

Each job takes the folder of landed topic tables and an output folder. When
no output folder is given, a fresh folder under the session's shared
checkpoint folder is used. Tables are replaced, never appended to, so a rerun
over the same input leaves the same table.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairline.functions.clock import utc_day
from pairline.functions.encode import json_record, key_bytes
from pairline.operators.decode import NO_KEY, UNREADABLE, decode_records, quarantine, quarantine_reason
from pairline.plans.feeds import ORDER_FEED, PAYMENT_FEED, order_records, payment_records
from pairline.plans.matching import History
from pairline.session import scratch_path
from pairline.sources.sinks import TopicSink, publish_records, write_table
from pairline.sources.topics import distinct_records, table_path
from pairline.spec import MATCH_COLUMNS, ORDER_SCHEMA, PAYMENT_SCHEMA


def landed(records: DataFrame, schema) -> DataFrame:
    """Distinct usable records with typed fields and their UTC arrival date.

    Records whose value is not one JSON object or that carry no order id are
    left out (they go to quarantine); a type error only sets the field NULL.
    """
    decoded = decode_records(records, schema, keep=("topic",))
    reason = quarantine_reason(decoded)
    usable = decoded.where(reason.isNull() | ~reason.isin(UNREADABLE, NO_KEY))
    return distinct_records(usable).select(
        "partition", "offset", "arrived_at", utc_day("arrived_at").alias("arrival_date"), *schema.fieldNames())


def _land(spark: SparkSession, records: DataFrame, schema, name: str, out: str | None) -> DataFrame:
    root = out or scratch_path(spark, name)
    write_table(landed(records, schema), f"{root}/table", partition_by=("arrival_date",))
    write_table(quarantine(records, schema), f"{root}/quarantine")
    table = spark.read.parquet(f"{root}/table")
    return table.select("partition", "offset", "arrived_at", "arrival_date", *schema.fieldNames())


def land_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the order topic as a typed table partitioned by arrival day, quarantining unusable records."""
    return _land(spark, order_records(spark, folder), ORDER_SCHEMA, "land_orders", out)


def land_payments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the payment topic as a typed table partitioned by arrival day, quarantining unusable records."""
    return _land(spark, payment_records(spark, folder), PAYMENT_SCHEMA, "land_payments", out)


def match_records(matches: DataFrame) -> DataFrame:
    """Match documents as keyed JSON records: key is the order id, value the eight fields with NULLs kept."""
    return matches.select(key_bytes("order_id").alias("key"),
                          json_record([(c, c) for c in MATCH_COLUMNS]).alias("value"))


def publish_matches(spark: SparkSession, folder: str, sink: TopicSink | None = None) -> DataFrame:
    """Publish the match documents as keyed JSON records to a downstream topic."""
    sink = sink or TopicSink("parquet", scratch_path(spark, "publish_matches"))
    publish_records(match_records(History(spark, folder).matches()), sink)
    if sink.format == "kafka":
        return match_records(History(spark, folder).matches())
    return spark.read.parquet(sink.path).select("key", F.col("value").cast("string").alias("value"))


def clean_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Usable orders as schema-conformant keyed JSON records, extra payload fields dropped."""
    t = landed(order_records(spark, folder), ORDER_SCHEMA)
    return t.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        key_bytes("order_id").alias("key"),
        json_record([(c, c) for c in ORDER_SCHEMA.fieldNames()]).alias("value"))


def publish_clean_orders(spark: SparkSession, folder: str, sink: TopicSink | None = None) -> DataFrame:
    """Republish usable orders as keyed, schema-conformant records on a clean topic."""
    sink = sink or TopicSink("parquet", scratch_path(spark, "publish_clean_orders"))
    publish_records(clean_order_records(spark, folder), sink)
    if sink.format == "kafka":
        return clean_order_records(spark, folder)
    return spark.read.parquet(sink.path).select("source_partition", "source_offset", "key", "value")


def order_table_records(orders: DataFrame, sent_at: str | None = None) -> DataFrame:
    """A table of orders as keyed records in the shape that order producers send.

    ``orders`` has o_orderkey, o_custkey, o_orderdate and o_totalprice. ``sent_at`` is the records' created_at, by default
    the latest order date. Amounts lose their fraction; those that don't fit a 32-bit integer become NULL.
    """
    def iso(time: F.Column) -> F.Column:
        text = F.translate(time.cast("timestamp_ntz").cast("string"), " ", "T")
        return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)

    latest = orders.agg(F.max("o_orderdate")).scalar() if sent_at is None else F.lit(sent_at)
    price = F.col("o_totalprice")
    order_id = F.concat(F.lit("order_"), F.col("o_orderkey").cast("string"))
    return orders.withColumn("sent_at", iso(latest)).select(key_bytes(order_id).alias("key"), json_record([
        ("order_id", order_id), ("order_date", iso(F.col("o_orderdate"))), ("created_at", "sent_at"),
        ("customer_id", F.concat(F.lit("customer_"), F.col("o_custkey").cast("string"))),
        ("amount", F.when((price > -(2.0**31) - 1) & (price < 2.0**31), price.cast("long").cast("int")))]).alias("value"))


def publish_order_table(spark: SparkSession, folder: str, sink: TopicSink | None = None, sent_at: str | None = None) -> DataFrame:
    """Publish an existing order table to the order topic, so that its orders can be matched."""
    records = order_table_records(spark.read.parquet(table_path(folder, "orders")), sent_at)
    sink = sink or TopicSink("parquet", scratch_path(spark, "publish_order_table"))
    publish_records(records, sink)
    return records if sink.format == "kafka" else spark.read.parquet(sink.path).select("key", "value")


def paid_orders_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recompute all matches over the history into a table partitioned by the payment's UTC arrival day."""
    root = out or scratch_path(spark, "paid_orders_backfill")
    matches = History(spark, folder).matches(utc_day("arrived_at").alias("match_date"))
    write_table(matches, root, partition_by=("match_date",))
    return spark.read.parquet(root).select(*MATCH_COLUMNS, "match_date")


def replaced_id(secret: DataFrame, kind: str, value: Column) -> Column:
    """A stand-in for an id (bytes) that only the holder of the secret can compute; NULL stays NULL.

    ``secret`` is a table of one value, so that plans and logs name it but never show it.
    """
    key = secret.scalar()
    inner = F.sha2(F.concat(key, F.lit(f"{kind}:").cast("binary"), value), 256)
    return F.sha2(F.concat(key, inner.cast("binary")), 256)


def shareable_records(records: DataFrame, schema: T.StructType, secret: DataFrame) -> DataFrame:
    """Distinct records whose ids are replaced and whose values hold only the schema's fields.

    Equal ids of one kind get equal stand-ins, in both topics. A value that isn't one JSON object becomes NULL.
    """
    kept = ("topic", "timestampType", "key")
    rows = distinct_records(decode_records(records, schema, keep=kept))
    fields = [(f.name, replaced_id(secret, f.name, key_bytes(f.name)) if f.name.endswith("_id") else f.name) for f in schema.fields]
    return rows.select(
        replaced_id(secret, "order_id", F.col("key")).cast("binary").alias("key"),
        F.when(F.col("readable"), key_bytes(json_record(fields))).alias("value"),
        "topic", "partition", "offset", F.col("arrived_at").alias("timestamp"), "timestampType")


def shareable_feeds(spark: SparkSession, folder: str, secret: bytes | None = None, out: str | None = None) -> DataFrame:
    """Write copies of both topics in which the matching finds the same pairs but all ids are replaced.

    The same ``secret`` gives the same copies. Without one, a random secret is used and forgotten. ``out`` then holds the
    two topic tables under their usual names, and can be given to any job in place of ``folder``.
    """
    root = out or scratch_path(spark, "shareable_feeds")
    key = spark.createDataFrame([(bytearray(secret or secrets.token_bytes(32)),)], "secret binary")
    for name, records, schema in ((ORDER_FEED, order_records(spark, folder), ORDER_SCHEMA), (PAYMENT_FEED, payment_records(spark, folder), PAYMENT_SCHEMA)):
        write_table(shareable_records(records, schema, key), table_path(root, name))
    return order_records(spark, root).union(payment_records(spark, root)).select("topic", "partition", "offset", "timestamp", "key", "value")


__all__ = ["PAYMENT_SCHEMA", "clean_order_records", "land_orders", "land_payments", "landed", "match_records",
           "paid_orders_backfill", "publish_clean_orders", "publish_matches"]
