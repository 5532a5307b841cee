"""Jobs over the match document collection: reseeding topics, finding and removing copies, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.functions.encode import json_record, key_bytes
from pairline.plans.feeds import archive_documents
from pairline.plans.matching import History
from pairline.sources.sinks import stored
from pairline.spec import MATCH_COLUMNS


def documents_as_events(docs: DataFrame) -> DataFrame:
    """Two keyed wire records per document: the order it paired and the payment.

    The archive does not keep the payment's created_at, so it is written as
    JSON null; every field appears, NULLs included.
    """
    order = docs.select(
        F.col("_id").alias("source_id"), F.lit("order").alias("kind"), key_bytes("order_id").alias("key"),
        json_record([("order_id", "order_id"), ("order_date", "order_date"), ("created_at", "created_at"),
                     ("customer_id", "customer_id"), ("amount", "order_amount")]).alias("value"))
    payment = docs.select(
        F.col("_id").alias("source_id"), F.lit("payment").alias("kind"), key_bytes("order_id").alias("key"),
        json_record([("payment_id", "payment_id"), ("order_id", "order_id"), ("payment_date", "payment_date"),
                     ("created_at", F.lit(None).cast("string")), ("amount", "payment_amount")]).alias("value"))
    return order.unionByName(payment)


def archive_as_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archived match documents turned back into order and payment records, to reseed topics."""
    return documents_as_events(archive_documents(spark, folder))


def _copy_groups(docs: DataFrame) -> DataFrame:
    """Documents grouped by all eight match fields (NULL equal to NULL): size and the smallest _id."""
    return docs.groupBy(*MATCH_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("keep_id"))


# Reference SQL for archive_duplicates over the match collection (DuckDB dialect).
ARCHIVE_DUPLICATES_SQL = """
SELECT min(_id) AS keep_id, order_id, payment_id, count(*) AS copies, list_sort(list(_id))[2:] AS dropped_ids
FROM match_archive
GROUP BY order_id, order_date, created_at, customer_id, order_amount, payment_id, payment_date, payment_amount
HAVING count(*) >= 2
"""


def archive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical match documents stored under different ids."""
    docs = archive_documents(spark, folder)
    g = docs.groupBy(*MATCH_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("_id")).alias("ids"))
    return g.where(F.col("copies") >= 2).select(
        F.col("ids")[0].alias("keep_id"), "order_id", "payment_id", F.col("copies").cast("bigint").alias("copies"),
        F.slice("ids", 2, F.size("ids") - 1).alias("dropped_ids"))


def compact(docs: DataFrame) -> DataFrame:
    """One document per distinct content: the one with the smallest _id."""
    first = F.min(F.struct("_id")).alias("keep")
    return docs.groupBy(*MATCH_COLUMNS).agg(first).select(F.col("keep._id").alias("_id"), *MATCH_COLUMNS)


# Reference SQL for archive_compaction over the match collection (DuckDB dialect).
ARCHIVE_COMPACTION_SQL = """
SELECT min(_id) AS _id, order_id, order_date, created_at, customer_id, order_amount, payment_id, payment_date,
       payment_amount
FROM match_archive
GROUP BY order_id, order_date, created_at, customer_id, order_amount, payment_id, payment_date, payment_amount
"""


def archive_compaction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the match collection without the copies that retried writes left."""
    return stored(compact(archive_documents(spark, folder)), "archive_compaction", out)


def document_id(order_id: F.Column, payment_id: F.Column) -> F.Column:
    """A document id determined by (order_id, payment_id) alone, NULLs included, for idempotent upserts."""
    ident = F.to_json(F.struct(order_id.alias("o"), payment_id.alias("p")))
    return F.substring(F.sha2(ident, 256), 1, 24)


def upsert(archive: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge ``matches`` into ``archive`` keyed by (order_id, payment_id), NULL equal to NULL.

    New matches win over archived fields; among several new rows for one
    identity, the one whose payment arrived last wins (``paid_at``). Archived
    copies collapse to the document with the smallest _id, which also keeps
    its _id; identities never archived get an id derived from the identity,
    so a rerun on the result changes nothing.
    """
    fields = [c for c in MATCH_COLUMNS if c not in ("order_id", "payment_id")]
    old = archive.groupBy("order_id", "payment_id").agg(
        F.min(F.struct("_id", *fields)).alias("old"))
    new = matches.groupBy("order_id", "payment_id").agg(
        F.max_by(F.struct(*fields), F.struct("paid_at", "paid_partition", "paid_offset")).alias("new"))
    merged = old.join(new, on=[old.order_id.eqNullSafe(new.order_id), old.payment_id.eqNullSafe(new.payment_id)],
                      how="full")
    oid = F.coalesce(old.order_id, new.order_id)
    pid = F.coalesce(old.payment_id, new.payment_id)
    has_new = F.col("new").isNotNull()
    cols = [F.when(has_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in fields]
    out = merged.select(
        F.coalesce(F.col("old._id"), document_id(oid, pid)).alias("_id"), oid.alias("order_id"),
        pid.alias("payment_id"), *cols)
    return out.select("_id", *MATCH_COLUMNS)


def match_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the match collection after merging the recomputed matches, with one document per match."""
    matches = History(spark, folder).matches(
        F.col("arrived_at").alias("paid_at"), F.col("partition").alias("paid_partition"),
        F.col("offset").alias("paid_offset"))
    return stored(upsert(archive_documents(spark, folder), matches), "match_upsert", out)


__all__ = ["archive_as_events", "archive_compaction", "archive_duplicates", "compact", "document_id",
           "documents_as_events", "match_upsert", "upsert"]
