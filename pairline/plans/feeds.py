"""Loading the landed tables and building the event feed the matcher consumes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.functions.clock import event_time
from pairline.operators.decode import decode_records
from pairline.operators.matching import ARRIVAL, CREATED
from pairline.operators.tag import tagged_feed
from pairline.sources.topics import IDENTITY, TopicSource, read_records, table_path
from pairline.spec import ORDER_SCHEMA, PAYMENT_SCHEMA

ORDER_FEED = "order_feed"
PAYMENT_FEED = "payment_feed"
MATCH_ARCHIVE = "match_archive"


def order_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, TopicSource.landed(folder, ORDER_FEED))


def payment_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, TopicSource.landed(folder, PAYMENT_FEED))


def archive_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, MATCH_ARCHIVE))


def latest_arrival(orders: DataFrame, payments: DataFrame) -> Column:
    """The latest broker timestamp of both topics, as a scalar subquery (evaluated once, lazily)."""
    return F.greatest(
        orders.agg(F.max("timestamp")).scalar(),
        payments.agg(F.max("timestamp")).scalar(),
    )


def decoded_feed(orders: DataFrame, payments: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Both topics decoded and tagged, one row per input row (copies not yet removed)."""
    o = decode_records(orders, ORDER_SCHEMA, keep=("topic",))
    p = decode_records(payments, PAYMENT_SCHEMA, keep=("topic",))
    return tagged_feed(o, p, extra)


@dataclass
class Events:
    """Events ready for matching, the ones that can never match, and the default as-of time."""

    valid: DataFrame
    invalid: DataFrame
    as_of: Column


def matching_events(orders: DataFrame, payments: DataFrame, clock: str = ARRIVAL,
                    as_of: Column | None = None, upto: Column | None = None) -> Events:
    """Split the decoded feed into events with a key and a clock, and the rest.

    ``clock`` is ``arrival`` (the broker timestamp) or ``created`` (the
    producer's created_at read as ISO-8601). With ``upto``, only events that
    arrived at or before it are kept. Valid events keep their re-landed
    copies, which the matcher drops inside its keyed pass; invalid ones are
    made distinct here.
    """
    feed = decoded_feed(orders, payments)
    if upto is not None:
        feed = feed.where(F.col("arrived_at") <= upto)
    t = F.col("arrived_at") if clock == ARRIVAL else event_time(F.col("created_at"))
    if clock not in (ARRIVAL, CREATED):
        raise ValueError(f"unknown clock {clock!r}")
    feed = feed.withColumn("t", t)
    ok = F.col("order_id").isNotNull() & F.col("t").isNotNull()
    valid = feed.where(ok)
    invalid = feed.where(~ok).dropDuplicates(IDENTITY)
    default_as_of = upto if upto is not None else latest_arrival(orders, payments)
    return Events(valid, invalid, as_of if as_of is not None else default_as_of)
