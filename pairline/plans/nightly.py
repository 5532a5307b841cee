"""Matching once a day: each run takes a day's records and the orders still open, and hands on what stays open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.operators.audit import ending, match_documents
from pairline.operators.matching import EVENT_COLUMNS, resolve
from pairline.plans.feeds import matching_events, order_records, payment_records
from pairline.session import saved, scratch_path
from pairline.sources.topics import IDENTITY
from pairline.spec import ORDERS_AND_PAYMENTS, MatchSpec

ONE_DAY = dt.timedelta(days=1)

# An empty part that each table has from the start, so that it can be read before the first run.
NO_DAY = "day=0001-01-01"


def match_day(orders: DataFrame, payments: DataFrame, day: dt.date, folder: str, spec: MatchSpec = ORDERS_AND_PAYMENTS) -> None:
    """Match the records of one UTC day, with the orders that the run of the day before left open.

    Writes the day's part of three tables in ``folder``: ``matches``, ``open`` (orders that a later payment can still
    match) and ``runs`` (the run's counts). Running a day again replaces its parts. The
    first run finds no open orders.
    """
    spark = orders.sparkSession
    begin, end = (F.lit(f"{d} 00:00:00+00:00").cast("timestamp") for d in (day, day + ONE_DAY))
    of_day = (F.col("timestamp") >= begin) & (F.col("timestamp") < end)
    events = matching_events(orders.where(of_day), payments.where(of_day), as_of=end)
    spark.createDataFrame([], events.valid.select(*EVENT_COLUMNS).schema).write.mode("ignore").parquet(f"{folder}/open/{NO_DAY}")
    carried = spark.read.parquet(f"{folder}/open").where(F.col("day") == F.lit(day - ONE_DAY)).select(*EVENT_COLUMNS)
    resolved = resolve(events.valid.select(*EVENT_COLUMNS).unionByName(carried), spec)
    rows = saved(resolved.withColumn("ending", F.when(F.col("outcome") == "accepted", ending(resolved, spec, end))))

    match_documents(rows).write.mode("overwrite").parquet(f"{folder}/matches/day={day}")
    rows.where("ending = 'pending'").select(*EVENT_COLUMNS).write.mode("overwrite").parquet(f"{folder}/open/day={day}")

    def count(condition) -> F.Column:
        return F.count(F.when(condition, 1))

    new, accepted = F.col("arrived_at") >= begin, F.col("outcome") == "accepted"
    counts = rows.agg(
        count(new).alias("usable"), count(~new).alias("opening"), count(new & accepted).alias("accepted"),
        count(F.col("outcome") == "matched").alias("matched"), count(F.col("ending") == "expired").alias("expired"),
        count(F.col("ending") == "pending").alias("closing"))
    unusable = events.invalid.select(*IDENTITY).agg(F.count("*")).scalar()
    counts.withColumn("unusable", unusable).select(
        (F.col("usable") + F.col("unusable")).alias("records"), "unusable", "opening", "accepted", "matched", "expired", "closing",
    ).write.mode("overwrite").parquet(f"{folder}/runs/day={day}")


def nightly_matches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every day from the first to the last arrival in turn, and report each run's counts."""
    root = out or scratch_path(spark, "nightly_matches")
    orders, payments = order_records(spark, folder), payment_records(spark, folder)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    first, last = orders.select("timestamp").union(payments.select("timestamp")).agg(F.min(day), F.max(day)).first()
    while first is not None and first <= last:
        match_day(orders, payments, first, root)
        first += ONE_DAY
    counts = ("records", "unusable", "opening", "accepted", "matched", "expired", "closing")
    schema = "day date, " + ", ".join(f"{name} long" for name in counts)
    spark.createDataFrame([], schema).drop("day").write.mode("ignore").parquet(f"{root}/runs/{NO_DAY}")
    return spark.read.schema(schema).parquet(f"{root}/runs").select("day", *counts)
