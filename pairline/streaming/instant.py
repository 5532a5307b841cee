"""A live job that writes each match at once and corrects it when an older record turns up later.

:mod:`pairline.streaming.live` waits until no older record is expected. This job waits for nothing: after each micro-batch
its match table holds what the matching rules give on all records read so far. It matches the ids of the batch again, over
all their records, and writes what that adds and removes to a table of changes. The match table follows from the changes,
and only days with changes are written again.

A batch writes to places named after itself and reads those of earlier batches, so running it twice changes nothing. Each
batch reads the records of all earlier ones to find those of its ids. Use it where matches are wanted within seconds, and
the other job where the history is long.

The job's folder holds ``stream`` (offsets), ``records``, ``changes`` and ``matches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairline.operators.audit import PAIR, paired_matches
from pairline.operators.matching import EVENT_COLUMNS, resolve
from pairline.plans.feeds import ORDER_FEED, PAYMENT_FEED
from pairline.session import saved, scratch_path
from pairline.sources.topics import TopicSource
from pairline.spec import MATCH_COLUMNS, ORDERS_AND_PAYMENTS, MatchSpec
from pairline.streaming.jobs import decoded_stream, finish

def in_force(changes: DataFrame) -> DataFrame:
    """The matches that a table of changes leaves: those whose latest change added them."""
    last = F.max(F.struct("batch", "added", *MATCH_COLUMNS, "day")).alias("last")
    return changes.groupBy(*PAIR).agg(last).where("last.added").select(*PAIR, *(f"last.{c}" for c in (*MATCH_COLUMNS, "day")))


def run_instant(spark: SparkSession, orders: TopicSource, payments: TopicSource, folder: str,
                spec: MatchSpec = ORDERS_AND_PAYMENTS, trigger: dict | None = None) -> StreamingQuery:
    """Start the job on both topics; the same ``folder`` resumes it where it stopped. Read ``{folder}/matches`` for the
    matches, and ``{folder}/changes`` for what each batch added (``added``) or removed."""
    key = spec.key

    def step(batch: DataFrame, number: int) -> None:
        rows = batch.where(F.col("topic").isNotNull() & F.col(key).isNotNull()).select(*EVENT_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{folder}/records/batch={number}")
        records = spark.read.parquet(f"{folder}/records").where(F.col("batch") <= number)
        ids = saved(records.where(F.col("batch") == number).select(key).distinct())
        after = paired_matches(resolve(records.join(ids, key, "left_semi").select(*EVENT_COLUMNS), spec))
        if number == 0:
            changed = after.withColumn("added", F.lit(True))
        else:
            earlier = spark.read.parquet(f"{folder}/changes").where(F.col("batch") < number)
            before = saved(in_force(earlier.join(ids, key, "left_semi")))
            after = saved(after)
            changed = after.join(before, list(PAIR), "left_anti").withColumn("added", F.lit(True)).unionByName(
                before.join(after, list(PAIR), "left_anti").withColumn("added", F.lit(False)))
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")
        changes = spark.read.parquet(f"{folder}/changes").where(F.col("batch") <= number)
        days = saved(changes.where(F.col("batch") == number).select("day").distinct())
        whole = saved(in_force(changes.join(days, "day", "left_semi")))
        whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/matches")
        for (emptied,) in days.join(whole, "day", "left_anti").collect():
            whole.where("false").drop("day").write.mode("overwrite").parquet(f"{folder}/matches/day={emptied}")

    return (decoded_stream(spark, orders, payments).writeStream.foreachBatch(step)
            .option("checkpointLocation", f"{folder}/stream").trigger(**(trigger or {"availableNow": True})).start())


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The job's match table, also while it is empty."""
    schema = spark.read.parquet(f"{folder}/changes").select(*PAIR, *MATCH_COLUMNS, "day").schema
    return spark.read.schema(schema).parquet(f"{folder}/matches")


def instant_matches_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The match table of the job that waits for no later record, after the whole input."""
    root = scratch_path(spark, "instant_matches_stream")
    finish(run_instant(spark, *(TopicSource.landed(folder, name) for name in (ORDER_FEED, PAYMENT_FEED)), root))
    return read_matches(spark, root).select(*MATCH_COLUMNS)
