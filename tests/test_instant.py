"""The job that writes matches at once: right after every micro-batch, however the records arrive."""

from pyspark.sql import functions as F

from pairline.plans import matching
from pairline.plans.feeds import order_records, payment_records
from pairline.session import scratch_path
from pairline.sources.topics import TopicSource
from pairline.spec import MATCH_COLUMNS
from pairline.streaming.instant import in_force, read_matches, run_instant
from pairline.streaming.jobs import finish


def same(found, known):
    return found.exceptAll(known).isEmpty() and known.exceptAll(found).isEmpty()


def test_matches_are_right_after_every_batch(spark, small):
    root = scratch_path(spark, "instant")
    topics = {"order_feed": order_records(spark, small), "payment_feed": payment_records(spark, small)}
    # Every other minute comes first, then what lay between; many records come twice.
    parts = [F.minute("timestamp") % 2 == 1, F.col("partition") % 3 == 0, F.lit(True)]
    for part in parts:
        for name, records in topics.items():
            records.where(part).write.mode("append").parquet(f"{root}/in/{name}.parquet")
        finish(run_instant(spark, *(TopicSource.table(f"{root}/in/{name}.parquet") for name in topics), root))
        found = read_matches(spark, root)
        assert same(found.select(*MATCH_COLUMNS), matching.paid_orders(spark, f"{root}/in"))
        changes = spark.read.parquet(f"{root}/changes")
        assert same(in_force(changes).select(*MATCH_COLUMNS), found.select(*MATCH_COLUMNS))
    assert not changes.where("not added").isEmpty()
