"""A backlog under a cap: small batches in the order of time, of which several are matched at once."""

import pytest
from pyspark.sql import functions as F
from pairline.plans.feeds import ORDER_FEED, PAYMENT_FEED, order_records
from pairline.session import scratch_path
from pairline.sources.topics import RECORD_SCHEMA, table_path, write_in_files


@pytest.fixture(scope="module")
def backlog(spark):
    """An order a minute for four hours, two in three of them paid 5 to 19 minutes later. All made up for the test."""
    folder, start = scratch_path(spark, "backlog"), 1_772_500_000
    order = F.format_string("made-up-%d", "id").alias("order_id")
    topics = {
        ORDER_FEED: (spark.range(240), F.col("id") * 60, F.struct(order, F.lit(5).alias("amount"))),
        PAYMENT_FEED: (spark.range(240).where("id % 3 > 0"), F.col("id") * 60 + 300 + F.col("id") % 15 * 60,
                       F.struct(order, F.col("id").cast("string").alias("payment_id"), F.lit(5).alias("amount"))),
    }
    for name, (rows, seconds, payload) in topics.items():
        known = {"value": F.to_json(payload).cast("binary"), "topic": F.lit(name), "partition": F.col("id") % 4, "offset": F.col("id"),
                 "timestamp": F.timestamp_seconds(seconds + start), "timestampType": F.lit(0)}
        columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA]
        rows.select(*columns).write.parquet(table_path(folder, name))
    return folder


def test_files_are_dated_in_the_order_of_their_records(spark, backlog):
    path, setting = scratch_path(spark, "dated"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # several tasks write side by side
    try:
        write_in_files(order_records(spark, backlog), path, 10)
    finally:
        spark.conf.set(setting, "true")
    dated = F.col("_metadata.file_modification_time").alias("dated")
    files = spark.read.parquet(path).groupBy(dated).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
    files = files.orderBy("dated").collect()
    assert len(files) >= 24 and max(file.n for file in files) == 10
    assert all(one.last < other.first for one, other in zip(files, files[1:]))
