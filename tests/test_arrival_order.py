"""The stream gives the history's matches however its input arrives."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pairline.functions.payload import is_json_object
from pairline.plans import matching
from pairline.plans.feeds import order_records, payment_records
from pairline.session import scratch_path
from pairline.sources.topics import TopicSource
from pairline.spec import MATCH_COLUMNS
from pairline.streaming.jobs import AUDIT_COLUMNS, finish, finish_input, run_audit, run_matching


def batches(orders, payments, pattern):
    if pattern == "partitions apart":
        return [[x.where(F.col("partition") % 3 == i) for x in (orders, payments)] for i in range(3)]
    if pattern == "orders behind":
        return [[orders.limit(0), payments], [orders, payments.limit(0)]]
    return [[orders, payments], [orders, payments]]


@pytest.mark.parametrize("pattern", ["partitions apart", "orders behind", "landed twice"])
def test_matches_do_not_depend_on_arrival(spark, small, pattern):
    root = scratch_path(spark, "arrival")
    sources = tuple(replace(TopicSource.table(f"{root}/{x}"), closing=f"{root}/{x}_closing") for x in ("orders", "payments"))
    run, expected, columns = (run_audit, matching.audit_trail, AUDIT_COLUMNS) if pattern == "partitions apart" else (run_matching, matching.paid_orders, MATCH_COLUMNS)

    def start():
        return run(spark, *sources, f"{root}/out", f"{root}/checkpoint", lateness="7 days")

    for records in batches(order_records(spark, small), payment_records(spark, small), pattern):
        for own, source in zip(records, sources):
            own.write.mode("append").parquet(source.path)
        finish(start())
    finish_input(spark, sources, start, "7 days")
    found, known = spark.read.parquet(f"{root}/out").select(*columns), expected(spark, small).select(*columns)
    assert found.exceptAll(known).count() == 0 and known.exceptAll(found).count() == 0


def test_only_whole_objects_are_read(spark):
    """The payloads are made up for the test."""
    texts = ['{"order_id":"A"}', ' {"a":[1,{"b":"}"}]} ', "{}", '{"order_id":"A"}{"order_id":"B"}', '{"order_id":"A"}]', "{'order_id':'A'}", '{"a":1},{"b":2}', "[1]", "", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string").select("i", is_json_object(F.col("text")).alias("ok"))
    assert [row.i for row in rows.orderBy("i").collect() if row.ok] == [0, 1, 2]
