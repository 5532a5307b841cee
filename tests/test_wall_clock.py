"""The matching stream on the machines' clock: pending orders outlive a batch, and expire by how long they have waited."""

import time

import pytest
from pyspark.sql import functions as F

from pairline.plans import matching
from pairline.plans.feeds import order_records, payment_records
from pairline.session import scratch_path
from pairline.sources.topics import TopicSource
from pairline.spec import MATCH_COLUMNS, ORDERS_AND_PAYMENTS
from pairline.streaming.jobs import finish, run_matching
from pairline.streaming.matcher import PROCESSING


@pytest.mark.parametrize("ttl, pause", [(900, 0), (1, 2)])
def test_orders_wait_for_a_later_batch(spark, small, ttl, pause):
    root = scratch_path(spark, "wall_clock")
    orders, payments = (TopicSource.table(f"{root}/in/{name}") for name in ("orders", "payments"))
    spec = ORDERS_AND_PAYMENTS.with_ttl(ttl)
    # All orders come first, then all payments, so each id has one match, with its first order and payment.
    for sent in ((order_records(spark, small), payment_records(spark, small).limit(0)), (order_records(spark, small).limit(0), payment_records(spark, small))):
        for records, source in zip(sent, (orders, payments)):
            records.write.mode("append").parquet(source.path)
        query = finish(run_matching(spark, orders, payments, f"{root}/matches", f"{root}/checkpoint", spec, PROCESSING))
        # Every batch is matched as a whole, not by a call for each id.
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
        time.sleep(pause)
    found = spark.read.parquet(f"{root}/matches").select(*MATCH_COLUMNS)
    if pause:
        assert found.isEmpty()
        return
    history = matching.History(spark, small).resolved
    ids = [history.where(F.col("kind") == kind).select("order_id").distinct() for kind in ("order", "payment")]
    assert found.count() == found.select("order_id").distinct().count() == ids[0].intersect(ids[1]).count() > 0
