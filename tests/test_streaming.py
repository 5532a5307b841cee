"""The streaming matcher over a bounded input gives the same rows as the history jobs."""

from pairline.plans import matching
from pairline.streaming import jobs


def test_stream_matches_equal_history(spark, small):
    streamed = jobs.paid_orders_stream(spark, small)
    batch = matching.paid_orders(spark, small)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_audit_stream_equals_audit_trail(spark, odd):
    streamed = jobs.audit_stream(spark, odd)
    batch = matching.audit_trail(spark, odd)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_pending_state_equals_pending_orders(spark, small):
    live = jobs.pending_orders_live(spark, small)
    batch = matching.pending_orders(spark, small).select(*live.columns)
    assert sorted(live.collect()) == sorted(batch.collect())
