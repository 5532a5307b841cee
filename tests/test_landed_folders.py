"""Landed topics whose tables are folders of many files: the streams read them as they read single files."""

import pytest

from pairline.plans import decoding, matching
from pairline.plans.feeds import ORDER_FEED, PAYMENT_FEED, order_records, payment_records
from pairline.session import scratch_path
from pairline.sources.topics import distinct_records, table_path
from pairline.streaming import instant, jobs


@pytest.fixture(scope="module")
def in_folders(spark, small):
    folder = scratch_path(spark, "in_folders")
    for name in (ORDER_FEED, PAYMENT_FEED):
        spark.read.parquet(table_path(small, name)).repartition(3).write.parquet(table_path(folder, name))
    return folder


def same(found, known):
    found, known = found.persist(), known.persist()
    return found.exceptAll(known).isEmpty() and known.exceptAll(found).isEmpty()


def test_decoded_events(spark, in_folders):
    found = jobs.decoded_events_stream(spark, in_folders)
    assert same(found, decoding.tagged_events(spark, in_folders).select(*found.columns))


def test_instant_matches(spark, in_folders):
    assert same(instant.instant_matches_stream(spark, in_folders), matching.paid_orders(spark, in_folders))


def test_landing_dedup(spark, in_folders):
    found = jobs.landing_dedup_stream(spark, in_folders)
    records = order_records(spark, in_folders).union(payment_records(spark, in_folders))
    assert same(found, distinct_records(records).select(*found.columns))


def test_processing_time_matches(spark, in_folders):
    # All records come in one batch, so no order expires in between.
    found = jobs.matches_processing_time_stream(spark, in_folders)
    assert same(found, matching.match_replay(spark, in_folders).select(*found.columns))
