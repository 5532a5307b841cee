"""Matching once a day, correcting matches after repairs, outdated matches, and copies of the topics with other ids."""

import pytest
from pyspark.sql import functions as F

from pairline.functions.fields import fields_of
from pairline.operators.mend import mend_records
from pairline.plans import decoding, landing, matching, nightly, recovery
from pairline.plans.feeds import order_records, payment_records
from pairline.session import scratch_path
from pairline.sources.topics import RECORD_SCHEMA
from pairline.spec import MATCH_COLUMNS, ORDER_SCHEMA, PAYMENT_SCHEMA
from walk import walk

TTL = 900_000_000


def same(found, known):
    return found.exceptAll(known).isEmpty() and known.exceptAll(found).isEmpty()


def test_days_in_turn_give_all_matches(spark, odd):
    root = scratch_path(spark, "days")
    runs = nightly.nightly_matches(spark, odd, root).orderBy("day").collect()
    table = lambda: spark.read.parquet(f"{root}/matches").select(*MATCH_COLUMNS)
    known = matching.paid_orders(spark, odd).persist()
    assert same(table(), known)
    assert all(r.opening + r.accepted == r.matched + r.expired + r.closing for r in runs)
    assert [r.opening for r in runs] == [0, *(r.closing for r in runs[:-1])]
    nightly.match_day(order_records(spark, odd), payment_records(spark, odd), runs[1].day, root)
    assert same(table(), known)
    sent = order_records(spark, odd).union(payment_records(spark, odd)).select("topic", "partition", "offset").distinct()
    assert sum(r.records for r in runs) == sent.count()


def test_corrections_lead_to_the_matches_of_repaired_records(spark, odd):
    root = scratch_path(spark, "corrected")
    changes = recovery.match_corrections(spark, odd, root).persist()
    table = spark.read.parquet(root)
    assert changes.count() > 0 and same(recovery.corrected(table, changes), table)

    events = {(r.topic, r.partition, r.offset): r.asDict() for r in matching.History(spark, odd).events.valid.collect()}
    both = order_records(spark, odd).union(payment_records(spark, odd))
    arrivals = {(r.topic, r.partition, r.offset): r.timestamp for r in both.collect()}
    for records, schema, kind in ((order_records, ORDER_SCHEMA, "order"), (payment_records, PAYMENT_SCHEMA, "payment")):
        for r in mend_records(records(spark, odd), schema).collect():
            place = (r.topic, r.partition, r.offset)
            events[place] = r.asDict() | {"kind": kind, "arrived_at": arrivals[place], "t": arrivals[place]}
    micros = lambda time: round(time.timestamp() * 1_000_000)
    outcomes, _ = walk([e | {"t": micros(e["t"]), "tie": micros(e["arrived_at"])} for e in events.values()], TTL)
    want = set()
    for place, (outcome, paid) in outcomes.items():
        if outcome == "matched":
            order, payment = events[paid], events[place]
            want.add((*paid[1:], *place[1:], order["order_id"], order["order_date"], order["created_at"], order["customer_id"],
                      order["amount"], payment["payment_id"], payment["payment_date"], payment["amount"]))
    assert {tuple(r) for r in table.collect()} == want


def test_copies_with_other_ids_match_alike(spark, odd):
    root = scratch_path(spark, "copies")
    # A secret made up for this test.
    copy = landing.shareable_feeds(spark, odd, b"made-up secret", root)
    audit = lambda folder: matching.audit_trail(spark, folder).drop("order_id")
    assert same(audit(root), audit(odd))
    assert same(copy, landing.shareable_feeds(spark, odd, b"made-up secret"))
    ids = decoding.tagged_events(spark, odd).select(F.explode(F.array("order_id", "customer_id", "payment_id")).alias("id")).distinct()
    replaced = decoding.tagged_events(spark, root).select(F.explode(F.array("order_id", "customer_id", "payment_id")).alias("id")).distinct()
    assert ids.where("id is not null").intersect(replaced).isEmpty() and ids.count() == replaced.count()


def test_the_secret_is_in_no_plan(spark, odd):
    secret = spark.createDataFrame([(bytearray(b"made-up secret"),)], "secret binary")
    rows = landing.shareable_records(order_records(spark, odd), ORDER_SCHEMA, secret)
    rows.collect()
    plan = rows._jdf.queryExecution().toString()
    assert "made-up" not in plan and b"made-up".hex() not in plan.lower().replace(" ", "")


@pytest.mark.parametrize("text, fields", [
    ('{"a": 1, "b": 1.0, "c": 1e3, "d": "1", "e": null, "f": true, "g": {"a": []}, "h": [{}]}',
     dict(a="integer", b="fraction", c="fraction", d="string", e="null", f="boolean", g="object", h="array")),
    ('{"": -' + "9" * 5000 + "}", {"": "integer"}),
    ('{"\\u0061": 1, "a": 2}', {"a": "integer"}),
    ('{"\\ud800": 1}', {"?": "integer"}),
    ("{}", {}), ("[]", {}), ("[[1, 2]]", {}), ("", {}), (None, {}), ("{", {}),
])
def test_types_of_fields(text, fields):
    assert dict(fields_of(text)) == fields


def test_payload_fields_by_topic(spark, tmp_path):
    # Payloads made up for this test.
    values = ['{"order_id": "A", "amount": 5}', '{"order_id": "B", "amount": "5", "amount": 6}', '["amount"]', None, '{"Order_id": 1} x']
    time = "2026-03-02 00:00:0{}"
    rows = [(None, v and v.encode(), "orders", 0, i, time.format(i)) for i, v in enumerate([*values, values[1]])]
    rows[-1] = (*rows[1],)
    feed = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp string")
    feed = feed.withColumn("timestamp", F.col("timestamp").cast("timestamp")).withColumn("timestampType", F.lit(1))
    feed.write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{tmp_path}/payment_feed.parquet")
    found = {(r.field, r.type): (r.records, r.first_at.second, r.last_at.second, r.in_schema) for r in decoding.payload_fields(spark, str(tmp_path)).collect()}
    assert found == {("order_id", "string"): (2, 0, 1, True), ("amount", "integer"): (2, 0, 1, True), ("amount", "string"): (1, 1, 1, True)}


def test_heavy_ids_within_the_band(spark, small):
    events = decoding.tagged_events(spark, small).where("order_id is not null").groupBy("order_id").count().collect()
    total, counts = sum(r["count"] for r in events), {r.order_id: r["count"] for r in events}
    found = {r.order_id: r.share for r in decoding.heavy_order_ids_approx(spark, small).collect()}
    assert {i for i, n in counts.items() if n >= 0.01 * total} <= set(found)
    assert all(counts[i] >= 0.005 * total and abs(share - counts[i] / total) <= 0.005 for i, share in found.items())
