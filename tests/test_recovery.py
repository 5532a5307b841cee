"""Dropped payments, repaired records and timeouts against plain walks over the same events."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pairline.functions.ids import canonical_id
from pairline.operators import matching as operators
from pairline.operators.mend import mend_records
from pairline.operators.nearest import nearest
from pairline.plans import recovery
from pairline.plans.feeds import matching_events, order_records, payment_records
from pairline.plans.landing import order_table_records
from pairline.session import saved
from pairline.sources.topics import RECORD_SCHEMA
from pairline.spec import ORDER_SCHEMA
from walk import walk


@pytest.fixture(scope="module")
def events(spark, odd):
    feed = matching_events(order_records(spark, odd), payment_records(spark, odd)).valid
    t = F.unix_micros("t")
    rows = feed.select("topic", "partition", "offset", "kind", "order_id", "payment_id", "amount", t.alias("t"), t.alias("tie"), canonical_id("order_id").alias("canonical"))
    return {(e.topic, e.partition, e.offset): e.asDict() for e in rows.collect()}


def test_nearest_row_in_either_direction(spark):
    # Times in microseconds; a span is one second long.
    others = [("a", 5_000_000, 2, "x"), ("a", 5_000_000, 1, "y"), ("a", 9_000_000, 1, "z"), ("b", 0, 1, "b")]
    rows = [("a", at) for at in (0, 5_000_000, 6_999_999, 7_000_000, 7_000_001, 90_000_000)] + [("b", 77), ("c", 1), ("b", 77)]
    made = lambda data, names: spark.createDataFrame(data, names).withColumn("t", F.timestamp_micros("t"))
    found = nearest(made(rows, "k string, t long"), made(others, "k string, t long, n int, name string"), "k", "t", ["n"], 1)
    got = [(r.k, r.t, r.name) for r in found.select("k", F.unix_micros("t").alias("t"), "other.name").collect()]
    assert sorted(got, key=str) == sorted([*zip("a" * 6, [at for _, at in rows[:6]], "yyyyzz"), ("b", 77, "b"), ("b", 77, "b"), ("c", 1, None)], key=str)


def test_dropped_payments_get_the_nearest_unpaid_order(spark, odd, events):
    outcomes, _ = walk(events.values(), 900_000_000)
    paid = {order for _, order in outcomes.values() if order}
    unpaid, payments = defaultdict(list), defaultdict(list)
    place = lambda i: (events[i]["t"], events[i]["partition"], events[i]["offset"])
    for i, (outcome, _) in outcomes.items():
        if outcome == "accepted" and i not in paid:
            unpaid[events[i]["canonical"]].append(i)
        elif outcome in ("matched", "orphan_payment"):
            payments[events[i]["payment_id"] or i].append((outcome, i))
    expected = {}
    for same in payments.values():
        if all(outcome == "orphan_payment" for outcome, _ in same):
            own = min((i for _, i in same), key=place)
            near = min(unpaid[events[own]["canonical"]], key=lambda i: (abs(events[i]["t"] - events[own]["t"]), place(i)), default=None)
            expected[own[1:]] = (*near[1:], (events[own]["t"] - events[near]["t"]) / 1e6) if near else (None, None, None)
    found = recovery.payment_recovery(spark, odd).collect()
    assert len(found) == len(expected) > 100
    assert {(r.partition, r.offset): (r.order_partition, r.order_offset, r.gap_seconds) for r in found} == expected


def test_timeouts(spark, odd, events):
    last = max(row[0] for records in (order_records(spark, odd), payment_records(spark, odd)) for row in records.agg(F.unix_micros(F.max("timestamp"))).collect())
    found = {r.minutes: tuple(r)[1:] for r in recovery.timeout_comparison(spark, odd, (15, 1440)).collect()}
    for minutes in found:
        ttl = minutes * 60_000_000
        outcomes, expired = walk(events.values(), ttl, last)
        ends = {order: events[i]["t"] for i, (_, order) in outcomes.items() if order}
        opened = [(events[i]["t"], ends.get(i, events[i]["t"] + ttl)) for i, (outcome, _) in outcomes.items() if outcome == "accepted"]
        steps = sorted([(t, 0, 1) for t, _ in opened] + [(t, 1, -1) for _, t in opened])
        now = peak = 0
        for _, _, step in steps:
            now += step
            peak = max(peak, now)
        counts = Counter(outcome for outcome, _ in outcomes.values())
        assert found[minutes] == (counts["accepted"], counts["matched"], len(expired), counts["orphan_payment"], peak)


# Made-up payloads with what becomes of them: the order id and amount, or None where no repair is certain.
PAYLOADS = [
    ('[{"order_id":"A","amount":1}]', ("A", 1)), ('[{"order_id":"A"},{"order_id":"B"}]', None), ('["{\\"order_id\\":1}"]', None), ('[{"order_id":"A"}] x', None),
    ('{"Order_ID":"A","AMOUNT":"-12"}', ("A", -12)), ('{"orderid":"A","order_id":"B","amount":"1"}', None), ('{"amount":"1"}', ("key", 1)),
    ('{"order_id":null,"amount":2}', ("key", 2)), ('{"order_id":"A","amount":"1.5"}', None), ('{"order_id":"A","amount":"99999999999"}', None),
    ('{"order_id":"A","amount":" 1"}', None), ('{"note":"x"}', None), ("{}", None), ("", None), (None, None), ('{"order_id":"A","amount":3}', None),
]


def test_repairs(spark):
    rows = [(b"key", text and text.encode() if text != "" else b"", "t", 0, i, None, 1) for i, (text, _) in enumerate(PAYLOADS)]
    rows += [(key, b'{"amount":"1"}', "t", 1, i, None, 1) for i, key in enumerate([None, b""])]
    found = mend_records(spark.createDataFrame(rows + rows, RECORD_SCHEMA), ORDER_SCHEMA).collect()
    assert sorted((r.partition, r.offset, r.order_id, r.amount) for r in found) == [(0, i, *known) for i, (_, known) in enumerate(PAYLOADS) if known]


def test_order_table_as_records(spark):
    orders = spark.sql("""SELECT * FROM VALUES (1L, 7L, TIMESTAMP_NTZ '2026-03-02 09:30:00', 12.9D), (2L, null, TIMESTAMP_NTZ '2026-03-01 00:00:00.5', -3e9D),
        (3L, 8L, null, double('NaN')), (4L, 8L, null, -2147483648.5D) AS t(o_orderkey, o_custkey, o_orderdate, o_totalprice)""")
    found = {bytes(r.key): json.loads(r.value) for r in order_table_records(orders).collect()}
    fields = [("2026-03-02T09:30:00", "customer_7", 12), ("2026-03-01T00:00:00.500000", None, None), (None, "customer_8", None), (None, "customer_8", -(2**31))]
    assert found == {f"order_{i}".encode(): {"order_id": f"order_{i}", "order_date": date, "created_at": "2026-03-02T09:30:00", "customer_id": customer, "amount": amount}
                     for i, (date, customer, amount) in enumerate(fields, 1)}


def test_all_timeouts_share_one_sorting_of_the_events(spark, small, monkeypatch):
    kept = []
    monkeypatch.setattr(operators, "saved", lambda rows: kept.append(saved(rows)) or kept[-1])
    assert recovery.timeout_comparison(spark, small, (5, 15, 60)).count() == 3
    assert len(kept) == 1 and kept[0].where("customer_id is not null or payment_id is not null").isEmpty()
