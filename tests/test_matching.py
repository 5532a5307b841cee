"""The window formulation of the matching rules against a sequential walk of each key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pairline.operators.audit import cycles, numbered
from pairline.operators.matching import EVENT_COLUMNS, resolve
from pairline.plans.matching import History
from pairline.spec import ORDERS_AND_PAYMENTS
from walk import walk

TTL = 900_000_000


def _compare(history, ttl_us):
    res = history.resolved.select(
        "topic", "partition", "offset", "outcome", F.col("anchor.partition").alias("ap"),
        F.col("anchor.offset").alias("ao")).collect()
    ev = history.events.valid.select(
        "topic", "partition", "offset", "kind", "order_id", F.unix_micros("t").alias("t"),
        F.unix_micros("arrived_at").alias("tie")).collect()
    ref, _ = walk([r.asDict() for r in ev], ttl_us)
    mine = {(r.topic, r.partition, r.offset): (r.outcome, (r.ap, r.ao) if r.outcome == "matched" else None)
            for r in res}
    want = {k: (v[0], (v[1][1], v[1][2]) if v[1] else None) for k, v in ref.items()}
    assert mine == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_outcomes_match_sequential_walk(spark, request, folder):
    _compare(History(spark, request.getfixturevalue(folder)), TTL)


def test_outcomes_without_expiry(spark, odd):
    _compare(History(spark, odd, spec=ORDERS_AND_PAYMENTS.with_ttl(None)), None)


def test_outcomes_on_producer_time(spark, small):
    _compare(History(spark, small, clock="created"), TTL)


def _random_events(seed, keys, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        k = f"K{rnd.randrange(keys)}"
        # Arrival seconds drawn to produce ties, long runs of orders and late payments.
        sec = rnd.choice([rnd.randrange(0, 20000), rnd.randrange(0, 40) * 450, rnd.randrange(0, 5)])
        t = base + dt.timedelta(seconds=sec)
        kind = rnd.choice(["order", "order", "payment"])
        rows.append((kind, "shop.orders.v1" if kind == "order" else "shop.payments.v1", rnd.randrange(3), i, t, k,
                     None, None, None, i, f"P{i}" if kind == "payment" else None, None, t))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return rows


SCHEMA = ("kind string, topic string, partition int, offset bigint, arrived_at timestamp, order_id string, "
          "order_date string, created_at string, customer_id string, amount int, payment_id string, "
          "payment_date string, t timestamp")


def _outcomes_of_walk(rows):
    times = [int(r[12].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for r in rows]
    return walk([dict(topic=r[1], partition=r[2], offset=r[3], kind=r[0], order_id=r[5], t=t, tie=t)
                 for r, t in zip(rows, times)], TTL)[0]


def _run_of_orders():
    """Two ids whose orders come without a gap for days; one is paid midway, and a payment comes long after the last order."""
    rnd, base, rows = random.Random(7), dt.datetime(2026, 3, 2), []
    for key in ("A", "B"):
        second = 0
        for i in range(700):
            second += rnd.choice([0, 40, 300, 900])
            rows.append(("order", "orders", 0, len(rows), base + dt.timedelta(seconds=second), key))
        for paid in (second // 2, second + 20_000):
            rows.append(("payment", "payments", 0, len(rows), base + dt.timedelta(seconds=paid), key))
    return [(*r, None, None, None, 1, None, None, r[4]) for r in rows]


def test_long_runs_of_unpaid_orders(spark):
    rows = _run_of_orders()
    events = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = resolve(events.select(*EVENT_COLUMNS)).select("topic", "partition", "offset", "outcome", "anchor", "missed").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _outcomes_of_walk(rows)
    assert {(r.topic, r.partition, r.offset): r.outcome for r in found} == {k: v[0] for k, v in want.items()}
    last_accepted = {key: max(r[3] for r in rows if r[5] == key and want[r[1:4]][0] == "accepted") for key in "AB"}
    last_payment = {key: max(r[3] for r in rows if r[5] == key) for key in "AB"}
    missed = {r.offset: r.missed.offset for r in found if r.missed}
    assert [missed[last_payment[key]] for key in "AB"] == [last_accepted[key] for key in "AB"]


@pytest.mark.parametrize("span", [3600, 100_000])
def test_cycles_are_numbered_in_handling_order(spark, span):
    resolved = resolve(spark.createDataFrame(_random_events(4, 2), SCHEMA).select(*EVENT_COLUMNS))
    rows = numbered(cycles(resolved), span).collect()
    for key in {r.order_id for r in rows}:
        own = sorted((r for r in rows if r.order_id == key), key=lambda r: (r.opened_at, r.partition, r.offset))
        assert [r.cycle for r in own] == list(range(1, len(own) + 1))


@pytest.mark.parametrize("seed, keys, span", [(1, 12, 3600), (2, 12, 450), (3, 1, 1000), (4, 2, 7), (5, 60, 2000)])
def test_generated_histories(spark, seed, keys, span):
    rows = _random_events(seed, keys)
    df = spark.createDataFrame(rows, SCHEMA).select(*EVENT_COLUMNS)
    got = {(r.topic, r.partition, r.offset): r.outcome for r in resolve(df, span_seconds=span).collect()}
    assert got == {k: v[0] for k, v in _outcomes_of_walk(rows).items()}


def test_every_accepted_order_ends_once(spark, small):
    h = History(spark, small)
    audit = h.audit()
    counts = {r.outcome: r["count"] for r in audit.groupBy("outcome").count().collect()}
    endings = {r.ending: r["count"] for r in h.cycles().groupBy("ending").count().collect()}
    assert counts.get("accepted", 0) == sum(endings.values())
    assert counts.get("matched", 0) == endings.get("matched", 0)
    assert counts.get("expired", 0) == endings.get("expired", 0)
