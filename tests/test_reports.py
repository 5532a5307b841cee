"""Reports over matching outcomes, and over ticks, each against a plain count of a sequential walk's results."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from pairline.plans import decoding, matching
from walk import walk

TTL = dt.timedelta(minutes=15)


def place(e):
    return e["t"], e["kind"] != "order", e["partition"], e["offset"]


def hour(time):
    return time.replace(minute=0, second=0, microsecond=0)


def found(rows):
    return Counter(tuple(row) for row in rows.collect())


@pytest.fixture(scope="module")
def history(spark, odd):
    """The walk's outcomes, and a dictionary for each accepted order's cycle, numbered per id."""
    h = matching.History(spark, odd)
    events = {(r.topic, r.partition, r.offset): r.asDict() for r in h.events.valid.collect()}
    as_of = spark.range(1).select(h.as_of).first()[0]
    micros = lambda time: round(time.timestamp() * 1_000_000)
    outcomes, _ = walk([e | {"t": micros(e["t"]), "tie": micros(e["t"])} for e in events.values()], 900_000_000)
    cycles, latest = [], {}
    for record, e in sorted(events.items(), key=lambda item: place(item[1])):
        key, e["outcome"] = e["order_id"], outcomes[record][0]
        e["before"] = latest.get(key)
        if e["outcome"] == "accepted":
            cycle = latest[key] = dict(order=e, ignored=0, payment=None, cycle=latest[key]["cycle"] + 1 if key in latest else 1)
            cycles.append(cycle)
        elif e["kind"] == "order":
            latest[key]["ignored"] += 1
        elif e["outcome"] == "matched":
            latest[key]["payment"] = e
    for c in cycles:
        due = c["order"]["t"] + TTL
        c["ending"] = "matched" if c["payment"] else "expired" if due < as_of else "pending"
        c["closed_at"] = {"matched": c["payment"] and c["payment"]["t"], "expired": due, "pending": None}[c["ending"]]
        c["payment_id"] = c["payment"] and c["payment"]["payment_id"]
    return list(events.values()), cycles


def test_cycles(spark, odd, history):
    want = Counter((c["order"]["order_id"], c["cycle"], c["order"]["t"], c["ending"], c["closed_at"], c["payment_id"], c["ignored"]) for c in history[1])
    assert found(matching.order_cycles(spark, odd)) == want


def test_endings(spark, odd, history):
    def rows(ending, *columns):
        return Counter((c["order"]["order_id"], c["order"]["partition"], c["order"]["offset"], c["order"]["t"], c["order"]["t"] + TTL,
                        *(c["order"][x] for x in columns)) for c in history[1] if c["ending"] == ending)

    assert found(matching.expired_orders(spark, odd)) == rows("expired", "customer_id", "amount")
    assert found(matching.pending_orders(spark, odd)) == rows("pending", "order_date", "created_at", "customer_id", "amount")


def test_ticks(spark, odd, history):
    ticks = defaultdict(list)
    for e in sorted(history[0], key=place):
        ticks[e["kind"], e["order_id"], e["t"]].append(e)
    for kind, rows in (("order", decoding.first_order_per_tick(spark, odd)), ("payment", decoding.first_payment_per_tick(spark, odd))):
        assert found(rows.select("partition", "offset")) == Counter((t[0]["partition"], t[0]["offset"]) for k, t in ticks.items() if k[0] == kind)
