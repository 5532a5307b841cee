"""Decoding payloads: one JSON object per record, exact field names, strict 32-bit amounts."""

import datetime as dt

from pyspark.sql import functions as F

from pairline.functions.clock import event_time
from pairline.functions.ids import canonical_id
from pairline.operators.decode import decode_records, quarantine, quarantine_reason
from pairline.sources.topics import RECORD_SCHEMA
from pairline.spec import ORDER_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# Payloads made up for the test: clean, missing, mistyped and broken records.
CASES = [
    (b'{"order_id":"ORD1","amount":5}', "ORD1", 5, None),
    (b'{"order_id":"ORD1"}', "ORD1", None, None),
    (b'{"order_id":"ORD1","amount":"12"}', "ORD1", None, "type_mismatch"),
    (b'{"order_id":"ORD1","amount":1.5}', "ORD1", None, "type_mismatch"),
    (b'{"order_id":"ORD1","amount":3000000000}', "ORD1", None, "type_mismatch"),
    (b'{"order_id":"ORD1","amount":-2147483648}', "ORD1", -2147483648, None),
    (b'{"order_id":7,"amount":1,"x":2}', "7", 1, None),
    (b'{"Order_id":"ORD1","amount":1}', None, 1, "no_key"),
    (b'{"order_id":"ORD1","amount"', None, None, "unreadable"),
    (b"junk", None, None, "unreadable"),
    (b'[{"order_id":"ORD1","amount":1}]', None, None, "unreadable"),
    (b"{}", None, None, "no_key"),
    (b"", None, None, "unreadable"),
    (None, None, None, "unreadable"),
    (b"null", None, None, "unreadable"),
    (b'{"order_id":" ord1\\u200b","amount":null}', " ord1​", None, None),
    (b'{"order_id":"ORD1","note":"caf\xe9","amount":3}', "ORD1", 3, None),
]


def _records(spark, payloads):
    rows = [(b"k", p, "shop.orders.v1", 0, i, T0, 1) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decode_fields_and_reasons(spark):
    df = decode_records(_records(spark, [c[0] for c in CASES]), ORDER_SCHEMA)
    got = {r.offset: r for r in df.withColumn("reason", quarantine_reason(df)).collect()}
    for i, (_, order_id, amount, reason) in enumerate(CASES):
        r = got[i]
        assert (r.order_id, r.amount, r.reason) == (order_id, amount, reason), CASES[i]


def test_invalid_utf8_is_replaced_in_quarantine_text(spark):
    # A payload made up for the test: truncated JSON carrying one invalid byte.
    payload = b'{"order_id":"ORD\xff'
    rows = quarantine(_records(spark, [payload, payload]), ORDER_SCHEMA).collect()
    assert len(rows) == 2
    assert rows[0].reason == "unreadable"
    assert "�" in rows[0].value_text


def test_canonical_ids(spark):
    ids = ["ORD1", "ord1", " ORD1", "OR​D1", "ORD1 ", "﻿ORD1", "O R D 1"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(canonical_id("id").alias("c")).collect()
    assert {r.c for r in rows} == {"ORD1"}


def test_event_time_forms(spark):
    cases = [
        ("2026-03-02T00:00:01.5", dt.datetime(2026, 3, 2, 0, 0, 1, 500000)),
        ("2026-03-02 00:00:01", dt.datetime(2026, 3, 2, 0, 0, 1)),
        ("2026-03-02T01:00:01Z", dt.datetime(2026, 3, 2, 1, 0, 1)),
        ("2026-03-02T01:00:01+01:00", dt.datetime(2026, 3, 2, 0, 0, 1)),
        ("2026-03-02T01:00:01.123456-00:30", dt.datetime(2026, 3, 2, 1, 30, 1, 123456)),
        ("2026-03-02", None),
        ("", None),
        (None, None),
        ("yesterday", None),
        ("2026-03-02T00:00:01.1234567", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string").select("s", event_time("s").alias("t"))
    got = {r.s: r.t for r in df.collect()}
    for text, want in cases:
        assert got[text] == want, text


def test_decode_keeps_one_row_per_record(spark, small):
    from pairline.plans.decoding import decode_orders
    from pairline.plans.feeds import order_records

    decoded = decode_orders(spark, small)
    distinct = order_records(spark, small).select("topic", "partition", "offset").distinct().count()
    assert decoded.count() == distinct
    assert decoded.groupBy("partition", "offset").count().where(F.col("count") > 1).count() == 0
