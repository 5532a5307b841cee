"""Exact copies against a grouping in plain Python and in SQL. The texts are made up for the tests."""

from collections import defaultdict

import duckdb
import pytest

from pairline.llm import copies
from pairline.llm.copies import DOCUMENT_COPIES_SQL, document_copies, group_copies

TEXTS = ["A b", "a B", "a b ", "É", "é", "", None, "x" * 100_000, "X" * 99_999 + "x", "x" * 99_999 + "y", *["many"] * 300]


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_largest_key_of_equal_texts_stays(spark, monkeypatch, buckets):
    monkeypatch.setattr(copies, "BUCKETS", buckets)
    docs = spark.createDataFrame([(i, x, "own", i % 7, -1) for i, x in enumerate(TEXTS)], "id int, body string, digest string, row int, kept int")
    groups = defaultdict(list)
    for i, x in enumerate(TEXTS):
        groups["".join(c.lower() if c < "\x80" else c for c in x or "")].append(i)
    expected = {(i, "own", i % 7, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    found = group_copies(docs, "id", "body")
    assert found.columns == ["id", "digest", "row", "keep_id", "group_size", "kept"]
    assert {tuple(row) for row in found.collect()} == expected


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b"), (None, "b"), (None, "c")], "doc_id long, text string")
    found = sorted(map(tuple, group_copies(docs).collect()), key=repr)
    assert found == sorted([(None, None, 2, True), (None, None, 2, False), (1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False),
                            (None, None, 1, True)], key=repr)
    assert group_copies(docs.limit(0)).count() == 0


def test_equals_reference_sql(spark, odd):
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd}/documents.parquet')")
    found = document_copies(spark, odd)
    expected = duck.execute(f"SELECT {', '.join(found.columns)} FROM ({DOCUMENT_COPIES_SQL})").fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)
