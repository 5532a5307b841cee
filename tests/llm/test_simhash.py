"""Near-duplicates against a comparison of all pairs. All fingerprints and texts are made up for the tests."""

import random

import pytest

from pairline.llm.simhash import fingerprint, keep_one, links, near_duplicates
from pairline.llm.components import connected


def groups(values, most=4):
    group = {x: x for x in values}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= most:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {x: top(x) for x in values}


@pytest.mark.parametrize("most", [1, 2, 3, 4])
def test_groups_equal_a_comparison_of_all_pairs(spark, most):
    draw = random.Random(5)
    flip = lambda x, n: x ^ sum({1 << draw.randrange(63) for _ in range(n)})
    centres = [draw.getrandbits(63) for _ in range(20)]
    values = sorted({flip(x, draw.choice([0, 2, 3, 5, 7])) for x in centres for _ in range(45)} | {0, 1, -1, -2})
    found = {row.node: row.smallest for row in connected(links(spark.createDataFrame([(x,) for x in values], "print long"), most)).collect()}
    assert {x: found.get(x, x) for x in values} == groups(values, most)


def test_odd_rows(spark):
    long = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(3, long, 1), (5, long.upper(), 1), (7, None, 1), (8, " \n", 1), (9, "x", 1), (9, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = near_duplicates(docs)
    assert sorted((row.doc_id, row.component_id) for row in found.collect()) == [(3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert sorted(row.doc_id for row in keep_one(docs).collect()) == [3, 7, 9]
    keyless = spark.createDataFrame([(None, long), (None, "x"), (None, "x"), (4, long)], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.text) for row in keep_one(keyless).collect()) == [(0, "x"), (4, long)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert fingerprint("", 4) == 0
