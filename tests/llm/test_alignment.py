"""Token alignment against plain counting with the tokenizer libraries. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pairline.llm import alignment
from pairline.llm.alignment import Pair, align

ODD = [None, "", " ", "a", "The cat sat.", "The cat sat.", "<|endoftext|> <s> </s> <0x0A>", "low ▁ line", "a" * 3000, "!" * 700 + "é" * 500, "\n\n  two\tspaces  ",
       "日本語 ½ ﬁ 👩‍👩‍👧 \x00\x01", "  ﻿ x", "word " * 3000]
PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def pair():
    return Pair(*(open(path, "rb").read() for path in PATHS))


@pytest.fixture(scope="module")
def libraries():
    whole = Tokenizer.from_file(PATHS[0])
    whole.encode_special_tokens = True
    return lambda text: whole.encode(" " + text, add_special_tokens=False).ids, sentencepiece.SentencePieceProcessor(model_file=PATHS[1]).encode


def made_up(n, seed):
    draw = random.Random(seed)
    letters = ["the and ", "aé b\n", "0123 ", "'s !?.", "ÄÖ日▁ ", "  x\t"]
    return ["".join(draw.choice(draw.choice(letters)) for _ in range(draw.randint(0, 300))) for _ in range(n)]


@pytest.mark.parametrize("piece", [5, 50_000])
def test_ids_are_the_libraries(pair, libraries, monkeypatch, piece):
    monkeypatch.setattr(alignment, "PIECE", piece)
    kept = 0
    for text in filter(None, ODD + made_up(300, piece)):
        found = pair.encode(text)
        if "▁" not in text:
            kept += 1
            assert found == [encode(text) for encode in libraries], text
        else:
            assert found == [[], []]
    assert kept > 40


def groups(pair, ids):
    """The groups of two token sequences, by walking along both."""
    ends, done = [], []
    for side, own in zip(pair.sides, ids):
        at, places = 0, []
        for i in own:
            at += len(side.tokens[i])
            places.append(at)
        ends.append(places)
    shared = sorted(set(ends[0]) & set(ends[1]))
    for low, high in zip([0, *shared], shared):
        done.append(tuple([i for i, end in zip(own, places) if low < end <= high] for own, places in zip(ids, ends)))
    return done


@pytest.mark.parametrize("digest", [False, True])
def test_counts_equal_plain_counting(spark, pair, monkeypatch, digest):
    monkeypatch.setattr(alignment, "LOT_CHARS", 8000)
    monkeypatch.setattr(alignment, "MERGED", 3)
    monkeypatch.setattr(alignment, "LOTS_PER_TASK", 4)
    texts = ODD + made_up(60, 3)
    found = [groups(pair, pair.encode(text or "")) for text in texts]
    links = [Counter((a, b) for one, other in text for a in one for b in other) for text in found]
    documents = Counter(link for text in links for link in text)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, x, 1, "old") for i, x in enumerate(texts)], "id int, body string, lot int, pairs string").repartition(3)
    rows = {row.id: row for row in align(docs, *PATHS, "id", "body", digest).collect()}
    assert len(rows) == len(texts)
    for i, (text, linked) in enumerate(zip(found, links)):
        shown = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, other))}" for one, other in text)
        assert tuple(rows[i]) == (
            i, sum(len(one) for one, _ in text), sum(len(other) for _, other in text), len(text), linked.total(),
            sha256(shown.encode()).hexdigest() if shown and digest else shown,
            sum(n for link, n in linked.items() if documents[link] == highest[link[0]]), sum(n * documents[link] for link, n in linked.items()))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align(docs, *PATHS).count() == 0
    empty = align(spark.createDataFrame([(None, None), (None, None)], docs.schema), *PATHS).collect()
    assert [tuple(row) for row in empty] == [(None, 0, 0, 0, 0, "", 0, 0)] * 2
