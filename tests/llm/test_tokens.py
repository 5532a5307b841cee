"""Encoding and counting against the tokenizer library. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from pairline.llm import token_counts
from pairline.llm.bpe import Encoder, decode, encode
from pairline.llm.token_counts import Counter, count_tokens

LETTERS = ["ab", "the", "a", "aeiourstn", "thion'sé1! .,", "<|endoftext|>abAB é́ \x1f", "的ééßÀİΣ", "1!?'s"]
ODD = ["", " ", "a", None, "The.", "the,. THE", "<|endoftext|> x<|startoftext|>", "x" * 5000, "\x85  a b", "the", "the"]


def texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 150))) for letters in (draw.choice(LETTERS) for _ in range(n))]


@pytest.mark.parametrize("part", [3, 16, 1024])
def test_joined_parts_equal_the_whole(vocabulary, part):
    made = texts(300, part)
    for text, ids in zip(made, Encoder(vocabulary, part).texts(made)):
        assert np.frombuffer(ids, np.int32).tolist() == vocabulary.ids(text), text


@pytest.mark.parametrize("chunk", [4, 4096])
def test_transducer_counts_as_the_library_does(vocabulary, settings, monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    made = texts(300, chunk)
    for text, n in zip(made, Counter(vocabulary, settings).texts(made)):
        assert n == len(vocabulary.ids(text)), text


def test_columns_with_odd_rows_and_clashing_names(spark, vocabulary, vocabulary_path):
    docs = spark.createDataFrame([(i, x, "old", "kept") for i, x in enumerate(ODD)], "i long, text string, ids string, encoded string")
    rows = count_tokens(decode(encode(docs, vocabulary_path), vocabulary_path), vocabulary_path).collect()
    assert len(rows) == len(ODD) and {row.encoded for row in rows} == {"kept"}
    for row in rows:
        expected = vocabulary.ids(row.text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (expected, len(expected), vocabulary.whole.decode(expected, skip_special_tokens=False))
    both = encode(docs, vocabulary_path, decoded="text").collect()
    assert sorted((row.i, row.ids, row.text) for row in both) == sorted((row.i, row.ids, row.decoded) for row in rows)
    assert encode(docs.limit(0), vocabulary_path).count() == 0
