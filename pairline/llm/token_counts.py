"""Count tokens without producing them: a byte-pair vocabulary compiled into a finite-state transducer.

The transducer reads a word's symbols from left to right. Its state holds what later symbols can still change: the
longest end of the word so far that begins some token, with the last token at each place in it. Each transition is
annotated with the number of tokens that it adds to the encoding (below zero where tokens merge), so a count is a sum
along the path. Transitions are compiled when a word first needs them.

A very long word is cut into chunks. Each chunk's map tells where a run from the word's start state would end and how
many tokens it would emit. A scan composes the maps: from the true state, it follows a chunk only until both runs are
in the same state, which is soon, and takes the rest from the map.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from pairline.llm.common import in_batches, table, text_of, tokenizer_file
from pairline.llm.vocabulary import KEPT_LENGTH, Answers, Vocabulary, loaded, share

CHUNK = 4096
KEPT_STATES = 150_000
KEPT_WORDS = 200_000
END = "</w>"


class State:
    """`end`: the symbols that can still matter. `places`: for each place in them the last token before it, and how many
    tokens the encoding has there, less those that it has now."""

    __slots__ = ("closing", "end", "moves", "places")

    def __init__(self, end: str, places: tuple[tuple[str | None, int], ...]):
        self.end, self.places = end, places
        self.moves: dict[str, tuple[State, int]] = {}
        self.closing: int | None = None


class ChunkMap(NamedTuple):
    """A chunk's run from the start state: the states passed, the tokens emitted up to each, and the symbols."""

    symbols: str
    states: list[State]
    emitted: list[int]


class Transducer:
    """Counts the tokens of words, given merges in order of rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.inner, self.ending = BPE(vocabulary, merges), BPE(vocabulary, merges, end_of_word_suffix=END)
        self.tokens = set(vocabulary)
        self.begins = {plain[:n] for token in self.tokens for plain in [token.removesuffix(END)] for n in range(1, len(plain) + token.endswith(END))}
        self.afresh()

    def afresh(self) -> None:
        self.states: dict[tuple, State] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.start = self.state("", ((None, 0),))

    def state(self, end: str, places: tuple[tuple[str | None, int], ...]) -> State:
        return self.states.setdefault((end, places), State(end, places))

    def together(self, left: str | None, right: str) -> bool:
        """Whether the two tokens stay apart when their symbols are encoded together."""
        if left is None:
            return True
        if (known := self.pairs.get((left, right))) is None:
            merged = self.ending.tokenize(left + right.removesuffix(END)) if right.endswith(END) else self.inner.tokenize(left + right)
            known = self.pairs[left, right] = [token.value for token in merged] == [left, right]
        return known

    def last(self, end: str, places: tuple[tuple[str | None, int], ...], mark: str) -> tuple[str, int]:
        """The token that now ends the encoding, and the number of tokens with it, less those before this symbol."""
        for at, (before, count) in enumerate(places):
            token = end[at:] + mark
            if token in self.tokens and self.together(before, token):
                return token, count + 1
        return end[-1:] + mark, places[-1][1] + 1

    def move(self, state: State, symbol: str) -> tuple[State, int]:
        """The next state and the tokens emitted on the way."""
        end = state.end + symbol
        token, emitted = self.last(end, state.places, "")
        places = (*((before, count - emitted) for before, count in state.places), (token, 0))
        drop = next(n for n in range(len(end) + 1) if n == len(end) or end[n:] in self.begins)
        state.moves[symbol] = found = self.state(end[drop:], places[drop:]), emitted
        return found

    def close(self, state: State) -> int:
        """The tokens that the word's end adds. Its last symbol is read again, as one that ends a word."""
        if state.closing is None:
            state.closing = self.last(state.end, state.places[:-1], END)[1] if state.end else 0
        return state.closing

    def run(self, symbols: str, state: State) -> tuple[list[State], list[int]]:
        states, emitted = [], []
        for symbol in symbols:
            state, n = state.moves.get(symbol) or self.move(state, symbol)
            states.append(state)
            emitted.append(n)
        return states, list(accumulate(emitted))

    def count(self, word: str) -> int:
        """The word's number of tokens."""
        if len(word) > CHUNK:
            return self.scanned([ChunkMap(part, *self.run(part, self.start)) for part in (word[at : at + CHUNK] for at in range(0, len(word), CHUNK))])
        state, total = self.start, 0
        for symbol in word:
            state, n = state.moves.get(symbol) or self.move(state, symbol)
            total += n
        return total + self.close(state)

    def scanned(self, maps: Iterable[ChunkMap]) -> int:
        state, total = self.start, 0
        for symbols, states, emitted in maps:
            for symbol, other, so_far in zip(symbols, states, emitted):
                state, n = state.moves.get(symbol) or self.move(state, symbol)
                total += n
                if state is other:
                    state, total = states[-1], total + emitted[-1] - so_far
                    break
        return total + self.close(state)


class Counter:
    """Counts the tokens of texts with a vocabulary's transducer."""

    def __init__(self, vocabulary: Vocabulary, settings: str):
        model = json.loads(settings)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END or model["ignore_merges"]:
            raise ValueError("the transducer needs a byte-pair vocabulary that marks word ends")
        self.vocabulary = vocabulary
        self.transducer = Transducer(model["vocab"], [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]])
        self.answers = Answers(self.chunks, 0)
        self.words: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def texts(self, texts: Iterable[str]) -> Iterator[int]:
        return map(sum, self.answers.of(texts))

    def chunks(self, chunks: list[str]) -> list[int]:
        if len(self.transducer.states) > KEPT_STATES:
            self.transducer.afresh()
        return [sum(1 if special is not None else self.word(word) for word, special in self.vocabulary.words(chunk)) for chunk in chunks]

    def word(self, word: str) -> int:
        """A word's count. Those of the latest KEPT_WORDS short words at least are kept: `the`, `The.` and `the,` share one."""
        if (known := self.words.get(word)) is not None:
            return known
        known = self.older.get(word)
        if known is None:
            known = self.transducer.count(word)
        if len(word) <= KEPT_LENGTH:
            if len(self.words) == KEPT_WORDS:
                self.words, self.older = {}, self.words
            self.words[word] = known
        return known


@lru_cache(maxsize=2)
def counter(settings: str) -> Counter:
    return Counter(loaded(settings), settings)


def count_tokens(docs: DataFrame, path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, without special tokens around it.

    A null or empty text has none. A column that is already named `count` is replaced.
    """
    vocabulary = share(docs.sparkSession, path)

    def answer(texts: pa.Array) -> pa.Array:
        return pa.array(counter(vocabulary.value).texts(texts.to_pylist()), pa.int64())

    return docs.withColumn(count, in_batches(answer, "long", text_of(text)))


def document_lengths(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Per document, its size in bytes and tokens, and whether it has more tokens than a training sequence."""
    docs = count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select(
        "doc_id",
        F.octet_length(text_of("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
