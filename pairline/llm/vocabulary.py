"""A word-piece vocabulary on the executors: loaded once in each Python process, with answers kept for each chunk.

The vocabularies meant here drop white space, so a text's tokens are those of its chunks between spaces, in order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The library's threads in each Python process; Spark runs one for each task.
os.environ.setdefault("RAYON_NUM_THREADS", "2")

KEPT_CHUNKS = 200_000
KEPT_LENGTH = 48
CHUNKS_AT_ONCE = 100_000


class Answers:
    """Answers by chunk. Those of up to KEPT_CHUNKS short chunks are kept, then it starts afresh."""

    def __init__(self, answer: Callable[[list[str]], list], nothing: object):
        self.answer, self.nothing, self.kept = answer, nothing, {"": nothing}

    def of(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text the answers of its chunks, in order. New chunks of several texts are answered together."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(chunks(text))
            size += len(waiting[-1])
            if size > CHUNKS_AT_ONCE:
                yield from self.all(waiting)
                waiting, size = [], 0
        yield from self.all(waiting)

    def all(self, rows: list[list[str]]) -> Iterator[list]:
        new = list(set().union(*rows).difference(self.kept)) if rows else []
        if len(self.kept) + len(new) > KEPT_CHUNKS:
            self.kept = {"": self.nothing}
            new = list(set().union(*rows).difference(self.kept))
        self.kept.update(zip(new, self.answer(new)))
        for row in rows:
            yield list(map(self.kept.__getitem__, row))
        for chunk in new:
            if len(chunk) > KEPT_LENGTH:
                del self.kept[chunk]


def chunks(text: str) -> list[str]:
    """The text's stretches between spaces, tabs and line breaks. Other white space is left to the vocabulary's rules."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def share(spark: SparkSession, path: str) -> Broadcast:
    """Send the vocabulary file (a few MB) to the executors, which may not see the driver's folders."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Vocabulary:
    """The library's tokenizer and its parts, for texts that are too long to go through it in one call."""

    def __init__(self, settings: str):
        self.whole = Tokenizer.from_str(settings)
        self.whole.no_truncation()
        self.whole.no_padding()
        if self.ids("a b") != self.ids("a") + self.ids(" \n b"):
            raise ValueError("this vocabulary keeps white space, so its texts can't be taken chunk by chunk")
        self.model = self.whole.model
        self.model_only = Tokenizer(self.model)
        self.special = {token.content: i for i, token in self.whole.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.lowers = False
        self.lowers = self.words("Ab.,") == [("ab", None), (".,", None)]

    def ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    def all_ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def plain_words(self, chunk: str) -> list[str]:
        """The words of a chunk of ASCII letters with or without a point or comma at its end; of others, none.

        Most chunks are such, and need no normaliser where the vocabulary is known to treat them alike.
        """
        stem = chunk.rstrip(".,")
        if not (self.lowers and stem.isascii() and stem.isalpha()):
            return []
        return [stem.lower(), chunk[len(stem) :]] if len(stem) < len(chunk) else [stem.lower()]

    def words(self, chunk: str) -> list[tuple[str, int | None]]:
        """The chunk's words after normalising, as the model reads them; special strings come with their id."""
        if plain := self.plain_words(chunk):
            return [(word, None) for word in plain]
        found: list[tuple[str, int | None]] = []
        for section in self.special_pattern.split(chunk) if self.special_pattern else [chunk]:
            if section in self.special:
                found.append((section, self.special[section]))
            elif section:
                plain = self.whole.normalizer.normalize_str(section) if self.whole.normalizer else section
                found += [(word, None) for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(plain)]
        return found


@lru_cache(maxsize=2)
def loaded(settings: str) -> Vocabulary:
    """The vocabulary of this Python process."""
    return Vocabulary(settings)
