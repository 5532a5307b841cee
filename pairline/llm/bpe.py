"""Encode texts into the ids of a byte-pair vocabulary, and decode ids into text.

Most words are short and go through the library as they are. A long stretch without white space is halved until its
parts are short. The parts are encoded in parallel, then joined pair by pair: around each join a growing window is
encoded anew, until its first and last tokens are those that both sides already have. In byte-pair encoding a token
sequence is right if each two neighbours are, so agreement on both sides makes the joined ids exact.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.llm.common import in_batches, table, text_of, tokenizer_file
from pairline.llm.vocabulary import Answers, Vocabulary, loaded, share

PART = 1024
WINDOW = 4


class Encoder:
    """Encodes chunks of text; long ones by halves."""

    def __init__(self, vocabulary: Vocabulary, part: int = PART):
        self.vocabulary, self.part = vocabulary, part
        end = "</w>"
        self.lengths = {i: len(token.removesuffix(end)) for token, i in vocabulary.whole.get_vocab(with_added_tokens=False).items()}
        self.answers = Answers(self.chunks, b"")

    def texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as 32-bit integers."""
        return map(b"".join, self.answers.of(texts))

    def chunks(self, chunks: list[str]) -> list[bytes]:
        found: dict[str, list[int]] = {}
        for chunk in chunks:
            if len(chunk) > self.part:
                found[chunk] = self.long(chunk)
            elif words := self.vocabulary.plain_words(chunk):
                found[chunk] = [token.id for word in words for token in self.vocabulary.model.tokenize(word)]
        others = [chunk for chunk in chunks if chunk not in found]
        found.update(zip(others, self.vocabulary.all_ids(others)))
        return [array("i", found[chunk]).tobytes() for chunk in chunks]

    def long(self, chunk: str) -> list[int]:
        found: list[int] = []
        for word, special in self.vocabulary.words(chunk):
            found += [special] if special is not None else self.word(word)
        return found

    def word(self, word: str) -> list[int]:
        """A word's ids, by halves if it is longer than a part."""
        cuts = range(0, len(word), self.part)
        parts = self.vocabulary.model_only.encode_batch([word[at : at + self.part] for at in cuts], add_special_tokens=False)
        nodes = [(at, x.ids) for at, x in zip(cuts, parts)]
        while len(nodes) > 1:
            ends = [at for at, _ in nodes[2::2]] + [len(word)]
            joined = [(a[0], self.joined(word, a, b, end)) for a, b, end in zip(nodes[::2], nodes[1::2], ends)]
            nodes = joined + ([nodes[-1]] if len(nodes) % 2 else [])
        return nodes[0][1]

    def starts(self, at: int, ids: list[int]) -> np.ndarray:
        return at + np.cumsum([0, *map(self.lengths.__getitem__, ids)])

    def joined(self, word: str, left: tuple[int, list[int]], right: tuple[int, list[int]], end: int) -> list[int]:
        """The ids of two neighbouring parts as one. A part's last token carries a word end, so it is always redone."""
        (at, a), (cut, b) = left, right
        a_starts, b_starts, size = self.starts(at, a), self.starts(cut, b), WINDOW
        while True:
            i, j = max(0, len(a) - size), min(len(b), size)
            low, high = int(a_starts[i]), int(b_starts[j]) if j < len(b) else end
            again = self.vocabulary.model_only.encode(word[low:high], add_special_tokens=False).ids
            if i == 0 or len(again) > 1 and again[0] == a[i]:
                if j == len(b):
                    return a[:i] + again
                known = {int(start): y for y, start in enumerate(b_starts[:j])}
                starts = self.starts(low, again)
                for x in range(len(again) - 2, 0, -1):
                    y = known.get(int(starts[x]))
                    if y is not None and b[y] == again[x] and y + 1 < len(b):
                        return a[:i] + again[:x] + b[y:]
            size *= 2


@lru_cache(maxsize=2)
def encoder(settings: str) -> Encoder:
    return Encoder(loaded(settings))


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, without special tokens around it, and if `decoded` names a column, the text
    that the ids stand for.

    A null or empty text has no ids, and decodes to the empty text. Columns that already have these names are replaced.
    """
    vocabulary = share(docs.sparkSession, path)

    def answer(texts: pa.Array) -> pa.Array:
        found = [np.frombuffer(x, np.int32) for x in encoder(vocabulary.value).texts(texts.to_pylist())]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
        again = pa.array((as_text(vocabulary.value, x.tolist()) if decoded else None for x in found), pa.string())
        return pa.StructArray.from_arrays([listed, again], names=["ids", "decoded"])

    both = docs.select(F.struct("*").alias("doc"), in_batches(answer, "struct<ids: array<int>, decoded: string>", text_of(text)).alias("encoded"))
    names = {ids: "encoded.ids"} | ({decoded: "encoded.decoded"} if decoded else {})
    return both.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in names), *(F.col(own).alias(name) for name, own in names.items()))


def as_text(settings: str, ids: list[int]) -> str:
    return loaded(settings).whole.decode(ids, skip_special_tokens=False)


def decode(docs: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, special tokens included. Null or no ids give the empty text."""
    vocabulary = share(docs.sparkSession, path)

    def answer(rows: pa.Array) -> pa.Array:
        return pa.array((as_text(vocabulary.value, row.as_py() or []) for row in rows), pa.string())

    return docs.withColumn(text, in_batches(answer, "string", F.col(ids)))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many tokens it has, and digests of its ids and of the text that they decode to."""
    docs = encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), decoded="decoded")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
