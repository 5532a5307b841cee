"""Identify the language of texts with one filter that answers for all languages at once.

The filter is a Bloom filter turned on its side: each slot holds a bitmask of languages, or several for many. The slots of an n-gram,
combined with AND, give all languages that have it. A text's n-grams are counted per language; the count that false
positives would give is taken off, and the language with the largest share decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.llm.common import bounded_sample, crc_fold, in_batches, table, text_of

SLOTS = 1 << 20
TEXTS_PER_LANGUAGE = 2000
BITS = 63
# Bytes that can't stand in a word become spaces; A to Z become lower case.
IN_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def grams(text: str) -> np.ndarray:
    """Hashes of the text's runs of four bytes, without those that a space cuts in two or that are mostly spaces."""
    data = np.frombuffer(b" " + b" ".join(text.encode("utf-8", "surrogatepass").translate(IN_WORDS).split()) + b" ", np.uint8)
    if len(data) < 4:
        return np.zeros(0, np.uint32)
    wide = data.astype(np.uint32)
    found = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
    return found[(data[1:-2] != 32) & (data[2:-1] != 32)]


def slots(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two slots for each n-gram."""
    mixed = found.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int64), (mixed >> np.uint64(20) & np.uint64(SLOTS - 1)).astype(np.int64)


class LanguageFilter:
    """Knows which n-grams are usual in each language. The first language is the commonest."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """`counts`: each language's n-grams and how often it has them. An n-gram belongs to the languages in which it
        is at least a third as frequent as where it is most frequent."""
        self.languages = languages
        every = np.unique(np.concatenate([grams(""), *(found for found, _ in counts)]))
        most = np.zeros(len(every))
        for found, n in counts:
            at = np.searchsorted(every, found)
            most[at] = np.maximum(most[at], n / max(1, n.sum()))
        self.masks = np.zeros((-(-len(languages) // BITS), SLOTS), np.int64)
        chance = []
        for at, (found, n) in enumerate(counts):
            masks, bit = self.masks[at // BITS], at % BITS
            for places in slots(found[n / max(1, n.sum()) >= most[np.searchsorted(every, found)] / 3]):
                masks[places] |= 1 << bit
            chance.append(np.mean(masks >> bit & 1))
        self.chance = np.array(chance) ** 2

    def answer(self, text: str) -> tuple[str, float]:
        """The text's language and its share of all languages' n-grams. Without letters it is `und`, with share 0; with
        letters but no known n-gram it is the commonest language, with share 0."""
        if not self.languages or not has_letter(text):
            return "und", 0.0
        found = grams(text)
        first, second = slots(found)
        masks = [own[first] & own[second] for own in self.masks]
        hits = np.array([np.count_nonzero(masks[at // BITS] >> at % BITS & 1) for at in range(len(self.languages))])
        true = np.maximum(0, (hits - len(found) * self.chance) / (1 - self.chance))
        best = int(true.argmax())
        return self.languages[best], float(true[best] / true.sum()) if true.any() else 0.0


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", most: int = TEXTS_PER_LANGUAGE) -> LanguageFilter:
    """Learn from the whole texts of about `most` labelled rows of each language. Rows without a label or text teach
    nothing. N-grams that a language has only once are left out."""
    known = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")).where("language is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for name, own in zip(*(column.to_pylist() for column in batch.columns)):
                texts[name].append(grams(own))
            for name, own in texts.items():
                found, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.record_batch([[name] * len(found), found.astype(np.int64), n], names=["language", "gram", "n"])

    order = [row[0] for row in known.groupBy("language").count().orderBy(F.desc("count"), "language").collect()]
    counted = bounded_sample(known, "key", "language", most).select("language", "text").mapInArrow(count, "language string, gram long, n long")
    rows = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    of = dict(list(rows.groupby("language")))
    own = [of.get(name, rows[:0]).sort_values("gram") for name in order]
    return LanguageFilter(order, [(x["gram"].to_numpy().astype(np.uint32), x["n"].to_numpy()) for x in own])


def language_of(model: LanguageFilter, spark: SparkSession, text: str = "text") -> Column:
    """A struct of lang_pred and score for each whole text; null, empty or without letters: `und` and 0."""
    shared = spark.sparkContext.broadcast(model)

    def answer(texts: pa.Array) -> pa.Array:
        found = [shared.value.answer(x) for x in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["lang_pred", "score"])

    return in_batches(answer, "struct<lang_pred: string, score: double>", text_of(text))


def keep_identified(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """The rows whose text is in some language. Those without letters, null and empty texts included, go. The others
    stay, also where the model knows no language."""
    if not model.languages:
        return docs.where(in_batches(lambda texts: pa.array([has_letter(x) for x in texts.to_pylist()], pa.bool_()), "boolean", text_of(text)))
    found = docs.select(F.struct("*").alias("doc"), language_of(model, docs.sparkSession, text).alias("language"))
    return found.where("language.lang_pred != 'und'").select("doc.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its predicted language, learned from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").withColumn("held_out", crc_fold("doc_id", 4) == 2)
    model = learn_languages(docs.where("not held_out"))
    return docs.withColumn("found", language_of(model, spark)).select("doc_id", "held_out", "found.*")
