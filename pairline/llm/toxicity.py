"""Score texts for toxicity with a classifier that does not mind which group of people a sentence names.

It is a logistic regression on the words that a text has. Each labelled text that names a group is also read with the
group swapped for a similar one, and the loss grows with the square of the change in score. Weight can then rest on
insults, but not on the groups that insulting texts happen to name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.llm.common import crc_fold, in_batches, labelled_texts, table, text_of

TEXTS_PER_CLASS = 2500
MOST_WORDS = 1000
# Groups of people; within a line, each term can stand for the next.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "citizens", "foreigners"), ("old", "young", "elderly"), ("disabled", "blind", "deaf"),
)
SWAPS = {term: line[(at + 1) % len(line)].encode() for line in GROUPS for at, term in enumerate(line)}
SWAPS = {term.encode(): other for term, other in SWAPS.items()}
# Bytes that can't stand in a word become spaces; A to Z become lower case.
IN_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: str) -> set[bytes]:
    return set(text.encode("utf-8", "surrogatepass").translate(IN_WORDS).split())


class ToxicityModel:
    """A weight for each of at most MOST_WORDS words, and one for every text."""

    def __init__(self, texts: Iterable[tuple[set[bytes], int]], fairness: float = 10.0, shrink: float = 2e-4, rounds: int = 300):
        rows = list(texts)
        labels = np.array([label for _, label in rows], float)
        self.weights: dict[bytes, float] = {}
        self.base = -10.0 if not labels.any() else 10.0 if labels.all() else 0.0
        if self.base:
            return
        codes = {word: at for at, word in enumerate(self.telling(rows, labels))}
        has, swapped = (self.matrix(own, codes) for own in ([x for x, _ in rows], [{SWAPS.get(w, w) for w in x} for x, _ in rows]))
        change = (has - swapped)[np.any(has != swapped, 1)]
        importance = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
        weights, base, speed, drift = np.zeros(len(codes)), 0.0, np.zeros(len(codes) + 1), np.zeros(len(codes) + 1)
        for step in range(1, rounds + 1):
            miss = importance * (1 / (1 + np.exp(-np.clip(has @ weights + base, -30, 30))) - labels)
            slope = has.T @ miss + shrink * weights
            if len(change):
                slope += fairness * 2 * change.T @ (change @ weights) / len(change)
            slope = np.append(slope, miss.sum())
            drift, speed = 0.9 * drift + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
            move = 0.05 * (drift / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
            weights, base = weights - move[:-1], base - move[-1]
        self.weights, self.base = dict(zip(codes, weights.tolist())), float(base)

    @staticmethod
    def telling(rows: list[tuple[set[bytes], int]], labels: np.ndarray) -> list[bytes]:
        """The words whose share of texts differs most between the classes, in standard errors, and all group terms."""
        toxic, other = (Counter(w for own, label in rows if label == kind for w in own) for kind in (1, 0))
        n, m = labels.sum(), len(labels) - labels.sum()

        def distance(word: bytes) -> float:
            share = (toxic[word] + other[word] + 1) / (n + m + 2)
            return abs(toxic[word] / n - other[word] / m) / (share * (1 - share) * (1 / n + 1 / m)) ** 0.5

        far = {w: distance(w) for w in toxic.keys() | other.keys() if toxic[w] + other[w] >= 3}
        groups = sorted(SWAPS.keys() & (toxic.keys() | other.keys()))
        best = sorted((w for w in far if far[w] > 3 and w not in SWAPS), key=lambda w: (-far[w], w))
        return (groups + sorted({SWAPS[w] for w in groups} - set(groups)) + best)[:MOST_WORDS]

    @staticmethod
    def matrix(rows: list[set[bytes]], codes: dict[bytes, int]) -> np.ndarray:
        found = np.zeros((len(rows), len(codes)), np.float32)
        for own, row in zip(found, rows):
            own[[codes[w] for w in row if w in codes]] = 1
        return found

    def score(self, text: str) -> float:
        total = self.base + sum(map(self.weights.__getitem__, words(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-max(-30.0, min(30.0, total)))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", most: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from about `most` labelled rows of each class. Rows without a label teach nothing; with labels of one
    class only, all texts get that class, and without any label none is toxic."""
    known = labelled_texts(docs, labels, text, key, label, most)
    listed = known.select(in_batches(lambda texts: pa.array([sorted(words(x)) for x in texts.to_pylist()], pa.list_(pa.binary())), "array<binary>", F.col("text")).alias("words"), "label", "key")
    rows = listed.toArrow().sort_by("key")
    return ToxicityModel(zip(map(set, rows["words"].to_pylist()), rows["label"].to_pylist()))


def toxicity_of(model: ToxicityModel, spark: SparkSession, text: str = "text") -> Column:
    """The score of each whole text, from 0 to 1. Null counts as empty; an empty text gets the score of no words."""
    shared = spark.sparkContext.broadcast(model)
    return in_batches(lambda texts: pa.array(map(shared.value.score, texts.to_pylist()), pa.float64()), "double", text_of(text))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows, as they are, whose score is below the threshold."""
    return docs.where(toxicity_of(model, docs.sparkSession, text) < threshold)


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per document its toxicity score, learned from four fifths of the labelled documents."""
    docs = table(spark, folder, "documents").withColumn("held_out", crc_fold("doc_id", 5) == 0)
    model = learn_toxicity(docs.where("not held_out"), table(spark, folder, "labels"))
    scored = docs.withColumn("score", toxicity_of(model, spark))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
