"""Score the quality of texts by the labels of the texts that are most like them.

A text is described by its runs of three characters, with letters told apart only by case and script, so that layout
and punctuation show and the topic does not, and by how often a word repeats the one before it. Latent semantic analysis turns the counts into short vectors. The
labelled vectors go to all executors, each text's cosine with every one of them is computed in blocks, and the nearest
vote with weights that grow with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.llm.common import crc_fold, in_batches, labelled_texts, table, text_of

TEXTS_PER_CLASS = 2000
FEATURES = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 512
REPEATS = 4
# Kinds of bytes: white space, digits, capitals, small letters and letters beyond ASCII; other characters are themselves.
KINDS = np.array([1 if c in b" \t\r\n" else 2 if 48 <= c <= 57 else 3 if 65 <= c <= 90 else 4 if 97 <= c <= 122 else 5 if c >= 128 else 6 + c for c in range(256)], np.uint32)


def counts(text: str) -> np.ndarray:
    """How often the text has the runs of three kinds that fall in each of FEATURES places, damped and of length 1. The
    first place has the words that repeat the word before them."""
    kinds = KINDS[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    places = ((kinds[:-2] << 16 | kinds[1:-1] << 8 | kinds[2:]) * np.uint32(2654435761)) >> np.uint32(21) if len(kinds) > 2 else kinds[:0]
    found = np.sqrt(np.bincount(places, minlength=FEATURES)).astype(np.float32)
    words = text.split()
    found[0] = REPEATS * sum(map(eq, words, words[1:])) ** 0.5
    return found / max(1e-9, float(np.linalg.norm(found)))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=1, keepdims=True))


class QualityModel:
    """Labelled texts as latent vectors."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.rarity = np.log((len(rows) + 1) / (np.count_nonzero(rows, axis=0) + 1)).astype(np.float32) + 0.1
        _, _, axes = np.linalg.svd(rows * self.rarity, full_matrices=False)
        self.axes = axes[:DIMENSIONS].T.copy()
        self.vectors = self.latent(rows)

    def latent(self, rows: np.ndarray) -> np.ndarray:
        return unit((rows * self.rarity) @ self.axes)

    def scores(self, texts: list[str]) -> Iterator[float]:
        for at in range(0, len(texts), BLOCK):
            rows = self.latent(np.stack([counts(text) for text in texts[at : at + BLOCK]]))
            if not len(self.labels):
                yield from [1.0] * len(rows)
                continue
            likeness = rows @ self.vectors.T
            near = np.argpartition(-likeness, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
            weight = np.maximum(0, np.take_along_axis(likeness, near, 1)) ** 8 + 1e-6
            yield from np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1).tolist()


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", most: int = TEXTS_PER_CLASS) -> QualityModel:
    """Learn from about `most` labelled rows of each class. Rows without a label teach nothing; without any label, all
    texts are good."""
    known = labelled_texts(docs, labels, text, key, label, most)
    counted = in_batches(lambda texts: pa.array([counts(x).astype(np.float16).tobytes() for x in texts.to_pylist()], pa.binary()), "binary", F.col("text"))
    rows = known.select("key", "label", counted.alias("counts")).toArrow().sort_by("key")
    return QualityModel(np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32), rows["label"].to_numpy())


def quality_of(model: QualityModel, spark: SparkSession, text: str = "text") -> Column:
    """The score of each whole text, from 0 to 1. Null counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    return in_batches(lambda texts: pa.array(shared.value.scores(texts.to_pylist()), pa.float64()), "double", text_of(text))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Per document its quality score, learned from four fifths of the labelled documents."""
    docs = table(spark, folder, "documents").withColumn("held_out", crc_fold("doc_id", 5) == 0)
    model = learn_quality(docs.where("not held_out"), table(spark, folder, "labels"))
    scored = docs.withColumn("score", quality_of(model, spark))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
