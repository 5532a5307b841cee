"""Find near-duplicate texts by SimHash fingerprints that differ in a few bits, without comparing all pairs.

Two fingerprints within a radius meet in the middle: some value lies within half the radius of both. So each emits the
values around it (its ball), and those that share a value are candidates.

A ball around all 64 bits has thousands of values, so a first pass finds the fingerprints that can have a partner at
all, with small balls in each 32-bit half: of two fingerprints within the radius, one half differs in at most half of
it. The others emit nothing more. For the rest, sharing a value proves a link, and linking each fingerprint to the next
one at the same value replaces the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairline.llm.common import in_batches, table, text_of
from pairline.llm.components import connected

SEED = 42
FEW = 32
LINK = "a long, b long"


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles. A text without words has 0."""
    words = "".join(text).encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[at:] for at in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in shingles), np.uint64)
    ones = sum(np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 64 // 8), axis=1).sum(0, dtype=np.int64) for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype(np.int64))


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text as a long. Null counts as empty; texts without words have 0."""

    def answer(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, shingle) for x in texts.to_pylist()], pa.int64())

    return docs.withColumn(name, in_batches(answer, "long", text_of(text)))


def ball(bits: int, radius: int) -> np.ndarray:
    """All masks of at most `radius` of the lowest `bits` bits."""
    return np.array([sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)], np.uint64).view(np.int64)


def around(prints: DataFrame, masks: list[np.ndarray]) -> DataFrame:
    """Each fingerprint with each value around it, sorted by value: columns part, value, print."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy()
            for values in np.array_split(whole, len(whole) * sum(map(len, masks)) // 500_000 + 1):
                for part, own in enumerate(masks):
                    key = values if len(masks) == 1 else (values.view(np.uint64) >> np.uint64(32 * part) & np.uint64(0xFFFFFFFF)).view(np.int64)
                    near = (key[:, None] ^ own[None, :]).ravel()
                    yield pa.record_batch([np.full(len(near), part, np.int32), near, np.repeat(values, len(own))], names=["part", "value", "print"])

    near = prints.mapInArrow(emit, "part int, value long, print long")
    return near.repartition("part", "value").sortWithinPartitions("part", "value", "print")


def runs(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For sorted rows the prints, the run of equal values that each is in, and whether it was seen before. Each batch
    begins with the last `overlap` rows of the one before."""
    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        part, value, prints = (np.concatenate([a, b.to_numpy()]) for a, b in zip(held, batch.columns))
        new = np.arange(len(part)) >= len(held[0])
        starts = np.concatenate([[True], (np.diff(value) != 0) | (np.diff(part) != 0)]) if len(part) else np.zeros(0, bool)
        yield prints, np.cumsum(starts), new
        held = [x[-overlap:] for x in (part, value, prints)]


def links(prints: DataFrame, most: int = 4) -> DataFrame:
    """Links between distinct fingerprints (one column) that join all pairs within `most` differing bits into groups.

    Each link is of two fingerprints within that distance. Not every such pair is listed, but the groups are whole.
    Where more than FEW fingerprints share a value of a half, all count as having a partner, without comparing them.
    """
    if most > 5:
        raise ValueError("balls of over 2 bits around 64 have too many values")
    prints = prints.select(F.col(prints.columns[0]).alias("print")).distinct()

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, run, new in runs(batches, FEW):
            found = [values[:0]]
            for step in range(1, FEW):
                a, b = values[:-step], values[step:]
                same = (run[:-step] == run[step:]) & new[step:]
                same[same] = np.bitwise_count((a[same] ^ b[same]).view(np.uint64)) <= most
                found += [a[same], b[same]]
            crowded = np.flatnonzero((run[:-FEW] == run[FEW:]) & new[FEW:])
            found.append(values[np.unique((crowded[:, None] + np.arange(FEW + 1)[None, :]).ravel())])
            yield pa.record_batch([np.unique(np.concatenate(found))], names=["print"])

    def star(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, run, new in runs(batches, 1):
            same = (run[:-1] == run[1:]) & new[1:]
            yield pa.record_batch(list(np.unique(np.stack([values[:-1][same], values[1:][same]], 1), axis=0).T.copy()), names=["a", "b"])

    half = ball(32, (most // 2 + 1) // 2)
    paired = around(prints, [half, half]).mapInArrow(with_partner, "print long").distinct().checkpoint()
    radius = (most + 1) // 2
    near = around(paired, [ball(64, radius)])
    if most % 2 == 0:
        return near.mapInArrow(star, LINK).distinct()
    # Two fingerprints at the full radius from a value may differ in one bit too many, so one of them has to be nearer.
    nearer = F.when(F.bit_count(F.col("value").bitwiseXOR(F.col("print"))) < radius, F.col("print"))
    centred = near.withColumn("centre", F.min(nearer).over(Window.partitionBy("part", "value")))
    return centred.where("centre != print").select(F.col("centre").alias("a"), F.col("print").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, most: int = 4) -> DataFrame:
    """Per row its key, fingerprint, and the smallest key of its group of near-duplicates (itself if it has none).

    Repeated keys are kept. Texts without words all have fingerprint 0 and so belong together. An empty table gives an
    empty result.
    """
    found = fingerprints(docs.select(key, text), shingle, text).select(key, "fingerprint").checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = connected(links(prints.select("fingerprint"), most)).withColumnsRenamed({"node": "fingerprint", "smallest": "group"})
    grouped = prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return found.join(grouped.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, most: int = 4) -> DataFrame:
    """The same columns, with one row of each group of near-duplicates: one with the smallest key. Rows without a key
    come last. The rows are written to the checkpoint folder first, so that each keeps the number that tells it apart."""
    rows = docs.select(F.struct("*").alias("doc"), F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("number")).alias("place")).checkpoint()
    found = near_duplicates(rows.select("place", F.col("doc")[text].alias("text")), "place", "text", shingle, most)
    kept = found.where("place.number = component_id.number").select("place.number")
    return rows.withColumn("number", F.col("place.number")).join(kept, "number", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the group of near-duplicates that it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
