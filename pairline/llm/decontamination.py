"""Find and cut the passages of a benchmark that have leaked into training documents.

Each batch of documents becomes a shard with an FM-index of its own. All benchmark phrases are searched in the shard
at once, their places are located, and overlapping places merge into spans to remove. Only words that the benchmark
has can take part in a match, so the index holds just the stretches of such words that are long enough for a phrase.

A large benchmark is dealt into parts. All documents are searched for each part, and what the parts find is merged.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.llm.common import in_batches, table, text_of
from pairline.llm.fm_index import FMIndex

PHRASE_WORDS = 10
# Phrases take about a hundred times the memory of their text while they are built.
MOST_BENCHMARK_BYTES = 8_000_000
SHARD_CHARACTERS = 8_000_000
LEAKS = "struct<n_words: long, spans: array<struct<low: long, high: long>>, items: array<string>>"

# Letters and digits in ASCII, and everything beyond it, in UTF-8 after lower-casing A to Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(IN_WORDS).split()


class Phrases:
    """The benchmark's phrases: each run of PHRASE_WORDS words of an item, or all the words of a shorter item."""

    def __init__(self, items: Iterable[tuple[object, str | None]]):
        self.codes: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            codes = [self.codes.setdefault(word, len(self.codes) + 1) for word in words_of(text or "")]
            for at in range(max(1, len(codes) - PHRASE_WORDS + 1) if codes else 0):
                found[tuple(codes[at : at + PHRASE_WORDS])].add(str(item))
        by_length = defaultdict(list)
        for phrase, owners in found.items():
            by_length[len(phrase)].append((phrase, sorted(owners)))
        self.by_length = {n: (np.array([p for p, _ in rows]), [owners for _, owners in rows]) for n, rows in by_length.items()}
        self.shortest = min(by_length, default=0)

    def search(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the spans of words to remove, and the items found."""
        counts, parts, places = [], [], []
        for at, text in enumerate(texts):
            words = words_of(text)
            counts.append(len(words))
            known = np.fromiter(map(self.codes.get, words, repeat(0)), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], known > 0, [0]]))).reshape(-1, 2)
            for low, high in edges[edges[:, 1] - edges[:, 0] >= max(1, self.shortest)]:
                parts += [known[low:high], np.zeros(1, np.int64)]
                places.append((at, low, high - low + 1))
        marks, items = defaultdict(list), defaultdict(set)
        if parts:
            index = FMIndex(np.concatenate(parts), len(self.codes))
            begins = np.cumsum([0, *(n for _, _, n in places)])
            for length, (phrases, owners) in self.by_length.items():
                low, high = index.ranges(phrases)
                hits = high - low
                which = np.repeat(np.arange(len(phrases)), hits)
                rows = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
                where = index.places_of(rows)
                part = np.searchsorted(begins, where, "right") - 1
                for phrase, spot, k in zip(which.tolist(), where.tolist(), part.tolist()):
                    at, first, _ = places[k]
                    begin = int(first) + spot - int(begins[k])
                    marks[at].append((begin, begin + length))
                    items[at].update(owners[phrase])
        for at, n in enumerate(counts):
            yield n, merged(marks.get(at, [])), items.get(at, set())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that touch or overlap as one."""
    found: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if found and low <= found[-1][1]:
            found[-1] = found[-1][0], max(high, found[-1][1])
        else:
            found.append((low, high))
    return found


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without these spans of words; what stands between the words of a span goes with them."""
    if not spans:
        return text
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(data.lower())]
    parts, at = [], 0
    for low, high in spans:
        parts.append(data[at : places[low][0]])
        at = places[high - 1][1]
    return b"".join([*parts, data[at:]]).decode("utf-8", "surrogatepass")


def shards(texts: list[str]) -> Iterator[list[str]]:
    shard, size = [], 0
    for text in texts:
        shard.append(text)
        size += len(text)
        if size >= SHARD_CHARACTERS:
            yield shard
            shard, size = [], 0
    yield shard


def parts_of(benchmark: DataFrame, item: str, item_text: str) -> list[DataFrame]:
    """The benchmark's items, dealt by hash into parts of about MOST_BENCHMARK_BYTES of text at most. An item stays whole."""
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    n = max(1, -(-size // MOST_BENCHMARK_BYTES))
    items = benchmark.select(item, item_text)
    return [items.where(F.pmod(F.xxhash64(item, item_text), F.lit(n)) == at) for at in range(n)] if n > 1 else [items]


def shared_phrases(part: DataFrame) -> Broadcast:
    return part.sparkSession.sparkContext.broadcast(Phrases((row[0], row[1]) for row in part.collect()))


def leaks_row(n_words: int, spans: list[tuple[int, int]], items: Iterable[str]) -> dict:
    return {"n_words": n_words, "spans": [{"low": low, "high": high} for low, high in spans], "items": sorted(items)}


def leaks_array(rows: list[dict]) -> pa.Array:
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))), ("items", pa.list_(pa.string()))]))


def searched(phrases: Broadcast, text: str) -> Column:
    def answer(texts: pa.Array) -> pa.Array:
        return leaks_array([leaks_row(*found) for shard in shards(texts.to_pylist()) for found in phrases.value.search(shard)])

    return in_batches(answer, LEAKS, text_of(text))


def with_all_found(docs: DataFrame, parts: list[DataFrame], text: str) -> DataFrame:
    """Each row as a struct `doc`, with `found`: its text, and the spans and items that all parts find in it.

    Only what is found is kept from each search, by the text's hash, so the texts are not copied for each part.
    """
    key = F.sha2(text_of(text), 256).alias("key")

    def hits(part: DataFrame) -> DataFrame:
        phrases = shared_phrases(part)
        found = docs.select(key, searched(phrases, text).alias("leaks")).where("size(leaks.items) > 0")
        kept = found.groupBy("key").agg(F.first("leaks").alias("leaks")).checkpoint()
        phrases.unpersist()
        return kept

    every = reduce(DataFrame.union, map(hits, parts)).groupBy("key").agg(F.flatten(F.collect_list("leaks.spans")).alias("spans"), F.flatten(F.collect_list("leaks.items")).alias("items"))
    joined = docs.select(F.struct("*").alias("doc"), key).join(every, "key", "left")
    return joined.select("doc", F.struct(F.coalesce(F.col("doc")[text], F.lit("")).alias("text"), "spans", "items").alias("found"))


def spans_of(found: dict) -> list[tuple[int, int]]:
    return merged([(span["low"], span["high"]) for span in found["spans"] or ()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add a column `leaks` with each text's number of words, the spans of words found in the benchmark, and the items.

    A null or empty text has no words and no leaks. An empty benchmark is found nowhere.
    """
    parts = parts_of(benchmark, item, item_text)
    if len(parts) == 1:
        return docs.withColumn("leaks", searched(shared_phrases(parts[0]), text))

    def answer(rows: pa.Array) -> pa.Array:
        return leaks_array([leaks_row(len(words_of(x["text"])), spans_of(x), set(x["items"] or ())) for x in rows.to_pylist()])

    found = with_all_found(docs, parts, text).select("doc", in_batches(answer, LEAKS, F.col("found")).alias("leaks"))
    return found.select(F.col("doc").withField("leaks", F.col("leaks")).alias("doc")).select("doc.*")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The same rows and columns, without the benchmark's passages in their texts. A null text stays null."""
    parts = parts_of(benchmark, item, item_text)
    if len(parts) == 1:
        phrases = shared_phrases(parts[0])

        def answer(texts: pa.Array) -> pa.Array:
            clean = [cut(x, spans) for shard in shards(texts.to_pylist()) for x, (_, spans, _) in zip(shard, phrases.value.search(shard))]
            return pa.array(clean, pa.string())

        return docs.withColumn(text, F.when(F.col(text).isNotNull(), in_batches(answer, "string", text_of(text))))

    def cut_all(rows: pa.Array) -> pa.Array:
        return pa.array([cut(x["text"], spans_of(x)) for x in rows.to_pylist()], pa.string())

    found = with_all_found(docs, parts, text).select("doc", in_batches(cut_all, "string", F.col("found")).alias("clean"))
    clean = F.when(F.col("doc")[text].isNotNull(), F.col("clean"))
    return found.select(F.col("doc").withField(text, clean).alias("doc")).select("doc.*")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words stand in passages of the benchmark, and of which items."""
    found = find_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda total, span: total + span.high - span.low)
    return found.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.size("leaks.spans") > 0).alias("contaminated"),
        F.col("leaks.spans").alias("spans"),
    )
