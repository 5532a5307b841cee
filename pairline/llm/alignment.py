"""Align the tokens of two vocabularies on the same texts, and count over the whole corpus which tokens meet.

Both token sequences cut a text's bytes. Between two places where both end a token lies a group; each token of one
vocabulary in it is linked with each of the other. A pair of ids counts once for each document that links it.

The counting is external: texts are taken in lots, and each lot's pair-document records are sorted, dealt by the first
id into radix parts and compressed into runs, which go to the checkpoint folder. A heap merges the runs of a part, some
dozens at a time, until one table is left. As the merge goes id by id of the first vocabulary, it knows each id's highest
count as soon as it has left the id. The runs are then read once more, and hand each document its pairs' counts.
Memory is bounded by a lot, by the runs merged at a time and by the ids of a part, not by the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import merge
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from pairline.llm.common import table, text_of, tokenizer_file
from pairline.session import saved

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PARTS = 16
LOT_CHARS = 4_000_000
LOT_DOCS = 1 << 16
MERGED = 64
LOTS_PER_TASK = 512
# Longer texts are encoded in pieces of about this size. Neither vocabulary joins a word to a space behind it.
PIECE = 50_000
CUT = re.compile(r"(?<=\S) (?=\S)")
# Groups with more links than this are counted by distinct ids.
WIDE = 1024
ID_BITS = 20


class Vocabulary(NamedTuple):
    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def byte_level(settings: bytes) -> Vocabulary:
    """A byte-level vocabulary, for texts with a space put before them. Special tokens' names are plain text."""
    whole = Tokenizer.from_str(settings.decode())
    whole.encode_special_tokens = True
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = whole.get_added_tokens_decoder()
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in whole.get_vocab(with_added_tokens=False).items() if i not in special}
    fast = tiktoken.Encoding("pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token

    def encode(text: str) -> list[int]:
        # The fast encoder's patterns can't take endless runs without a word's end.
        return fast.encode_ordinary(" " + text) if len(text) <= 2 * PIECE else whole.encode(" " + text, add_special_tokens=False).ids

    return Vocabulary(encode, tokens)


def pieces(model: bytes) -> Vocabulary:
    """A vocabulary of pieces, which itself puts a space before each text."""
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = known.id_to_piece(list(range(known.get_piece_size())))
    tokens = [bytes([int(name[3:5], 16)]) if known.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Vocabulary(lambda text: known.encode(text, num_threads=1), tokens)


class Pair:
    """Two vocabularies, and the strings that their ids have in a list of groups."""

    def __init__(self, first: bytes, second: bytes):
        self.sides = byte_level(first), pieces(second)
        self.lengths = [np.array([len(token) for token in side.tokens]) for side in self.sides]
        if max(map(len, self.lengths)) >= 1 << ID_BITS:
            raise ValueError("ids of 20 bits are the most that fit a record")
        ids = list(map(str, range(max(map(len, self.lengths)))))
        self.width, self.names = len(ids), [i + end for end in ",|;" for i in ids]

    def encode(self, text: str) -> list[list[int]]:
        """The ids of both, or none where the text is empty or one of them doesn't give all of its bytes back."""
        found: list[list[int]] = [[], []]
        for piece in cut(text) if text else ():
            for ids, side in zip(found, self.sides):
                ids += side.encode(piece)
        whole = (" " + text).encode()
        same = all(b"".join(map(side.tokens.__getitem__, ids)) == whole for ids, side in zip(found, self.sides))
        return found if same else [[], []]


def cut(text: str) -> Iterator[str]:
    """The text in pieces, without the single spaces between them. As each piece gets a space before it, none is lost."""
    at = 0
    while len(text) - at > PIECE and (place := CUT.search(text, at + PIECE)):
        yield text[at : place.start()]
        at = place.end()
    yield text[at:]


@lru_cache(maxsize=1)
def loaded(first: bytes, second: bytes) -> Pair:
    return Pair(first, second)


class Lot(NamedTuple):
    """The alignment of some texts: figures for each text, its groups, and its linked pairs.

    A pair's records are (first id by part, second id, text) in the bits of one number, in ascending order.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    records: np.ndarray
    times: np.ndarray


def part_major(ids: np.ndarray, size: int) -> np.ndarray:
    """Number the first vocabulary's ids anew, so that those of one radix part (the id modulo PARTS) are neighbours."""
    return ids % PARTS * (size // PARTS + 1) + ids // PARTS


def aligned(pair: Pair, texts: list[str]) -> Lot:
    encoded = [pair.encode(text) for text in texts]
    (a, n_a), (b, n_b) = ((np.array([i for ids in side for i in ids], np.int64), np.array(list(map(len, side)), np.int64)) for side in zip(*encoded))
    # Both sides have the same bytes in each text, so the texts may lie end to end.
    a_ends, b_ends = np.cumsum(pair.lengths[0][a]), np.cumsum(pair.lengths[1][b])
    a_doc = np.repeat(np.arange(len(texts)), n_a)
    met = np.searchsorted(b_ends, a_ends)
    a_last = b_ends[met] == a_ends if len(a) else np.zeros(0, bool)
    b_last = np.zeros(len(b), bool)
    b_last[met[a_last]] = True
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_size, b_size = np.bincount(a_group), np.bincount(b_group)
    doc = a_doc[a_last]
    links = a_size * b_size
    count = lambda weights=None: np.bincount(doc, weights, len(texts)).astype(np.int64)

    key = lambda a, b, doc: part_major(a, len(pair.sides[0].tokens)) << 2 * ID_BITS | b << ID_BITS | doc
    times_b = np.where(links > WIDE, 0, b_size)[a_group]
    one = np.repeat(np.arange(len(a)), times_b)
    starts = np.cumsum(b_size) - b_size
    other = starts[a_group[one]] + np.arange(len(one)) - np.repeat(np.cumsum(times_b) - times_b, times_b)
    records, times = np.unique(key(a[one], b[other], a_doc[one]), return_counts=True)
    wide = np.flatnonzero(links > WIDE)
    if len(wide):
        found, weights = [records], [times]
        a_starts = np.cumsum(a_size) - a_size
        for group in wide:
            own_a, times_a = np.unique(a[a_starts[group] :][: a_size[group]], return_counts=True)
            own_b, times_b = np.unique(b[starts[group] :][: b_size[group]], return_counts=True)
            found.append(key(own_a[:, None], own_b[None, :], doc[group]).ravel())
            weights.append(np.outer(times_a, times_b).ravel())
        records, times = summed(np.concatenate(found), np.concatenate(weights))

    # The groups as text: both sides' ids in the order of groups, each with the sign that follows it.
    a_at, b_at = np.arange(len(a)) + starts[a_group], np.arange(len(b)) + np.cumsum(a_size)[b_group]
    signs = np.empty(len(a) + len(b), np.int64)
    signs[a_at], signs[b_at] = a + a_last * pair.width, b + b_last * 2 * pair.width
    bounds, signs = np.cumsum([0, *(n_a + n_b)]).tolist(), signs.tolist()
    groups = ["".join(map(pair.names.__getitem__, signs[low:high]))[:-1] for low, high in zip(bounds, bounds[1:])]
    return Lot(n_a, n_b, count(), count(links), groups, records, times)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(weights[order], starts) if len(keys) else weights


def packed(values: np.ndarray) -> bytes:
    """Numbers as zstd-compressed differences, which are small where the numbers ascend."""
    return len(values).to_bytes(8, "little") + pa.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.cumsum(np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.int64))


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of pairs and counts with a heap: for each first id, its pairs and their summed counts."""

    def by_first(pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        first = pairs >> ID_BITS
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)]):
            yield int(first[low]), pairs[low:high], counts[low:high]

    for _, found in groupby(merge(*(by_first(*run) for run in runs), key=lambda x: x[0]), key=lambda x: x[0]):
        _, pairs, counts = zip(*found)
        yield summed(np.concatenate(pairs), np.concatenate(counts)) if len(pairs) > 1 else (pairs[0], counts[0])


def runs_of(docs: DataFrame, first: str, second: str, key: str, text: str, digest: bool) -> DataFrame:
    """The figures of each document, and beside them, in rows of their own, each lot's runs."""
    shared = [docs.sparkSession.sparkContext.broadcast(open(path, "rb").read()) for path in (first, second)]
    rows = docs.select(F.col(key).alias("key"), text_of(text).alias("text"))
    figures = [("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"), ("groups", "string")]
    run = [("part", "int"), ("pairs", "binary"), ("docs_of_pair", "binary"), ("docs", "binary"), ("times", "binary")]
    kinds = {"long": pa.int64(), "string": pa.string(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([("key", to_arrow_type(rows.schema["key"].dataType)), ("lot", pa.int64()), ("place", pa.int32()), *((name, kinds[kind]) for name, kind in figures + run)])

    def lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for own, text in zip(*(column.to_pylist() for column in batch.columns)):
                keys.append(own)
                texts.append(text)
                size += len(text)
                if size > LOT_CHARS or len(texts) == LOT_DOCS:
                    yield keys, texts
                    keys, texts, size = [], [], 0
        if texts:
            yield keys, texts

    def align_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = loaded(*(x.value for x in shared))
        part_size = (len(pair.sides[0].tokens) // PARTS + 1) << 2 * ID_BITS
        for number, (keys, texts) in enumerate(lots(batches), TaskContext.get().partitionId() << 32):
            lot = aligned(pair, texts)
            groups = [sha256(x.encode()).hexdigest() if x and digest else x for x in lot.groups]
            columns = {"key": keys, "lot": [number] * len(keys), "place": range(len(keys)), **{n: getattr(lot, n) for n, _ in figures[:-1]}, "groups": groups}
            yield filled(schema, columns, len(keys))
            for part in range(PARTS):
                low, high = np.searchsorted(lot.records, [part * part_size, (part + 1) * part_size])
                if low == high:
                    continue
                records = lot.records[low:high]
                starts = np.flatnonzero(np.diff(records >> ID_BITS, prepend=-1))
                columns = {"lot": [number], "part": [part], "pairs": [packed(records[starts] >> ID_BITS)], "docs_of_pair": [packed(np.diff(starts, append=len(records)))],
                           "docs": [packed(records & (1 << ID_BITS) - 1)], "times": [packed(lot.times[low:high])]}
                yield filled(schema, columns, 1)

    kind = rows.schema["key"].dataType.simpleString()
    names = ", ".join(f"{name} {kind}" for name, kind in figures + run)
    return saved(rows.mapInArrow(align_lots, f"key {kind}, lot long, place int, {names}"))


def filled(schema: pa.Schema, columns: dict, size: int) -> pa.RecordBatch:
    """A batch with the given columns, and nulls in the others."""
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


def counted(runs: DataFrame) -> DataFrame:
    """Merge the runs, MERGED at a time, until one is left for each part: its pairs, how many documents link each, and
    whether that is the first id's highest count."""

    def merge_runs(rows: pa.Table) -> pa.Table:
        own = [(unpacked(pairs), unpacked(counts)) for pairs, counts in zip(rows["pairs"].to_pylist(), rows["docs_of_pair"].to_pylist())]
        found = [(pairs, counts, counts == counts.max()) for pairs, counts in merged(own)]
        pairs, counts, best = map(np.concatenate, zip(*found))
        return pa.table({"part": rows["part"][:1], "run": rows["share"][:1], "pairs": [packed(pairs)], "docs_of_pair": [packed(counts)], "best": [packed(best)]})

    left = runs.agg(F.count_distinct("lot")).first()[0]
    rows = runs.select("part", F.abs(F.xxhash64("lot")).alias("run"), "pairs", "docs_of_pair")
    while True:
        left = -(-left // MERGED)
        rows = rows.withColumn("share", F.col("run") % max(left, 1)).groupBy("part", "share").applyInArrow(
            merge_runs, "part int, run long, pairs binary, docs_of_pair binary, best binary")
        if left <= 1:
            return saved(rows)


def handed_back(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """For each document and part, the sum of its links' counts, and how many links have their first id's highest one.

    Each part's runs are dealt to as many tasks as they need. A task reads the part's counts first, then run by run.
    """
    shares = runs.agg((F.floor(F.count_distinct("lot") / LOTS_PER_TASK) + 1).cast("int").alias("shares")).scalar()
    tables = counts.withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).withColumn("lot", F.lit(None).cast("long"))
    rows = runs.withColumn("share", F.pmod(F.xxhash64("lot"), shares).cast("int")).unionByName(tables.drop("run"), allowMissingColumns=True)
    dealt = rows.repartition("part", "share").sortWithinPartitions("part", "share", F.col("lot").asc_nulls_first())

    def hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, sizes = unpacked(row["pairs"]), unpacked(row["docs_of_pair"])
                if row["lot"] is None:
                    known, total, best = pairs, sizes, unpacked(row["best"])
                    continue
                at = np.repeat(np.searchsorted(known, pairs), sizes)
                docs, times = unpacked(row["docs"]), unpacked(row["times"])
                found = np.unique(docs)
                sums = [np.bincount(docs, weights * times)[found].astype(np.int64) for weights in (best[at], total[at])]
                yield pa.record_batch([pa.array([row["lot"]] * len(found)), pa.array(found, pa.int32()), *map(pa.array, sums)], names=["lot", "place", "n_best", "count_sum"])

    return dealt.select("lot", "pairs", "docs_of_pair", "docs", "times", "best").mapInArrow(hand_back, "lot long, place int, n_best long, count_sum long")


def align(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Align each text's tokens of a byte-level vocabulary (a .json file) with those of a piece vocabulary (.model).

    One row per document: the key; n_a and n_b, its tokens; n_groups; n_links, its linked occurrences; groups, such as
    `5,6|9;7|1,2`, or their SHA-256; n_best, the links that lead from their first id to the id it meets in the most
    documents, ties included; and count_sum, the number of documents that have the pair, summed over the links.

    Null and empty texts, and those that one of the vocabularies doesn't give back byte by byte, have zeros and no
    groups. Repeated rows and keys count as documents of their own. Other columns are dropped.
    """
    rows = runs_of(docs, first, second, key, text, digest)
    runs = rows.where("part is not null").select("lot", "part", "pairs", "docs_of_pair", "docs", "times")
    sums = handed_back(runs, counted(runs))
    names = ("key", "n_a", "n_b", "n_groups", "n_links", "groups")
    figures = rows.where("part is null").select("lot", "place", F.struct(*names).alias("own"))
    found = figures.unionByName(sums, allowMissingColumns=True).groupBy("lot", "place").agg(
        F.first("own", ignorenulls=True).alias("own"), *(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("n_best", "count_sum")))
    return found.select(F.col("own.key").alias(key), *(f"own.{x}" for x in names[1:]), "n_best", "count_sum")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how its tokens in two vocabularies line up, and how common its links are in the corpus."""
    found = align(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
