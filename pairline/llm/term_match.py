"""Fingerprint documents by the terms that are neither common nor rare, so that small edits leave most of it as it is.

A term's document frequency is counted over all documents. Terms within the chosen band make up the lexicon, which is
held as one bit for each of SLOTS hash places; its size does not grow with the number of documents. The lexicon is
dealt at random into SUBSETS smaller ones. A document's distinct terms in each are sorted and hashed, and the
fingerprint is the row of these hashes. Two documents are as alike as the share of subsets on which they agree.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairline.llm.common import table, text_of

SLOTS = 1 << 21
SUBSETS = 64
RAREST, COMMONEST = 0.0002, 0.01
FEWEST = 24
ROWS_PER_BLOCK = 1000
# The first key of each block is sent to all machines.
MOST_BLOCKS = 100_000
QUANTILES = 32


def terms(text: Column) -> Column:
    """The places of the text's distinct words, in any order."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word).bitwiseAND(SLOTS - 1).cast("int")))


def lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> Column:
    """The lexicon as an array of 64-bit masks: terms that are in at least `rarest` and at most `commonest` of all texts,
    and in two texts at least. Few terms can be in so many texts, whatever the number of texts."""
    counted = docs.select(F.explode(terms(text_of(text))).alias("term")).groupBy("term").count()
    n = docs.count()
    chosen = counted.where(F.col("count").between(max(2, rarest * n), max(2, commonest * n)))
    masks = chosen.groupBy(F.expr("term div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, term % 64))").alias("mask")).collect()
    bits = [0] * (SLOTS // 64)
    for at, mask in masks:
        bits[at] = mask
    return F.from_json(F.lit(json.dumps(bits)), "array<bigint>")


def fingerprint(text: Column, known: Column) -> Column:
    """An array with a hash of 1 to 65535 for each subset of the lexicon, or 0 where the text has none of its terms.

    Half the subsets hold 1/128 of the lexicon each, which suits most texts, and half 1/1024, for long ones. For a text
    with fewer than FEWEST terms in the lexicon, each subset holds 1/64 of it. Only a text with none is described by all
    its terms. Equal texts have equal arrays.
    """

    def listed(every: Column) -> Column:
        return F.filter(every, lambda term: F.getbit(F.get(known, F.shiftright(term, 6)), term.bitwiseAND(63)) == 1)

    def dealt(term: Column) -> Column:
        draw = F.hash(term).bitwiseAND(1023)
        return F.when(draw < 256, F.shiftright(draw, 3)).when(draw < 288, draw - 224).otherwise(-1)

    def coded(terms_: Column, subset: Callable[[Column], Column]) -> Column:
        return F.transform(terms_, lambda term: F.shiftleft(subset(term).cast("long"), 32) + term)

    def chosen(every: Column, own: Column) -> Column:
        few = coded(F.when(F.size(own) > 0, own).otherwise(every), lambda term: F.hash(term).bitwiseAND(SUBSETS - 1))
        return F.sort_array(F.when(F.size(own) < FEWEST, few).otherwise(F.filter(coded(own, dealt), lambda code: code >= 0)))

    def hashes(codes: Column) -> Column:
        eight = F.sequence(F.lit(0), F.lit(7))

        def of_group(group: Column, own: Column) -> Column:
            return F.transform(eight, lambda at: once(F.filter(own, lambda code: F.shiftright(code, 32) == group * 8 + at), hashed))

        return F.flatten(F.transform(eight, lambda group: once(F.filter(codes, lambda code: F.shiftright(code, 35) == group), lambda own: of_group(group, own))))

    def hashed(own: Column) -> Column:
        return F.when(F.size(own) == 0, 0).otherwise(F.pmod(F.xxhash64(own), F.lit(65535)) + 1).cast("int")

    return once(terms(text), lambda every: once(listed(every), lambda own: once(chosen(every, own), hashes)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """The share of subsets with equal hashes among those in which either text has terms. Two texts without any term
    are alike."""
    either = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a != 0) | (b != 0)), lambda x: x))
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a != 0) & (a == b)), lambda x: x))
    return F.when(either == 0, 1.0).otherwise(equal / either)


def readable(fingerprint: Column) -> Column:
    """Four hexadecimal digits for each subset."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add to each row the columns of the row with the next key, as next_...; the last row gets those of the first.

    Keys are unique integers; rows without one are left out. Neighbouring keys are dealt into blocks, so that no task
    has to sort them all. The keys' quantiles keep the blocks even where the keys lie unevenly. The first row of each
    block is also sent to the block before it.
    """
    docs = docs.where(F.col(key).isNotNull())
    shares = F.array(*(F.lit(i / QUANTILES) for i in range(QUANTILES + 1)))
    n, bounds = docs.agg(F.count("*"), F.percentile_approx(key, shares)).first()
    if not n:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    parts = max(1, min(n // ROWS_PER_BLOCK, MOST_BLOCKS) // QUANTILES)
    bounds = sorted(set(bounds))
    edges = [F.struct(F.lit(low).alias("low"), F.lit((high - low) // parts + 1).alias("width")) for low, high in zip(bounds, [*bounds[1:], bounds[-1]])]
    edge = F.coalesce(F.array_max(F.filter(F.array(*edges), lambda edge: edge["low"] <= F.col(key))), edges[0])
    placed = docs.withColumn("edge", edge).withColumn("block", F.struct("edge.low", F.floor((F.col(key) - F.col("edge.low")) / F.col("edge.width")).alias("part")))
    placed = placed.drop("edge").withColumn("turn", F.lit(0))
    order = Window.orderBy("block")
    firsts = placed.groupBy("block").agg(F.min(key).alias(key)).select(key, F.lag("block").over(order).alias("before"), F.max("block").over(Window.partitionBy()).alias("last"))
    sent = placed.join(F.broadcast(firsts), key).withColumn("block", F.coalesce("before", "last")).withColumn("turn", F.lit(1)).select(placed.columns)
    block = Window.partitionBy("block").orderBy("turn", key)
    followed = placed.union(sent).select("*", *(F.lead(c).over(block).alias(f"next_{c}") for c in columns))
    return followed.where("turn = 0").drop("block", "turn")


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints withstand edits: per document its fingerprint, that of the text with its last quarter
    replaced by the beginning of the next document, and how alike it is to that and to the next document's own."""
    docs = table(spark, folder, "documents").select("doc_id", text_of("text").alias("text"))
    known = lexicon(docs)
    found = with_next(docs.withColumn("own", fingerprint(F.col("text"), known)), "doc_id", ["text", "own"])
    n_chars = F.length("text")
    moved = F.floor(n_chars / 4).cast("int")
    edited = found.withColumn("edited_text", F.concat(F.substring("text", F.lit(1), n_chars - moved), F.substring("next_text", F.lit(1), moved)))
    edited = edited.withColumn("edited", fingerprint(F.col("edited_text"), known))
    return edited.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        readable(F.col("own")).alias("fingerprint"),
        readable(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
