"""Find documents with equal texts, in three steps that get finer, so that most texts are never compared in full.

Documents that share a length and the hash of their first characters stay candidates. Only candidates have their full
text hashed, and only these hashes, never texts, are dealt among the machines and grouped. The set of candidates is sent
to all machines, so it is kept in a fixed number of buckets: an unlucky text costs one more hash, and no copy is missed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.llm.common import table, text_of
from pairline.session import saved

PREFIX = 64
# At most this many buckets of candidates are sent to each machine: about 50 MB.
BUCKETS = 1 << 20
# A group with more than this share of all rows is matched by broadcast. There are fewer than 1 / LARGE such groups.
LARGE = 1e-4


def lowered(text: Column) -> Column:
    """The text with A to Z in lower case and all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row, which row of its group of equal texts stays: the other columns, then keep_id, group_size and kept.

    Texts are equal when they are the same after A to Z are put in lower case; null counts as the empty text. The row
    with the largest key stays. A null key is smaller than all others, and of rows with one key, one stays. Columns that
    already have the names of the new ones are replaced. An empty table gives an empty result.
    """
    new = ("keep_id", "group_size", "kept")
    whole = text_of(text)
    shape = F.xxhash64(F.octet_length(whole), F.xxhash64(lowered(F.substring(whole, 1, PREFIX))))
    shaped = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (text, *new))).alias("row"), F.col(key).alias("key"),
                         whole.alias("whole"), F.pmod(shape, F.lit(BUCKETS)).alias("bucket"))
    shared = shaped.groupBy("bucket").count().where("count > 1").select("bucket", F.lit(True).alias("candidate"))
    rows = saved(shaped.join(F.broadcast(shared), "bucket", "left").select(
        "row", F.struct("key", F.monotonically_increasing_id().alias("number")).alias("place"),
        F.when(F.col("candidate"), F.unhex(F.sha2(lowered(F.col("whole")), 256))).alias("digest")))

    groups = rows.where("digest is not null").groupBy("digest").agg(F.max("place").alias("last"), F.count("*").alias("size"))
    groups = saved(groups.where("size > 1"))
    is_large = F.col("size") > rows.agg(F.count("*") * F.lit(LARGE)).scalar()
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    others = rows.where("digest is not null").join(large, "digest", "left_anti").join(small, "digest", "left")
    found = rows.join(large, "digest").unionByName(others)
    return found.unionByName(rows.where("digest is null"), allowMissingColumns=True).select(
        "row.*",
        F.when(F.col("last").isNull(), F.col("place.key")).otherwise(F.col("last.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("place.number") == F.col("last.number"), F.lit(True)).alias("kept"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the one that stays of its group of equal texts, the group's size, and its text's digest."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.sha2(lowered(text_of("text")), 256).alias("text_sha256"))
    return group_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_COPIES_SQL = """
    WITH texts AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents)
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
    FROM texts WINDOW same AS (PARTITION BY text)
"""
