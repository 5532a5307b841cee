"""Rebuild conversations from messages that quote each other, and format them as chats without the quotes.

Replies quote earlier messages in lines that begin with `>`, once for each level. What stands together at one level is a
passage. Each quoted passage is normalised, hashed and linked to the latest earlier message that wrote the same itself.
Its single lines and pairs of lines are linked too, for replies that quote only a part. The message that a reply quotes
most, at the shallowest level that is known, is the one that it answers; a whole passage outweighs its parts.
Following the answers gives each message's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = r"^\s*(?:>\s?)+"


def parsed(text: Column) -> Column:
    """The text's lines in order, each with its quote level and its words without the marks."""
    lines = F.split(text, r"\r?\n")
    return F.transform(lines, lambda line: F.struct(F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS, "").alias("words")))


def line_hash(words: Column) -> Column:
    """Equal for lines that differ in case and white space only."""
    return F.xxhash64(F.lower(F.regexp_replace(F.trim(words), r"\s+", " ")))


def passages(text: Column) -> Column:
    """The level, hash and weight of each passage, and of each single line and each two lines in it.

    A passage is all that stands together at one level, blank lines left out. It outweighs all its parts.
    """
    lines = F.transform(F.filter(parsed(text), lambda line: F.trim(line.words) != ""), lambda line: F.struct(line.level.alias("level"), line_hash(line.words).alias("hash")))

    def piece(level: Column, own: Column, weight: Column) -> Column:
        return F.struct(level.alias("level"), own.alias("hash"), weight.cast("long").alias("weight"))

    def with_parts(own: Column) -> Column:
        after = F.slice(own, 2, F.greatest(F.size(own) - 1, F.lit(0)))
        pairs = F.zip_with(own, after, lambda a, b: F.when(a.level == b.level, piece(a.level, F.xxhash64(a.hash, b.hash), F.lit(1))))
        singles = F.transform(own, lambda line: piece(line.level, line.hash, F.lit(1)))
        changes = F.zip_with(own, after, lambda a, b: F.coalesce(a.level != b.level, F.lit(True)))
        ends = F.filter(F.transform(changes, lambda last, at: F.when(last, at + 1)), lambda end: end.isNotNull())
        begins = F.concat(F.array(F.lit(0)), ends)

        def whole(end: Column, at: Column) -> Column:
            passage = F.slice(own, F.get(begins, at) + 1, end - F.get(begins, at))
            return piece(F.get(passage, F.lit(0)).level, F.xxhash64(F.lit("passage"), F.transform(passage, lambda line: line.hash)), 2 * F.size(passage))

        return F.concat(F.transform(ends, whole), singles, F.filter(pairs, lambda pair: pair.isNotNull()))

    return F.get(F.transform(F.array(lines), with_parts), F.lit(0))


def link_quotes(messages: DataFrame, thread: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """Per place in a thread the place of the message it answers: columns thread, order, reply_to.

    Only earlier messages of the same thread count. Where messages share a place, their quotes are taken together.
    Messages that quote nothing known, or have no place, are left out.
    """
    lines = messages.where(F.col(order).isNotNull()).select(F.col(thread).alias("thread"), F.col(order).alias("place"), F.explode(passages(F.col(text))).alias("line"))
    counted = lines.groupBy("thread", "place", "line.level", "line.hash").agg(F.sum("line.weight").alias("n"))
    # A place's own lines come after its quotes, so that these find earlier places only.
    before = Window.partitionBy("thread", "hash").orderBy("place", F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = counted.withColumn("source", F.last(F.when(F.col("level") == 0, F.col("place")), ignorenulls=True).over(before))
    votes = linked.where("level > 0 and source is not null").groupBy("thread", "place", "source").agg(F.min("level").alias("level"), F.sum("n").alias("n"))
    best = votes.groupBy("thread", "place").agg(F.min_by("source", F.struct("level", -F.col("n"), -F.col("source"))).alias("reply_to"))
    return best.select(F.col("thread").alias(thread), F.col("place").alias(order), "reply_to")


def follow(links: DataFrame, thread: str, order: str) -> DataFrame:
    """Per linked place the place that began its conversation and the number of answers between them.

    Each pass doubles the distance covered, and only places that have not reached the beginning take part in the next.
    """
    names = ["thread", "place", "root", "depth"]
    moving = links.select(F.col(thread).alias("thread"), F.col(order).alias("place"), F.col("reply_to").alias("root"), F.lit(1).alias("depth")).checkpoint()
    arrived = moving.where("false")
    while not moving.isEmpty():
        onward = arrived.union(moving).select("thread", F.col("place").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        met = moving.join(onward, ["thread", "root"], "left").checkpoint()
        arrived = arrived.union(met.where("further is null").select(*names))
        moving = met.where("further is not null").select("thread", "place", F.col("further").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
    return arrived.select(F.col("thread").alias(thread), F.col("place").alias(order), "root", "depth")


def conversations(messages: DataFrame, thread: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each message without its quotes, with its place among the answers, and formatted as a turn of a chat.

    Sorting by thread, root, depth and order gives the conversations in the order of their replies. A message that
    answers none is its own root at depth 0. Null texts count as empty and null roles as `user`; messages without a
    thread or place are kept without links; repeated rows are kept. Other columns are left out. No messages give no rows.
    """
    links = link_quotes(messages, thread, order, text).checkpoint()
    places = links.join(follow(links, thread, order), [thread, order])
    own = F.trim(F.array_join(F.transform(F.filter(parsed(F.coalesce(F.col(text), F.lit(""))), lambda line: line.level == 0), lambda line: line.words), "\n"))
    plain = messages.select(F.col(thread), F.col(order), F.coalesce(F.col(role), F.lit("user")).alias(role), own.alias(text))
    return plain.join(places, [thread, order], "left").select(
        thread,
        order,
        F.coalesce("root", order).alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "reply_to",
        role,
        text,
        F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>")).alias("formatted"),
    )
