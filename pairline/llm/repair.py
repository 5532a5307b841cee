"""Repair conversations whose messages are blank, repeated, cut off or out of turn, at the least cost.

The turns have to follow a grammar: perhaps a system message, then pairs of a user's message and an assistant's. A
generalised LR parser reads the messages in order. Beside keeping a message it can delete it, give it the other role, or
insert an empty one, each at a cost. All these stacks grow side by side; where two have the same top, only the one with
the smaller (cost, audit) goes on. The audit is the first letters of the edits so far, so the result never depends on
chance.

A conversation is read as a stream in the order of its turns: in memory are the few messages on which its stacks still
differ, not the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

FOLLOWS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
LOOK_BACK = 64

# The parser's states for the grammar
#     conversation: nothing | pairs | opening pairs      opening: s      pairs: pair | pairs pair      pair: u a
# A role's letter leads from one state to the next. A state whose rule is complete replaces that rule's states by the
# rule's name, which leads on from the state below.
STEPS = {
    (0, "s"): 1, (0, "u"): 6, (2, "u"): 6, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7,
    (0, "opening"): 2, (0, "pairs"): 3, (2, "pairs"): 4, (0, "pair"): 5, (2, "pair"): 5, (3, "pair"): 8, (4, "pair"): 8,
}
COMPLETE = {1: ("opening", 1), 5: ("pairs", 1), 7: ("pair", 2), 8: ("pairs", 2)}
ACCEPTED = (0, 3, 4)


@lru_cache(maxsize=None)
def shifted(stack: tuple[int, ...], letter: str) -> tuple[int, ...] | None:
    """The stack after a role's letter, or None where the grammar doesn't allow it."""
    state = STEPS.get((stack[-1], letter))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in COMPLETE:
        name, length = COMPLETE[stack[-1]]
        stack = stack[:-length]
        stack += (STEPS[stack[-1], name],)
    return stack


class Message(NamedTuple):
    role: str
    text: str
    fault: str | None


class Way(NamedTuple):
    """One way to repair the messages so far. Ways are compared by cost, then by audit."""

    cost: int
    audit: str
    stack: tuple[int, ...]


class Parser:
    """Repairs one conversation; `tell` gets the role, text and edit of each message of the result, in order."""

    def __init__(self, tell: Callable[[str, str, str], None]):
        self.tell = tell
        self.ways = self.with_inserts([Way(0, "", (0,))])
        self.base, self.waiting, self.audit = (0,), [], []

    @staticmethod
    def best(ways: list[Way]) -> dict[int, Way]:
        found: dict[int, Way] = {}
        for way in ways:
            known = found.get(way.stack[-1])
            if known is None or way < known:
                found[way.stack[-1]] = way
        return found

    def with_inserts(self, ways: list[Way]) -> list[Way]:
        """The best way for each top, with messages inserted at this place or not."""
        found = self.best(ways)
        while True:
            added = [Way(way.cost + INSERT, way.audit + "I", stack) for way in found.values() for letter in ROLES if (stack := shifted(way.stack, letter))]
            now = self.best([*found.values(), *added])
            if now == found:
                return list(found.values())
            found = now

    def read(self, message: Message) -> None:
        ways = [Way(way.cost + DELETE, way.audit + "D", way.stack) for way in self.ways]
        if message.fault not in ("blank", "duplicate"):
            own, extra = message.role[:1], TRUNCATED if message.fault else 0
            for way in self.ways:
                if stack := shifted(way.stack, own):
                    ways.append(Way(way.cost + extra, way.audit + "K", stack))
                for letter in ROLES:
                    if letter != own and (stack := shifted(way.stack, letter)):
                        ways.append(Way(way.cost + extra + RETYPE, way.audit + "R", stack))
        self.ways = self.with_inserts(ways)
        self.waiting.append(message)
        if len(self.waiting) % LOOK_BACK == 0:
            self.settle(commonprefix([way.audit for way in self.ways]))

    def settle(self, edits: str) -> None:
        """Carry out edits that all ways share."""
        done = 0
        for edit in edits:
            if edit != "I":
                role, text, _ = self.waiting[done]
                done += 1
            if edit in "IR":
                letter = next(x for x in ROLES if shifted(self.base, x))
                role, text = ROLES[letter], text if edit == "R" else ""
            if edit != "D":
                self.base = shifted(self.base, role[0])
                self.tell(role, text, edit)
        self.audit.append(edits)
        self.waiting = self.waiting[done:]
        self.ways = [way._replace(audit=way.audit[len(edits) :]) for way in self.ways]

    def end(self) -> tuple[int, str]:
        """Settle on the best way that ends a conversation; its cost and audit."""
        best = min(way for way in self.ways if way.stack[-1] in ACCEPTED)
        self.settle(best.audit)
        return best.cost, "".join(self.audit)


def in_order(messages: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The messages with their first fault, each conversation in one partition and in the order of its turns.

    Both sorts can spill, so a conversation may be larger than the memory of its task.
    """
    whole = [F.coalesce(F.col(column), F.lit(" ")).alias(name) for column, name in ((role, "role"), (text, "text"))]
    found = messages.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *whole).repartition("key")
    found = found.withColumn("digest", F.sha2("text", 256))
    by_turn = F.col("turn").asc_nulls_first()
    found = found.withColumn("copy", F.row_number().over(Window.partitionBy("key", "role", "digest").orderBy(by_turn)))
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*".!?"), "truncated")
    return found.sortWithinPartitions("key", by_turn, "role", "digest", "copy").select("key", "turn", "role", "text", fault.alias("fault"))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's key and its rows, from batches that are sorted by key."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, lambda row: row[0])


def in_rows(found: Iterator[tuple], schema: pa.Schema, at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(found, at_once)):
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)


def repair(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, one row per message: key, place (from 1), role, text, and edit: K for kept, R for given
    the other role, I for inserted.

    Messages without a turn come first, messages of one turn in the order of role and text. A null role or text counts
    as a space. Rows without a key are one conversation. Where all messages are deleted, no row is left. Other columns
    are dropped, as inserted messages have none.
    """
    schema = pa.schema([("key", from_spark(messages, key)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for own, rows in conversations(batches):
            told: list[tuple] = []
            parser, place = Parser(lambda *message: told.append(message)), 0
            for row in chain(rows, [None]):
                parser.read(Message(*row[2:])) if row else parser.end()
                for place, message in enumerate(told, place + 1):
                    yield own, place, *message
                told.clear()

    kind = messages.schema[key].dataType.simpleString()
    return in_order(messages, key, turn, role, text).mapInArrow(
        lambda batches: in_rows(repaired(batches), schema), f"key {kind}, place long, role string, text string, edit string").withColumnRenamed("key", key)


def report(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with each conversation, and what `repair` does about it.

    Columns: the key; gaps, the turns missing between the first and the last; the number of blank, duplicate and
    truncated messages (the first fault of each counts); illegal, the neighbours whose roles can't follow each other; the
    cost and the audit of the repair; and repaired_sha256, the digest of the result as lines of `role:text`. Rows are
    read as in `repair`.
    """
    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("key", from_spark(messages, key)), *((name, pa.int64()) for name in counted), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for own, rows in conversations(batches):
            digest, between = hashlib.sha256(), [b"", b"\n"]

            def add(role: str, text: str, edit: str) -> None:
                digest.update(between[0] + f"{role}:{text}".encode())
                between[0] = between[1]

            parser, faults, illegal, gaps = Parser(add), Counter(), 0, 0
            last_role = last_turn = None
            for _, turn, role, text, fault in rows:
                parser.read(Message(role, text, fault))
                faults[fault] += 1
                illegal += last_role is not None and last_role[:1] + role[:1] not in FOLLOWS
                gaps += max(turn - last_turn - 1, 0) if last_turn is not None else 0
                last_role, last_turn = role, turn
            cost, audit = parser.end()
            yield own, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest.hexdigest()

    kind = messages.schema[key].dataType.simpleString()
    return in_order(messages, key, turn, role, text).mapInArrow(
        lambda batches: in_rows(reports(batches), schema),
        f"key {kind}, {', '.join(f'{name} long' for name in counted)}, audit string, repaired_sha256 string").withColumnRenamed("key", key)


def from_spark(rows: DataFrame, column: str) -> pa.DataType:
    return to_arrow_type(rows.schema[column].dataType)
