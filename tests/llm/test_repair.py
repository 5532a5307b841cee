"""Conversation repair against a trial of all edits. All conversations are made up for the tests."""

import hashlib
import random
import re

import pytest

from pairline.llm import repair as module
from pairline.llm.repair import Message, Parser, repair, report

ROLES = ["system", "user", "assistant", "tool", " "]


def run(messages):
    found = []
    parser = Parser(lambda *message: found.append(message))
    for message in messages:
        parser.read(message)
    return *parser.end(), "\n".join(f"{role}:{text}" for role, text, _ in found)


def all_repairs(messages, inserts=2):
    """Every series of edits with at most so many inserted messages: its cost, audit and result."""
    def go(at, left):
        if left:
            for role in ("user", "assistant"):
                for cost, audit, roles, texts in go(at, left - 1):
                    yield cost + 5, "I" + audit, role[0] + roles, [f"{role}:", *texts]
        if at == len(messages):
            yield 0, "", "", []
            return
        own, text, fault = messages[at]
        for cost, audit, roles, texts in go(at + 1, left):
            yield cost + 2, "D" + audit, roles, texts
            if fault not in ("blank", "duplicate"):
                extra = cost + (5 if fault else 0)
                yield extra, "K" + audit, (own[:1] if own[:1] in "sua" else "-") + roles, [f"{own}:{text}", *texts]
                for role in ("user", "assistant"):
                    yield extra + 1, "R" + audit, role[0] + roles, [f"{role}:{text}", *texts]
    return (x for x in go(0, inserts) if re.fullmatch("(s?(ua)+)?", x[2]))


def made_up(draw, length):
    return [Message(draw.choice(ROLES), f"t{i}", draw.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(length)]


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_of_all_repairs(seed):
    messages = made_up(random.Random(seed), seed % 6)
    cost, audit, _, texts = min(all_repairs(messages))
    assert run(messages) == (cost, audit, "\n".join(texts))


def test_long_conversations_are_settled_on_the_way(monkeypatch):
    messages = made_up(random.Random(1), 5000)
    whole = run(messages)
    monkeypatch.setattr(module, "LOOK_BACK", 3)
    assert run(messages) == whole


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes"), (1, 3, "assistant", "Yes!"), (1, 7, "user", "Hi."), (1, 8, None, None),
            (2, 0, "assistant", "\t"), (None, 0, "user", "A?"), (None, 1, "assistant", "x" * 300_000 + ".")]
    messages = spark.createDataFrame([(*row, "old") for row in rows], "c int, n int, who string, said string, edit string")
    names = ("c", "n", "who", "said")
    found = {row.c: tuple(row)[1:] for row in report(messages, *names).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (3, 1, 1, 1, 2, 6, "KDKDD", digest("user:Hi.", "assistant:Yes!"))
    assert found[2] == (0, 1, 0, 0, 0, 2, "D", digest())
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:A?", "assistant:" + "x" * 300_000 + "."))
    assert [tuple(row) for row in repair(messages, *names).where("c = 1").orderBy("place").collect()] == [
        (1, 1, "user", "Hi.", "K"), (1, 2, "assistant", "Yes!", "K")]
    assert report(messages.limit(0), *names).count() == repair(messages.limit(0), *names).count() == 0
