"""Conversation repair against an exhaustive search.  All chat turns here are made up."""

from __future__ import annotations

import random
import re
from functools import cache

from latewatch.llm import conversation_repair
from latewatch.llm.conversation_repair import apply_repair, cheapest_repair, repair_conversations

WELL_FORMED = re.compile("(s?(ua)+)?")


def exhaustive(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The best of all edit sequences with up to one more insertion than turns, by trying them."""

    @cache
    def endings(at: int, inserts: int) -> frozenset[tuple[int, str, str]]:
        found = {(0, "", "")} if at == len(turns) else set()
        if inserts:
            found |= {(c + 5, "I" + a, role + r) for c, a, r in endings(at, inserts - 1) for role in "ua"}
        if at < len(turns):
            initial, fault = turns[at]
            rest = endings(at + 1, inserts)
            found |= {(c + 2, "D" + a, r) for c, a, r in rest}
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                found |= {(c + extra, "K" + a, initial + r) for c, a, r in rest}
                found |= {(c + 1 + extra, "R" + a, role + r) for c, a, r in rest for role in "ua"}
        return frozenset(found)

    return min((cost, audit) for cost, audit, roles in endings(0, 2) if WELL_FORMED.fullmatch(roles))


def drawn_turns(seed: int, longest: int) -> list[tuple[str, str | None]]:
    draw = random.Random(seed)
    faults = [None, None, None, "truncated", "blank", "duplicate"]
    return [(draw.choice("suuaa x"), draw.choice(faults)) for _ in range(draw.randint(0, longest))]


def test_repairs_are_the_cheapest():
    for seed in range(250):
        turns = drawn_turns(seed, 5)
        assert cheapest_repair(turns) == exhaustive(turns), turns


def test_long_conversations_are_searched_in_stretches(monkeypatch):
    many = [drawn_turns(seed, 40) for seed in range(120)]
    whole = [cheapest_repair(turns) for turns in many]
    monkeypatch.setattr(conversation_repair, "STRETCH", 3)
    assert [cheapest_repair(turns) for turns in many] == whole
    cost, audit = cheapest_repair([("u", None), ("a", None)] * 20_000)
    assert (cost, audit) == (0, "K" * 40_000)


def test_apply_repair():
    turns = [("system", "Be brief."), ("assistant", "Hello."), ("tool", "x")]
    assert apply_repair(turns, "KRDII") == [
        {"role": "system", "text": "Be brief."}, {"role": "user", "text": "Hello."},
        {"role": "assistant", "text": ""}, {"role": "user", "text": ""}]


SCHEMA = "conv_id long, turn int, role string, text string, id string, fault string"


def repaired(spark, rows):
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    return {row["conv_id"]: row for row in repair_conversations(table).collect()}


def test_faults_and_repairs(spark):
    found = repaired(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        # Out of order, one number missing, one turn repeated under another number, one cut.
        (2, 4, "assistant", "Yes. \n"), (2, 0, "user", "Really?"), (2, 1, "assistant", "Yes. \n"), (2, 3, "user", "Sure"),
        # No number, role or text; an exact copy.
        (3, None, "user", None), (3, None, None, "Well."), (3, 7, "user", "Go on."), (3, 7, "user", "Go on."),
        (None, 1, "user", "Nobody's."),
    ])
    assert set(found) == {1, 2, 3}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2][1:8] == (1, 0, 1, 1, 0, 4, "KKDD")
    assert found[3][1:8] == (0, 1, 1, 0, 3, 6, "RDRD")
    assert [tuple(turn) for turn in found[2]["repaired"]] == [("user", "Really?"), ("assistant", "Yes. \n")]


def test_empty_table(spark):
    assert repaired(spark, []) == {}


def test_very_long_text(spark):
    text = "A sentence. " * 100_000
    row = repaired(spark, [(1, 0, "user", text), (1, 1, "assistant", text)])[1]
    assert (row["cost"], row["repaired"][1]["text"]) == (0, text)
