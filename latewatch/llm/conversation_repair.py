"""Cheapest edits that turn a damaged conversation into a well-formed one.

Well-formed means an optional system turn and then user and assistant turns in
alternation, ending with the assistant, or nothing at all.  Which turns to
keep, relabel, delete or add is found by depth-first branch and bound: an
explicit stack of partial repairs, a lower bound for the turns still to come,
the best complete repair so far, and for each place and expected role the best
way to get there, which rules out worse ones.  The search ends when nothing on
the stack can beat the best repair, which is then proven optimal.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

DELETE, INSERT, RELABEL, KEEP_TRUNCATED = 2, 5, 1, 5

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

# What a repair has written last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWED_BY = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (NOTHING, ASSISTANT)

# Longer conversations are searched in stretches of this many turns.
STRETCH = 64
# Two inserted turns lead from any state to what another one could go on with.
MOST_TO_CATCH_UP = 2 * INSERT
AFTER_ALL_LETTERS = "~"


def _edits(initial: str, fault: str | None, last: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost, and what is written last then; letters in order."""
    due = FOLLOWED_BY[last]
    yield "D", DELETE, last
    if fault in ("blank", "duplicate"):
        return
    extra = KEEP_TRUNCATED if fault == "truncated" else 0
    if initial == ROLES[due][0]:
        yield "K", extra, due
    elif initial == "s" and last == NOTHING:
        yield "K", extra, SYSTEM
    yield "R", RELABEL + extra, due


def _quick_cost(turns: list[tuple[str, str | None]], last: int, cost: int) -> int:
    """Cost of the repair that takes the cheapest edit at every turn."""
    for turn in turns:
        _, price, last = min(_edits(*turn, last), key=itemgetter(1))
        cost += price
    while last not in COMPLETE:
        cost, last = cost + INSERT, FOLLOWED_BY[last]
    return cost


def _search(
    turns: list[tuple[str, str | None]], starts: dict[int, tuple[int, str]], is_end: bool
) -> dict[int, tuple[int, str]]:
    """The cheapest ``(cost, audit)`` for each state in which the repair can leave ``turns``.

    At the end of the conversation only the best complete repair is returned.
    """
    bounds = [0]
    for initial, fault in reversed(turns):
        least = DELETE if fault else 0 if initial in ("s", "u", "a") else RELABEL
        bounds.append(bounds[-1] + least)
    bounds.reverse()

    quick = min(_quick_cost(turns, last, cost) for last, (cost, _) in starts.items())
    incumbent = (quick + (0 if is_end else MOST_TO_CATCH_UP), AFTER_ALL_LETTERS)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, last, *start) for last, start in sorted(starts.items(), key=lambda item: item[1][1], reverse=True)]
    while stack:
        at, last, cost, audit = stack.pop()
        if (cost + bounds[at], audit) >= incumbent or best.get((at, last), incumbent) <= (cost, audit):
            continue
        best[at, last] = cost, audit
        following = []
        if at < len(turns):
            following = [(at + 1, then, cost + price, audit + letter) for letter, price, then in _edits(*turns[at], last)]
        elif not is_end:
            incumbent = min(incumbent, (cost + MOST_TO_CATCH_UP, AFTER_ALL_LETTERS))
            continue
        elif last in COMPLETE:
            incumbent = cost, audit
            continue
        following.append((at, FOLLOWED_BY[last], cost + INSERT, audit + "I"))
        # The letter that sorts first is tried first, so ties rarely need a second visit.
        stack += sorted(following, key=itemgetter(3), reverse=True)
    if is_end:
        return {ASSISTANT: incumbent}
    return {last: found for (at, last), found in best.items() if at == len(turns)}


def cheapest_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns given as ``(role initial, fault)``.

    The audit holds one letter per edit, in order: K(eep), R(elabel),
    D(elete), I(nsert).  Of equally cheap repairs, the audit that sorts first
    wins.
    """
    settled, open_ends = [], {NOTHING: (0, "")}
    for start in range(0, max(len(turns), 1), STRETCH):
        stretch = turns[start : start + STRETCH]
        open_ends = _search(stretch, open_ends, start + STRETCH >= len(turns))
        # All open repairs begin alike; that part can't change any more.
        common = os.path.commonprefix([audit for _, audit in open_ends.values()])
        settled.append(common)
        open_ends = {last: (cost, audit[len(common) :]) for last, (cost, audit) in open_ends.items()}
    (cost, rest), = open_ends.values()
    return cost, "".join(settled) + rest


def apply_repair(turns: Iterable[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The repaired conversation: ``turns`` are ``(role, text)``, inserted ones have an empty text."""
    repaired, last, left = [], NOTHING, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "K" and role.startswith("s"):
            last = SYSTEM
        else:
            last = FOLLOWED_BY[last]
            role = role if letter == "K" else ROLES[last]
        repaired.append({"role": role, "text": text})
    return repaired


def _repair(key, rows: list[tuple]) -> dict:
    """One result row for the turns ``(id, turn, role, text, fault)`` of one conversation."""
    numbers = {turn for _, turn, *_ in rows if turn is not None}
    faults = [row[4] for row in rows]
    initials = [row[2][:1] for row in rows]
    cost, audit = cheapest_repair(list(zip(initials, faults, strict=True)))
    return {
        "id": key,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": apply_repair(((row[2], row[3]) for row in rows), audit),
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _repair_sorted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    done, characters = [], 0
    for key, rows in groupby(_rows(batches), itemgetter(0)):
        done.append(_repair(key, list(rows)))
        characters += sum(len(turn["text"]) for turn in done[-1]["repaired"])
        if len(done) == 1_000 or characters > 4_000_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done, characters = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _fault(is_copy: Column) -> Column:
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    return (
        F.when(written == "", "blank").when(is_copy, "duplicate")
        .when(~F.substring(written, -1, 1).isin(*SENTENCE_ENDS), "truncated")
    )


def repair_conversations(
    turns: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Describe the damage of every conversation and repair it with the cheapest edits.

    Returns one row per conversation: its id; ``gaps`` (turn numbers missing
    between the lowest and the highest); how many turns are ``blank`` (white
    space only), ``duplicate`` (role and text occurred before) or
    ``truncated`` (don't end a sentence), each turn counted under the first
    that holds; ``illegal`` (neighbouring roles that can't follow each other);
    ``cost`` and ``audit`` of the repair (see :func:`cheapest_repair`); and
    ``repaired``, the new turns in order.

    Blank and duplicate turns are always deleted.  A null role or text reads
    as one space.  Turns without a number come first; turns with equal
    numbers are put in order of role and text.  Turns without a conversation
    id are left out, and an empty table gives an empty result.  Other columns
    are ignored, so their names can't clash.  A conversation is repaired in
    one task, as its result is one row.
    """
    kind = turns.schema[id_column].dataType.simpleString()
    rows = turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(role_column, F.lit(" ")).alias("role"), F.coalesce(text_column, F.lit(" ")).alias("text"),
    ).filter("id is not null").repartition("id")
    # Copies of a turn share its conversation, so this needs no further shuffle.
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    in_order = (
        rows.withColumn("is_copy", earlier)
        .sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "is_copy")
        .select("id", "turn", "role", "text", _fault(F.col("is_copy")).alias("fault"))
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([
                ("id", first.schema.field(0).type), *((name, pa.int64()) for name in counts), ("audit", pa.string()),
                ("repaired", pa.list_(turn_type))])
            yield from _repair_sorted((batch for part in ([first], batches) for batch in part), schema)

    columns = ", ".join(f"{name} long" for name in counts)
    return in_order.mapInArrow(
        repair, f"id {kind}, {columns}, audit string, repaired array<struct<role: string, text: string>>"
    ).withColumnRenamed("id", id_column)
