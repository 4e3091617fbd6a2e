"""The cheapest edits that turn a damaged conversation into a well-formed one.

A conversation is well formed when it is empty, or has an optional system turn
and then one or more exchanges of a user turn and an assistant turn. A
generalised LR parser reads the turns with every edit at once: its stacks share
what lies beneath them, and stacks with an equal top become one, the cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"

#: What lies on top of a stack, and what it becomes by a turn of each role. An
#: assistant turn completes an exchange, which joins the exchanges beneath it.
SHIFT = {("empty", "s"): "system", ("empty", "u"): "user", ("system", "u"): "user", ("user", "a"): "exchanges",
         ("exchanges", "u"): "user"}
COMPLETE = ("empty", "exchanges")
NEXT_ROLE = {top: role for top in ("empty", "system", "user", "exchanges")
             for role in ("user", "assistant") if (top, role[0]) in SHIFT}


class Stack(NamedTuple):
    """The best way to a stack top. Ways of equal cost are told apart by
    ``rank``, the order of their edits; no edits of a way begin another's, as
    each reads all turns so far and ends with the last of them."""

    cost: int
    rank: int
    edits: str
    below: Stack | None


RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role: string, text: string>>")


def _inserted(top: str) -> Iterator[tuple[str, str]]:
    """Tops that missing turns lead to, with their edits; a third would go back."""
    for n in range(3):
        yield top, INSERT * n
        top = SHIFT[top, NEXT_ROLE[top][0]]


def _read(stacks: dict[str, Stack], role: str, fault: str) -> dict[str, Stack]:
    """All stacks after one more turn, one for each top."""
    found: dict[str, Stack] = {}
    spoiled = TRUNCATED_COST if fault == "truncated" else 0
    for stack_top, stack in stacks.items():
        for top, inserts in _inserted(stack_top):
            steps = [(top, DELETE, DELETE_COST)]
            if fault not in ("blank", "duplicate"):
                steps.append((SHIFT[top, NEXT_ROLE[top][0]], REROLE, REROLE_COST + spoiled))
                if (top, role[:1]) in SHIFT:
                    steps.append((SHIFT[top, role[:1]], KEEP, spoiled))
            for after, edit, cost in steps:
                new = Stack(stack.cost + cost + INSERT_COST * len(inserts), stack.rank, inserts + edit, stack)
                if after not in found or new[:3] < found[after][:3]:
                    found[after] = new
    order = sorted(found, key=lambda top: found[top][1:3])
    return {top: found[top]._replace(rank=order.index(top)) for top in found}


def _repaired(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[dict[str, str]]]:
    """Cost, edits and turns of the cheapest repair, the least edits among equals."""
    stacks = {"empty": Stack(0, 0, "", None)}
    for (role, _), fault in zip(turns, faults):
        stacks = _read(stacks, role, fault)
    cost, _, last, stack = min((stack.cost + INSERT_COST * len(inserts), stack.rank, inserts, stack)
                               for start, stack in stacks.items() for top, inserts in _inserted(start) if top in COMPLETE)
    edits = [last]
    while stack:
        edits.append(stack.edits)
        stack = stack.below
    audit, top, rows, out = "".join(reversed(edits)), "empty", iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            role = role if edit == KEEP else NEXT_ROLE[top]
            out.append({"role": role, "text": text})
            top = SHIFT[top, role[:1]]
    return cost, audit, out


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, faults = set(), []
    for role, text in turns:
        body, key = text.rstrip(SPACE), blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
        faults.append("blank" if not body else "duplicate" if key in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(key)
    return faults


def _result(conv_id: int, places: list[int], turns: list[tuple[str, str]]) -> tuple:
    faults, roles = _faults(turns), [role[:1] for role, _ in turns]
    gaps = max(places) - min(places) + 1 - len(set(places)) if places else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (conv_id, gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, *_repaired(turns, faults))


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in order; a conversation may go on in the next batch."""
    columns, current, places, turns = [c.split()[0] for c in RESULT.split(", ")[:8]] + ["turns"], None, [], []
    for batch in batches:
        done = []
        for conv_id, no_id, turn, no_turn, role, text in zip(*(batch[c].tolist() for c in batch.columns)):
            key = None if no_id else conv_id
            if turns and key != current:
                done.append(_result(current, places, turns))
                places, turns = [], []
            current = key
            turns.append((role, text))
            if not no_turn:
                places.append(turn)
        if done:
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
    if turns:
        yield pd.DataFrame([_result(current, places, turns)], columns=columns).astype({"conv_id": "Int64"})


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the repaired turns.

    Turns are read by ``turn`` (null first), then role and text; a null role or
    text is one space. ``gaps`` counts missing turn numbers. Each turn has at
    most one fault: blank, duplicate (its role and text came before) or
    truncated (no closing ``.!?``). ``illegal`` counts neighbours that are not
    system-user, user-assistant or assistant-user. ``audit`` has one letter per
    edit: K keeps a turn; R makes it the user's or the assistant's (cost 3); D
    deletes it (4), as it must blank and duplicate ones; I inserts an empty
    turn (3). Truncated turns that stay cost 3 more. A conversation is read by
    one task, turn by turn.
    """
    rows = conversations.select(
        F.coalesce("conv_id", F.lit(0)).cast("long").alias("conv_id"), F.col("conv_id").isNull().alias("no_id"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.col("turn").isNull().alias("no_turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return (rows.repartition("conv_id", "no_id")
            .sortWithinPartitions("no_id", "conv_id", F.desc("no_turn"), "turn", "role", "text")
            .mapInPandas(_conversations, RESULT))
