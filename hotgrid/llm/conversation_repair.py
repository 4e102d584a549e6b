"""Repair the structure of chat conversations with the cheapest edits.

A conversation should be an optional system turn and then user and assistant turns by
turns, each with text that ends properly and none said twice. Its turns are aligned with
every role string of this form (system or not, then any number of pairs) by edit distance.
All these strings end alike, so one table of costs from each turn to the end serves all
lengths. A plain repair gives a first cost; cells that no cheaper path can cross are left out.
The cheapest alignments are traced back to edit scripts, and the smallest script wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import text as T

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"
_FAR = 1 << 28


def _plain_cost(turns: str) -> int:
    """Cost of one simple repair: insert what is missing, rerole what fits nowhere."""
    cost, placed, expected = 0, 0, "u"
    for turn in turns:
        if turn == "x":
            cost += DELETE
            continue
        cost += TRUNCATED * turn.isupper()
        if turn.lower() == "s" and not placed:
            placed = 1
            continue
        if turn.lower() == expected:
            expected = "a" if expected == "u" else "u"
        elif turn.lower() in ROLES:
            cost += INSERT
        else:
            cost += REROLE
            expected = "a" if expected == "u" else "u"
        placed += 1
    cost += INSERT * (expected == "a") + 2 * INSERT * (placed == 1 and turns.lower().lstrip("x").startswith("s"))
    return min(cost, DELETE * len(turns))


class _Costs:
    """Costs of aligning the turns from each one on with the last k roles, for all useful k."""

    def __init__(self, turns: str, most: int):
        self.turns, self.below = turns, most // DELETE
        width = self.below + most // INSERT + 1
        n = len(turns)
        self.table = np.full((n + 1, width), _FAR, np.int32)
        steps = INSERT * np.arange(width, dtype=np.int32)
        self.table[n, self.below :] = steps[: width - self.below]
        for i in range(n - 1, -1, -1):
            after, row, turn = self.table[i + 1], self.table[i], turns[i]
            row[:-1] = after[1:] + DELETE
            k = np.arange(width) + n - i - self.below
            if turn != "x":
                match = np.where((k % 2 == 0) == (turn.lower() == "u"), 0, REROLE) if turn.lower() in ROLES else REROLE
                np.minimum(row, after + match + TRUNCATED * turn.isupper(), out=row, where=k > 0)
            row[k < 0] = _FAR
            np.minimum(row, np.minimum.accumulate(row - steps) + steps, out=row)
            row[k < 0] = _FAR

    def __call__(self, i: int, k: int) -> int:
        at = k - len(self.turns) + i + self.below
        return int(self.table[i, at]) if k >= 0 and 0 <= at < self.table.shape[1] else _FAR

    def script(self, i: int, k: int) -> str:
        """The smallest of the cheapest edit scripts from turn i on, to k roles."""
        out = []
        while i < len(self.turns) or k:
            cost = self(i, k)
            if i < len(self.turns) and cost == self(i + 1, k) + DELETE:
                out.append("D")
                i += 1
            elif cost == self(i, k - 1) + INSERT:
                out.append("I")
                k -= 1
            else:
                out.append("K" if self.turns[i].lower() == "au"[k % 2 == 0] else "R")
                i, k = i + 1, k - 1
        return "".join(out)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and edit script of a conversation, given one character per turn.

    A turn is the first letter of its role if that is s, u or a, else o; in upper case if its
    text is cut off; x if it has to go. The script has D, I, K or R (delete, insert, keep, new
    role) per edit; of equally cheap ones it is the first in character order.
    """
    costs = _Costs(turns, _plain_cost(turns))
    # without a system turn, an even number of roles; with one, what stands before it goes
    ends = [(costs(0, k), 0, 0, k) for k in range(0, len(turns) + costs.table.shape[1], 2)]
    for i, turn in enumerate(turns):
        if turn in "sS":
            start = DELETE * i + TRUNCATED * turn.isupper()
            ends += [(start + costs(i + 1, k), i, 1, k) for k in range(2, len(turns) - i + costs.table.shape[1], 2)]
    least = min(ends)[0]
    return least, min("D" * i + "K" * kept + costs.script(i + kept, k) for cost, i, kept, k in ends if cost == least)


def _faults(turns: list[tuple[str, str]]) -> Iterator[str]:
    """blank, duplicate, truncated or nothing for each turn."""
    seen = set()
    for turn in turns:
        said = turn[1].strip(SPACE)
        yield "blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add(turn)


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation of (role, text) turns."""
    faults = list(_faults(turns))
    initials = [role[:1] for role, _ in turns]
    codes = (
        "x" if fault in ("blank", "duplicate") else (c if c and c in "sua" else "o").upper() if fault else c if c and c in "sua" else "o"
        for c, fault in zip(initials, faults, strict=True)
    )
    cost, audit = cheapest_edits("".join(codes))
    left, repaired = iter(turns), []
    to_come = len(audit) - audit.count("D")
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit != "D":
            repaired.append({"role": role if edit == "K" else ROLES["au"[to_come % 2 == 0]], "text": text})
            to_come -= 1
    return {
        **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
RESULT = pa.schema(
    [*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def _repair_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [repair([(t["role"] or "", t["text"] or "") for t in turns]) for turns in batch.column("turns").to_pylist()]
        result = pa.RecordBatch.from_pylist(found, RESULT)
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("gaps"), *result.columns], names=["row", "gaps", *RESULT.names])


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    Turns are taken by number, those without one first; turns of the same number by role, then
    text. Returns ``row`` (the conversation's id), ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` (turns with that fault, the first that fits), ``illegal``
    (neighbouring roles that can't follow each other), ``cost``, ``audit`` (D, I, K or R per
    edit) and ``repaired``. Deleting costs 3, inserting and changing a role 2, and each turn
    that stays cut off 1.

    Null roles and texts are empty. Turns without an id form one conversation, and repeated
    rows are duplicates. ``conversations`` names ids that get a row in any case; without turns,
    all counts are 0 and the script is empty. A conversation is repaired as a whole, with
    memory for its texts and for its turns times the edits that they need.
    """
    row = F.struct(T.column(conv_id))
    said = F.struct(T.column(turn).alias("turn"), T.column(role).cast("string").alias("role"), T.column(text).cast("string").alias("text"))
    rows = turns.select(row.alias("row"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(row.alias("row")), allowMissingColumns=True)
    number = F.col("said.turn")
    found = rows.groupBy("row").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list("said")).alias("turns"),
    )
    return found.mapInArrow(_repair_all, T.result_schema(found, f"gaps long, {', '.join(f'{name} long' for name in COUNTS)}, audit string, repaired array<struct<role: string, text: string>>"))
