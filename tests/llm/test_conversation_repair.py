"""Repaired conversations, compared with every edit script up to a cost.

All turns here are made up for the tests.
"""

import itertools
import random
import re

import pytest

from hotgrid.llm import conversation_repair as R


def brute(turns):
    """Least cost and smallest script over all scripts, tried in full."""
    best = (3 * len(turns), "D" * len(turns))

    def go(i, script, roles, cost):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, script))
        for role in "ua":
            if len(roles) < len(turns) + 4:
                go(i, script + "I", roles + role, cost + 2)
        if i < len(turns):
            go(i + 1, script + "D", roles, cost + 3)
            if turns[i] != "x":
                cut = turns[i].isupper()
                go(i + 1, script + "K", roles + turns[i].lower(), cost + cut)
                for role in "ua":
                    go(i + 1, script + "R", roles + role, cost + 2 + cut)

    go(0, "", "", 0)
    return best


@pytest.mark.parametrize("n", range(5))
def test_cheapest_edits_of_all_short_conversations(n):
    for turns in itertools.product("suaoxSU", repeat=n):
        if n < 4 or random.Random("".join(turns)).random() < 0.02:
            assert R.cheapest_edits("".join(turns)) == brute("".join(turns)), turns


def roles_after(turns, script):
    """Whether a script can give a well-formed conversation."""
    n = len(script) - script.count("D")
    want, i, at = ("s" if n % 2 else "") + "ua" * (n // 2), 0, 0
    for edit in script:
        if edit == "K" and turns[i].lower() != want[at] or edit != "D" and want[at] == "s" and edit != "K":
            return False
        i, at = i + (edit != "I"), at + (edit != "D")
    return n != 1 and i == len(turns)


def test_long_conversations():
    rng = random.Random(6)
    assert R.cheapest_edits("s" + "ua" * 2000) == (0, "K" * 4001)
    for n in (30, 400, 1500):
        turns = "".join(rng.choice("uauauauasUAox") for _ in range(n))
        cost, script = R.cheapest_edits(turns)
        assert roles_after(turns, script) and cost <= R._plain_cost(turns)


def test_table(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "cut off"),
        (3, 0, None, None), (None, 5, "user", "Who?"), (None, 5, "user", "Who?"),
        (4, 0, "user", "Long. " * 200_000), (4, 1, "tool", "é!"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, row string").repartition(3)
    ids = spark.createDataFrame([(1,), (9,)], "conv_id long")
    got = {r.row.conv_id: r for r in R.repair_conversations(turns, ids).collect()}
    tell = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert {i: tell(r) for i, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 2, "KR"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 1, 0, 1, 5, "KDI"),
    }
    assert [(t.role, t.text) for t in got[2].repaired] == [("user", "One."), ("assistant", "cut off")]
    assert [(t.role, t.text) for t in got[4].repaired] == [("user", "Long. " * 200_000), ("assistant", "é!")]


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert R.repair_conversations(none).collect() == []
