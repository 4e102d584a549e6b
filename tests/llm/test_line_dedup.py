"""Removed lines, compared with a plain count of the documents that hold each line."""

import random
from collections import defaultdict

import numpy as np

from hotgrid.llm import line_dedup as D

SPACE = " \t\n\v\f\r"


def line_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute(rows):
    first, held = {}, defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else ():
            held[line_key(line)].add(i)
    first = {key: min(ids) for key, ids in held.items() if len(ids) > 1 and len(key) >= 10}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if i is None or first.get(line_key(x), i) >= i]
        out.append((i, text, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


def order(rows):
    return sorted(rows, key=repr)


def test_equals_plain_count(spark):
    rng = random.Random(8)
    lines = ["", " ", "short", "exactly 10", "nine char", "ééééééééé", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", " padded line "]
    lines += ["".join(rng.choice("abc é") for _ in range(rng.randint(8, 30))) for _ in range(60)]
    vary = lambda line: rng.choice(["", " ", "\t", "\r", "\v\f"]) + rng.choice([line, line.upper(), line.lower()]) + rng.choice(["", "  ", "\r"])
    rows = [(None, None), (None, "exactly 10\nonly here, once"), (-5, None), (-4, ""), (-3, "\n\n"), (7000, "x" * 300_000 + "\nshared by two"), (6000, "shared by two")]
    for i in range(200):
        rows.append((rng.randint(0, 150), "\n".join(vary(rng.choice(lines)) for _ in range(rng.randint(0, 9)))))
    rows += rows[20:30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = [(r.row.doc_id, r.row.text, r.n_lines, r.n_dropped, r.kept) for r in D.remove_repeated_lines(docs).collect()]
    assert order(got) == order(brute(rows))
    assert sum(r[3] for r in got) > 200


def test_full_filter_changes_nothing(spark, monkeypatch):
    rows = [(i, f"line number {i % 30} of all\nline of {i} alone") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    full = np.full(D.FILTER_BITS // 8, 255, np.uint8)
    monkeypatch.setattr(D, "seen_twice", lambda docs: full)
    got = [(r.row.doc_id, r.row.text, r.n_lines, r.n_dropped, r.kept) for r in D.remove_repeated_lines(docs).collect()]
    assert order(got) == order(brute(rows))


def test_filter_holds_only_repeats(spark):
    rows = [(i, f"line of {i} alone\nline of {i} alone") for i in range(300)] + [(900, "line of 3 alone")]
    twice = D.seen_twice(spark.createDataFrame(rows, "id long, text string").repartition(4))
    assert np.unpackbits(twice).sum() == 2


def test_no_rows(spark):
    assert D.remove_repeated_lines(spark.createDataFrame([], "doc_id string, text string")).collect() == []
