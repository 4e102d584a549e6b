"""Removed passages, compared with a search of every 100-byte string; order of suffixes."""

import random

import numpy as np
import pytest

from hotgrid.llm import substring_dedup as D
from hotgrid.llm.suffix_sort import sort_suffixes


def brute(rows):
    seen, out = set(), {}
    for key, text in sorted({(-(2**63) if i is None else i, t or "") for i, t in rows}):
        data = text.encode()
        hit = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                hit[p : p + 100] = True
            seen.add(data[p : p + 100])
        out[key, text] = bytes(np.frombuffer(data, np.uint8)[~hit])
    return out


@pytest.mark.parametrize("group", [20_000, 5])
def test_equals_search_of_every_string(spark, monkeypatch, group):
    monkeypatch.setattr(D, "GROUP_FRAGMENTS", group)
    rng = random.Random(group)
    word = lambda: "".join(rng.choice("abcdeé日") for _ in range(rng.randint(1, 7)))
    make = lambda n: " ".join(word() for _ in range(n))
    shared = [make(rng.choice([12, 25, 40, 90])) for _ in range(8)] + ["a" * 350, "xy" * 130, " " * 101]
    rows = [(None, make(60)), (900, None), (901, ""), (902, "b" * 99), (903, "b" * 100), (904, "b" * 101)]
    for i in range(70):
        body = make(rng.randint(0, 60))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            part = rng.choice(shared)
            if rng.random() < 0.4:
                cut = rng.randrange(len(part))
                part = part[:cut] + rng.choice(["", "#"]) + part[cut + 1 :]
            body += rng.choice([" ", ""]) + part + make(rng.randint(0, 4))
        rows.append((rng.choice([i, i - 100]), body))
    rows += [(500 + i, rows[10 + i][1]) for i in range(6)] + rows[20:23]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, marks string").repartition(3)
    want = brute(rows)
    got = D.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        key, text = -(2**63) if r.row.doc_id is None else r.row.doc_id, r.row.text or ""
        assert bytes(r.kept) == want[key, text], (key, text)
        data = text.encode()
        left = b"".join(data[a:b] for a, b in zip([0, *[s.end for s in r.removed]], [*[s.start for s in r.removed], len(data)], strict=True))
        assert left == bytes(r.kept) and r.n_bytes == len(data)


def test_suffix_order():
    rng = np.random.default_rng(2)
    for letters, depth in ((1, 100), (2, 30), (2, 100), (4, 13)):
        data = np.concatenate([np.tile(rng.integers(97, 97 + letters, 60).astype(np.uint8), 3), rng.integers(97, 97 + letters, 200).astype(np.uint8)])
        starts = np.arange(len(data) - depth + 1)
        order, group = sort_suffixes(data, starts, depth)
        texts = [data[s : s + depth].tobytes() for s in starts[order]]
        assert texts == sorted(texts)
        assert [a == b for a, b in zip(texts, texts[1:])] == (group[1:] == group[:-1]).tolist()


def test_empty_table(spark):
    assert D.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cut_documents_keep_their_columns(spark):
    rng = random.Random(1)
    passage = "".join(rng.choice("abé ") for _ in range(130)) + "é"
    rows = [(1, f"first {passage} end", "a"), (2, passage, "b"), (3, f"x{passage}y", "c"), (4, None, "d"), (5, " ", "e")]
    cut = D.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert cut.columns == ["doc_id", "text", "kept"]
    assert sorted(tuple(r) for r in cut.collect()) == [rows[0], (3, "xy", "c"), rows[3], rows[4]]
