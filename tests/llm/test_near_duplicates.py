"""Components of similar documents, compared with a test of every pair."""

import random
import re

import numpy as np
import pytest

from hotgrid.llm import near_duplicates as N
from hotgrid.llm.signature_tree import links


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, sets):
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    return [min(ids[k] for k in range(len(ids)) if root[k] == root[i]) for i in range(len(ids))]


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1000, 4])
def test_components_equal_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK", block)
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "One", "a b c d", "A  b c\td", "a b c d e", "a b c d e f"]
    for family in range(8):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 40, 120, 300]))]
        texts += [varied(rng, base, rng.choice([0, 1, 1, 2, 4, 6])) for _ in range(3 + 2 * family)]
    rng.shuffle(texts)
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    sets = [shingles(t) for t in texts]
    want = dict(zip([r[0] for r in rows], components([r[0] for r in rows], sets), strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string")
    got = N.group_near_duplicates(docs).select("row.doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == want[r.doc_id] and r.n_shingles == len(sets[1000 - r.doc_id])


def test_one_of_each_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, None), (4, ""), (None, "x y"), (5, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = N.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "x y"), (1, "a b c d e f"), (3, ""), (4, ""), (5, "z")]
    assert N.keep_one_each(docs.limit(0)).count() == 0


def test_tree_joins_what_every_pair_joins():
    rng = np.random.default_rng(3)
    for n in (2, 17, 90):
        base = [rng.integers(0, 2**63, 60, dtype=np.uint64) for _ in range(5)]
        sets = [np.unique(np.concatenate((base[rng.integers(5)][: rng.integers(40, 61)], rng.integers(0, 2**63, rng.integers(0, 9), dtype=np.uint64)))) for _ in range(n)]
        groups = lambda pairs: components(list(range(n)), [{i} for i in range(n)]) if not pairs else _join(n, pairs)
        every = [(i, j) for i in range(n) for j in range(i) if 7 * len(np.intersect1d(sets[i], sets[j])) >= 3 * (len(sets[i]) + len(sets[j]))]
        assert groups(links(sets)) == groups(every)


def _join(n, pairs):
    root = list(range(n))
    for a, b in pairs:
        x, y = sorted((root[a], root[b]))
        root = [x if r == y else r for r in root]
    return root
