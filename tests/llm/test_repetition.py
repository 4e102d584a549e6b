"""Repetition counts, compared with a search of every window of each text."""

import random
import re

import numpy as np

from hotgrid.llm import repetition as R


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, hit, longest = {}, set(), 0
    for n in range(5, len(words) + 1):
        seen = {}
        for i in range(len(words) - n + 1):
            seen.setdefault(tuple(words[i : i + n]), []).append(i)
        again = [i for places in seen.values() if len(places) > 1 for i in places]
        if not again:
            break
        longest = n
        hit.update(k for i in again for k in range(i, i + n))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(hit),
        sum(len(words[i]) for i in hit),
        longest,
    )


def test_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a " * 40, "x\n" * 30, "é ü ｄ\n\né ü ｄ\n#*$ <>"]
    for i in range(60):
        words = [rng.choice(["a", "bé", "c", "#d", "e&", "f", "g"][: 2 + i % 6]) for _ in range(rng.randint(1, 70))]
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in words) * rng.choice([1, 1, 2]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1)], "doc_id long, text string, n_words int")
    got = R.measure_repetition(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert tuple(r)[1:] == brute(texts[r.row.doc_id]), texts[r.row.doc_id]
        assert r.row.n_words == 1


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    for n, k in ((1, 1), (50, 1), (200, 2), (300, 5)):
        symbols = rng.integers(0, k, n).astype(np.uint64)
        order = R.suffix_array(symbols)
        assert order.tolist() == sorted(range(n), key=lambda i: symbols[i:].tolist())
        lcp = R.common_prefixes(symbols, order[:-1], order[1:])
        for a, b, length in zip(order[:-1], order[1:], lcp):
            m = min(n - a, n - b)
            same = (symbols[a : a + m] == symbols[b : b + m]).tolist() + [False]
            assert length == same.index(False)


def test_removal_keeps_clean_documents(spark):
    clean = " ".join(f"word{i}" for i in range(400))
    long_copy = " ".join(f"w{i}" for i in range(150))
    rows = [(1, clean), (2, "spam spam spam " * 20), (3, f"{clean} {clean} {clean} {long_copy} {long_copy}"), (4, None), (5, clean + " " + clean[:200])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in R.remove_repetitive(docs).collect()) == [1, 5]
    assert R.remove_repetitive(docs.limit(0)).columns == docs.columns
