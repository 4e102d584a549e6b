"""Ranked documents, compared with the score of every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from hotgrid.llm import term_search as S

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda c: chr(ord(c[0]) + 32), text or ""))


def brute(docs, queries, k=10):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for q, text in queries:
        scores = []
        for i, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                    m = 25 + 75 * sum(c.values()) * n_docs // n_words
                    score += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, i is None, i or 0, i))
        out += [(q, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:k], 1)]
    return out


def ranked(spark, docs, queries, **options):
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(4)
    q = spark.createDataFrame([(i, t, "y") for i, t in queries], "item_id long, text string, rank string")
    return sorted((r.query.item_id, r.rank, r.row.doc_id, r.score) for r in S.search(d, q, **options).collect())


def make(seed, n=300):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(200)] + ["Été", "été", "ÉTÉ", "don't", "x-y", "ｄ1"]
    text = lambda most: " ".join(words[min(int(rng.paretovariate(0.5)), len(words)) - 1] for _ in range(rng.randint(0, most))).title()
    docs = [(rng.randint(0, 10**6), text(60)) for _ in range(n)] + [(-1, None), (-2, ""), (-3, " .,; "), (-4, "w7 " * 20_000)]
    docs += [(2_000_000 - i, docs[5][1]) for i in range(40)]
    queries = [(i, text(25)) for i in range(30)] + [(100, None), (101, ""), (102, "nowhere"), (103, docs[5][1]), (104, "w1"), (105, "w7 W7 w3")]
    return docs, queries


def test_equals_scores_of_all(spark):
    docs, queries = make(1)
    assert ranked(spark, docs, queries) == sorted(brute(docs, queries))
    assert ranked(spark, docs, queries, k=1) == sorted(brute(docs, queries, 1))


def test_blocks_of_queries(spark, monkeypatch):
    docs, queries = make(2, 120)
    monkeypatch.setattr(S, "BLOCK_CHARS", 600)
    assert ranked(spark, docs, queries) == sorted(brute(docs, queries))


def test_slices_keep_all_that_can_still_win():
    docs, asked = make(3, 200)
    queries = S.Queries([i for i, _ in asked], [text for _, text in asked])
    ids, texts = [i for i, _ in docs], [text for _, text in docs]
    table = pa.table({"row": ids, "id": ids, "text": pa.array(texts, pa.string())})
    counts = {t: n for b in S._count(queries)(table.to_batches()) for t, n in zip(b["term"].to_pylist(), b["n"].to_pylist())}
    found_in = np.array([counts.get(t, 0) for t in range(len(queries.vocabulary) + 2)])
    queries.weigh(found_in[-2], found_in[-1], found_in[:-2])
    rows = [r for b in S._search(queries, 10)(table.to_batches(max_chunksize=17)) for r in b.to_pylist()]
    assert len(rows) < 10 * len(asked) * len(docs) / 17 / 2
    for q, _ in asked:
        best = sorted((-r["score"], r["id"]) for r in rows if r["number"] == q)[:10]
        assert [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)] == [r for r in brute(docs, asked) if r[0] == q]


def test_no_new_accumulators_once_the_best_are_settled():
    # one rare term decides the best two; the common one can only complete their scores
    docs, gains = np.array([3, 4, 0, 1, 2, 3, 4]), np.array([900, 900, 5, 5, 5, 5, 4])
    found, scores = S._best(np.array([0, 1]), np.array([1, 1]), np.array([0, 2, 7]), docs, gains, np.array([900, 5]), np.arange(5), 2, 0)
    assert found.tolist() == [3, 4] and scores.tolist() == [905, 904]


def test_rows_without_id_and_empty_tables(spark):
    docs = [(None, "a b"), (5, "a b"), (5, "a b"), (None, "c")]
    asked = [(1, "a"), (1, "b"), (None, "c")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    q = spark.createDataFrame(asked, "item_id long, text string")
    got = [(r.query.item_id, r.query.text, r.rank, r.row.doc_id) for r in S.search(d, q).collect()]
    assert sorted(got, key=str) == sorted([(1, t, n, i) for t in "ab" for n, i in ((1, 5), (2, 5), (3, None))] + [(None, "c", 1, None)], key=str)
    assert S.search(d.limit(0), q).collect() == [] and S.search(d, q.limit(0)).collect() == []
