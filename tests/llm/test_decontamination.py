"""Test passages in documents, compared with a search of every window at every place."""

import random
import re

from hotgrid.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(window, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for p in range(len(doc) - n + 1):
                if doc[p : p + n] == w[i : i + n]:
                    hit.update(range(p, p + n))
                    found.add(item)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


def test_equals_search_of_every_window(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "Of", "été", "x1", "日本", "a", "b", "c"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(rng.choice([1, 3, 12, 13, 20, 40]))) for i in range(12)] + [(12, None), (13, ""), (None, make(15)), (3, make(14))]
    docs = []
    for i in range(60):
        body = make(rng.randint(0, 60))
        if i % 3:
            body += " -- " + (rng.choice(items)[1] or "") + " -- " + make(5)
        docs.append((i, body, "x"))
    docs += [(60, None, None), (61, "", "y"), (1, docs[1][1], "x"), (None, docs[2][1], "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_hit string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((d is None, d or 0, *brute(t, items)) for d, t, _ in docs)
    for size in (D.BLOCK_BYTES, 100):
        monkeypatch.setattr(D, "BLOCK_BYTES", size)
        got = D.find_test_passages(frame, tests).select("row.doc_id", "n_words", "n_hit", "items").collect()
        assert sorted((r[0] is None, r[0] or 0, r[1], r[2], r[3]) for r in got) == want


def test_removal_keeps_columns_and_clean_rows(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"Start. {passage.upper()} end", "a"), (2, "clean text of its own", "b"), (3, None, None), (4, " ".join(f"w{i}" for i in range(12)), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    tests = spark.createDataFrame([(7, passage)], "item_id long, text string")
    kept = D.remove_contaminated(docs, tests)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    found = {r.doc_id: r for r in D.find_test_passages(docs, tests).select("row.doc_id", "longest_match", "n_hit").collect()}
    assert found[1].longest_match == found[1].n_hit == 30 and found[4].n_hit == 0
    assert D.remove_contaminated(docs, tests.limit(0)).count() == 4
    assert D.remove_contaminated(docs.limit(0), tests).count() == 0
