"""Language labels: held-out accuracy on built rows, mixed texts and the exact best path."""

import itertools
import random

import numpy as np
import pytest

from hotgrid.llm import language as L

WORDS = {
    "en": "the and of with this that house river street morning water thing shine weather through",
    "de": "der und von mit diese dass haus fluss straße morgen wasser ding scheint wetter durch",
    "fr": "le et de avec cette que maison rivière rue matin eau chose brille temps à travers",
    "el": "το και του με αυτό που σπίτι ποτάμι δρόμος πρωί νερό πράγμα λάμπει καιρός μέσα",
}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(text(rng, lang, 30), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("x", None), ("", "de")]
    return L.train(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_and_odd_rows(spark, model):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randint(4, 40)), lang) for i, lang in enumerate(list(WORDS) * 25)]
    odd = [(1000, None, ""), (1001, "", ""), (1002, " 12 – 3 €\n!", ""), (1003, "١٢٣ ۴", ""), (1004, "१२३", ""), (1005, "، ؟", "")]
    got = L.identify(spark.createDataFrame(rows + odd, "doc_id long, text string, score string"), model).collect()
    assert len(got) == len(rows) + len(odd)
    right = [r.lang_pred == r.row.score for r in got if r.row.doc_id < 1000]
    assert sum(right) >= 0.95 * len(right)
    assert all(r.lang_pred == "und" and r.score == 0 and r.spans == [] for r in got if r.row.doc_id >= 1000)
    assert all(0 <= r.score <= 1 for r in got)


def test_mixed_text_gets_spans(spark, model):
    rng = random.Random(4)
    mixed = text(rng, "en", 30) + " " + text(rng, "fr", 12) + " " + text(rng, "el", 8)
    (r,) = L.identify(spark.createDataFrame([(mixed,)], "text string"), model, penalty=4.0).collect()
    assert [s.lang for s in r.spans] == ["en", "fr", "el"] and r.lang_pred == "en" and 0.4 < r.score < 0.8
    assert r.spans[0].first_word == 0 and abs(r.spans[0].end_word - 30) <= 2


def test_best_path_equals_every_path():
    rng = np.random.default_rng(0)
    first = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(size=(10, 3)).astype(np.float32)
    got = L.best_path(scores, first, 0.7)
    for a, b in itertools.pairwise(first):
        value = lambda p: sum(scores[a + i, x] for i, x in enumerate(p)) - 0.7 * sum(x != y for x, y in itertools.pairwise(p))
        if b > a:
            best = max(itertools.product(range(3), repeat=b - a), key=value)
            assert abs(value(got[a:b]) - value(best)) < 1e-5


def test_removal_and_empty_tables(spark, model):
    docs = spark.createDataFrame([(1, "the water and the street"), (2, "12 34"), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in L.remove_unidentified(docs, model).collect()] == [1]
    none = L.train(docs.selectExpr("text", "CAST(NULL AS string) AS lang"))
    assert {r.lang_pred for r in L.identify(docs, none).collect()} == {"und"}
    assert L.identify(docs.limit(0), model).count() == 0
