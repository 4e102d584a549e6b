"""The stages one after another on built rows: what each removes, and what gets through."""

import random

import corpus_pipeline


def test_clean_documents_get_through(spark, tmp_path):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("river", "stone", "light", "green") for b in ("s", "ed", "ing", "er", "ly", "ness")]
    make = lambda n: " ".join(rng.choice(words) + str(rng.choice("abcdefgh")) for _ in range(n))
    test = make(40)
    clean = [make(80) for _ in range(6)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(20, clean[2] + " more", "en", "s", 0), (21, "123 456", None, "s", 7), (22, make(5) + " " + test, "en", "s", 0), (23, None, None, "s", None)]
    rows.append((24, make(30) + " " + " ".join(clean[4].split()[:30]), None, "s", 0))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, test)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 24]
    assert all(r.lossless for r in got.values())
