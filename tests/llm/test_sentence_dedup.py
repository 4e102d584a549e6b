"""Removed sentences, compared with a plain search of every run of sentences."""

import random
import re

import numpy as np
import pytest

from hotgrid.llm import sentence_dedup as D


def brute(rows):
    """Remaining text of each document; its sentences have at most 12 words."""
    seen, out = set(), {}
    for key, text in sorted({(-(2**63) if i is None else i, t or "") for i, t in rows}):
        parts = [p for p in re.findall(r"\s*[^\n]*?(?:[.!?](?=\s)|(?=\n)|$)", text) if p.strip()]
        words = [tuple(p.lower().split()) for p in parts]
        n = min(D.SENTENCES, len(parts))
        gone = set()
        for i in range(len(parts) - n + 1) if n else ():
            run = tuple(words[i : i + n])
            if sum(len(w) for s in run for w in s) >= D.LEAST_BYTES:
                if run in seen:
                    gone.update(range(i, i + n))
                seen.add(run)
        out[key, text] = (len(parts), len(gone), "".join(p for i, p in enumerate(parts) if i not in gone).split())
    return out


def test_equals_search_of_every_run(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(1, 12))) + rng.choice([".", "!", "?", "\n", ".\n"])
    make = lambda n: " ".join(sentence() for _ in range(n))
    shared = [make(rng.choice([2, 3, 4, 9])) for _ in range(8)]
    rows = [(None, make(6)), (900, None), (901, ""), (902, " \n "), (903, "Yes. No. Yes. No. Yes. No.")]
    for i in range(80):
        parts = [make(rng.randint(0, 5)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared))
        rows.append((rng.choice([i, i - 100]), " ".join(parts)))
    rows += [(500 + i, rows[10 + i][1].upper()) for i in range(6)] + rows[20:23] + [(600, make(1) + " x" * 3), (601, shared[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, marks string").repartition(3)
    want = brute(rows)
    got = D.remove_repeated_sentences(docs).collect()
    assert len(got) == len(rows)
    assert sum(r.n_removed for r in got) > 50
    for r in got:
        key, text = -(2**63) if r.row.doc_id is None else r.row.doc_id, r.row.text
        assert (r.kept is None) == (text is None)
        assert (r.n_sentences, r.n_removed, (r.kept or "").split()) == want[key, text or ""], (key, text)


def test_passage_without_stops_inside_other_text(spark):
    rng = random.Random(5)
    make = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage = make(80)
    rows = [(1, f"{make(30)} {passage} {make(30)}"), (2, f"{make(20)} {passage} {make(40)}"), (3, make(90))]
    got = {r.row.doc_id: r for r in D.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept == rows[0][1] and got[3].kept == rows[2][1]
    left = set(got[2].kept.split())
    assert len(left & set(passage.split())) < 40
    assert not set(rows[1][1].split()) - set(passage.split()) - left


def shared_run(first, second):
    """Whether two texts have a run of sentences in common."""
    found = []
    for text in (first, second):
        data = np.frombuffer(text.encode(), np.uint8)
        _, _, of, size, codes = D.sentences(data, np.array([0, len(data)]))
        found.append(set(D._runs(of, size, codes)[1].tolist()))
    return bool(found[0] & found[1])


@pytest.mark.parametrize("longest", [10**9, 40, 16, 12])
def test_any_51_shared_words_hold_a_run(longest):
    rng = random.Random(longest)

    def make(n):
        words, left = [], rng.randint(1, min(longest, 99))
        for _ in range(n):
            left -= 1
            stop = left == 0 and longest < 10**9
            words.append("".join(rng.choice("abcdefgh") for _ in range(6)) + "." * stop)
            left = left or rng.randint(longest // 2, longest)
        return " ".join(words)

    for offset in range(400):
        passage = make(51)
        assert shared_run(f"{make(offset % 60)} {passage} {make(30)}", f"{make(40)} {passage} {make(offset % 37)}"), passage


def test_sentences_cut_off_at_both_ends_of_a_passage():
    rng = random.Random(8)
    make = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    for _ in range(100):
        passage = f"{make(10)}. {make(16)}. {make(16)}. {make(10)}"
        assert shared_run(f"{make(6)} {passage} {make(6)}.", f"{make(3)} {passage} {make(2)}.")


def test_full_width_stops(spark):
    sentences = ["今日はとても天気がいいです。", "明日は雨が降るでしょうか？", "傘を忘れないでください！"]
    rows = [(1, "".join(sentences)), (2, "別の文です。" + "".join(sentences) + "終わり。")]
    got = D.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.row.doc_id: r.kept for r in got.collect()} == {1: rows[0][1], 2: "別の文です。終わり。"}


def test_empty_table(spark):
    assert D.remove_repeated_sentences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
