"""Token files: exact round trip of ids and blocks, checksums, and order."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hotgrid.llm import range_coder as R
from hotgrid.llm import token_files as F
from hotgrid.session import job_dir


def test_blocks_round_trip():
    rng = np.random.default_rng(4)
    for n in (0, 1, 4096, 4097, 30_000):
        for ids in (rng.integers(0, 65536, n), rng.zipf(1.3, n) % 49408, np.full(n, 65535), np.arange(n) % 7):
            blocks = R.encode(ids)
            assert (R.decode(blocks) == ids).all()
            if n > 1:
                assert (R.decode(blocks[-1:]) == ids[(n - 1) // R.BLOCK * R.BLOCK :]).all()
    assert sum(map(len, blocks)) < 30_000
    with pytest.raises(ValueError):
        R.decode([blocks[0][:-900] + b"\1" * 900])


@pytest.mark.parametrize("wrong", [65536, -1])
def test_ids_beyond_the_range_are_refused(wrong):
    with pytest.raises(ValueError):
        R.encode(np.array([5, wrong]))


def test_files_hold_what_the_tokenizer_gives(spark, monkeypatch):
    monkeypatch.setattr(F, "PART_BYTES", 500)
    texts = [None, "", " \n", "The cat's 12 hats", "été  ÉTÉ 日本語!!", "<|endoftext|> x<|startoftext|>y", "a b c", "é 'S 'll", "z" * 300]
    rows = [(100 - i, t, 0) for i, t in enumerate(texts * 4)] + [(None, "none", 0), (97, texts[3], 0)]
    path = job_dir(spark, "tokens")
    F.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start int"), path)
    got = sorted(F.read_tokens(spark, path).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [(d, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for d, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *[len(i) for _, i in want[:-1]]]).tolist()


def test_empty_table(spark):
    path = job_dir(spark, "tokens")
    F.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path)
    assert F.read_tokens(spark, path).count() == 0


@pytest.mark.parametrize("extra", ["", "a\x01b \x01 c", "x<|endoftext|>.Y <|ENDOFTEXT|>"])
def test_words_tokenized_together(extra):
    """Marks after letters, upper case, combining accents, and the characters that forbid joining words."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["A.b c,d", "It's.'S a.́b é.É,. Hello!!World ...", "e.'s I'LL. don't,'t", None, "K.́x,́ İI.", "日本。A.B", extra]
    ids, first = F.WordTokens(open(file, encoding="utf-8").read()).encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_file(file)
    for k, text in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
