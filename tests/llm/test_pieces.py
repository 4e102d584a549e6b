"""Sampled segmentations: exact round trip, same draw in every run, draws by weight."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hotgrid.llm import pieces as P

TEXTS = [None, "", " ", "the cat  sat", "The\nquick\tbrown   fox ", "été 日本語 \U0001f600 ▁x▁", "a" * 300, "▁", "x" + " " * 40 + "y", "ꙮ combining é"]


@pytest.fixture(scope="module")
def pieces():
    return P.read_pieces()


def test_round_trip_and_same_draw(spark, pieces):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 5)] + [(3, TEXTS[3], 1)], "doc_id long, text string, lossless int")
    encoded = P.encode(docs, pieces)
    first, second = encoded.collect(), P.encode(docs.repartition(5), pieces).collect()
    draw = lambda rows: sorted((r.row.doc_id, tuple(r.piece_ids or ())) for r in rows)
    assert draw(first) == draw(second) and all(r.lossless for r in first)
    assert all((r.piece_ids is None) == (r.row.text is None) for r in first)
    back = P.decode(encoded, pieces).collect()
    assert len(back) == len(first) and all(r.text == r.row.row.text for r in back)
    assert len({tuple(r.piece_ids) for r in first if r.row.text == TEXTS[4]}) > 1
    assert P.encode(docs.limit(0), pieces).count() == 0


def test_draws_follow_the_weights(pieces):
    n = 20_000
    ids, first = pieces.encode(pa.array(["then"] * n), np.arange(n, dtype=np.uint64))
    got = Counter(tuple(ids[a:b].tolist()) for a, b in itertools.pairwise(first))
    known = {t: i for i, t in enumerate(pieces.texts) if t and i not in pieces.bytes}
    ways = {}
    for cuts in itertools.product((0, 1), repeat=4):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], 5]
        parts = [b" then"[a:b] for a, b in itertools.pairwise(at)]
        if all(p in known for p in parts):
            ways[tuple(known[p] for p in parts)] = math.exp(sum(pieces.weight[known[p]] for p in parts))
    total = sum(ways.values())
    assert set(got) <= set(ways)
    for way, weight in ways.items():
        assert abs(got[way] / n - weight / total) < 0.015
