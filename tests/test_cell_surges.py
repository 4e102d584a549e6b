"""The strongest surge against all boxes, and flow ranks against the exact solution."""

import itertools
import math

import numpy as np
import pytest
from hotgrid.operators import surge_scan as S


def brute(counts):
    """Best box of all: (ratio, bounds)."""
    total, best = counts.sum(), []
    ranges = [list(itertools.combinations_with_replacement(range(n), 2)) for n in counts.shape]
    for (x1, x2), (y1, y2), (z1, z2) in itertools.product(*ranges):
        c = int(counts[x1 : x2 + 1, y1 : y2 + 1, z1 : z2 + 1].sum())
        e = counts[x1 : x2 + 1, y1 : y2 + 1].sum() * counts[:, :, z1 : z2 + 1].sum() / total
        if c > e:
            llr = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
            best.append((llr, (x2 - x1 + 1) * (y2 - y1 + 1) * (z2 - z1 + 1), x1, y1, z1, x2, y2, z2))
    if not best:
        return None
    top = max(best)[0]
    return min(b[1:] for b in best if b[0] >= top - 1e-9)[1:], top


@pytest.mark.parametrize("seed", range(12))
def test_best_box_of_small_grids(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson([0.2, 2, 40][seed % 3], (4, 5, 6)) * (rng.random((4, 5, 6)) < 0.6)
    if seed > 5:
        counts[1:3, 2, 3:5] += 5 + seed
    if seed == 3:
        counts[:] = 0
        counts[2, 2, 2:4] = 7  # one place: nothing is unexpected
    found = [(box[-1], *box[:6]) for box in S.Scan(counts).best()]
    want = brute(counts)
    if want is None:
        assert not found
        return
    size = lambda b: math.prod(b[i + 3] - b[i] + 1 for i in range(3))
    assert min((size(b[1:]), *b[1:]) for b in found if b[0] >= max(found)[0] - 1e-9)[1:] == want[0]
    assert abs(max(found)[0] - want[1]) < 1e-9


def test_random_deals_keep_totals(monkeypatch):
    counts = np.random.default_rng(5).poisson(3, (5, 4, 7))
    for limit in (10**9, 10):
        monkeypatch.setattr(S, "EXACT_DRAWS", limit)
        deals = [S.dealt_anew(counts, seed) for seed in range(1, 200)]
        assert all((d.sum(2) == counts.sum(2)).all() and (d.sum((0, 1)) == counts.sum((0, 1))).all() and d.min() >= 0 for d in deals)
        expected = counts.sum(2)[..., None] * counts.sum((0, 1)) / counts.sum()
        assert abs(np.mean(deals, 0) - expected).max() < 0.6


def exact(links):
    nodes = sorted({n for a, b, _ in links for n in (a, b)})
    at, flow = {n: i for i, n in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for a, b, w in links:
        flow[at[b], at[a]] += w
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15)), strict=True))
