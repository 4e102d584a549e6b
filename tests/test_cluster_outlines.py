"""Convex hulls of groups of positions and of hot-cell clusters."""

import random
from hotgrid.operators.hulls import column_ends, convex_hulls
from hotgrid.plans.cell_outputs import hot_cell_clusters
from hotgrid.plans.cluster_outlines import hot_cluster_hulls


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def outlines(hulls, keys):
    out = {}
    for r in sorted(hulls.collect(), key=lambda r: r.corner):
        corners = out.setdefault(tuple(r[k] for k in keys), [])
        corners.append((r.corner_x, r.corner_y))
        assert r.corner == len(corners)
    return out


def check(corners, places):
    """A strictly convex ring of given places, none outside it."""
    assert set(corners) <= places and corners[0] == min(places)
    if len(corners) > 2:
        ring = corners + corners[:2]
        assert all(turn(*ring[i : i + 3]) > 0 for i in range(len(corners)))
        assert all(turn(a, b, p) >= 0 for a, b in zip(ring, ring[1:]) for p in places)
    else:
        assert corners == sorted({min(places), max(places)}) and all(turn(corners[0], corners[-1], p) == 0 for p in places)


def test_hulls_over_many_blocks(spark):
    rng = random.Random(3)
    groups = {
        1: {(rng.randint(-90_000, 90_000), rng.randint(-500, 500)) for _ in range(3000)},
        2: {(i * 7000, i * 3) for i in range(-9, 9)}, 3: {(5, y) for y in (9, 2, 4)}, 4: {(-1, -1)},
        5: {(x, y) for x in range(4) for y in range(4)}, 6: {(-(10**15), 0), (10**15, 1), (0, 10**15)},
    }
    rows = [(g, x, y) for g, places in groups.items() for x, y in places] * 2
    ends = column_ends(spark.createDataFrame(rows, "g int, px long, py long"), ["g"])
    found = outlines(convex_hulls(ends, ["g"]), ["g"])
    assert {g for g, in found} == set(groups)
    for (g,), corners in found.items():
        check(corners, groups[g])
    assert found[5,] == [(0, 0), (3, 0), (3, 3), (0, 3)]
