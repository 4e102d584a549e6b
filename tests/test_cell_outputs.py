"""Clusters of hot cells, components and the published score table."""

import os

from hotgrid.operators.components import connected_components
from hotgrid.plans import cell_outputs as O
from tests.helpers import assert_same, rows


def _union_find_clusters(hot):
    cells = {(r.x, r.y, r.z): r.cnt for r in hot.itertuples()}
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (x, y, z) in cells:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dz in (-1, 0, 1):
                    n = (x + dx, y + dy, z + dz)
                    if n in cells:
                        a, b = find((x, y, z)), find(n)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    out = []
    for members in groups.values():
        root = min(members)
        total = sum(cells[m] for m in members)
        out += [(*m, *root, len(members), total) for m in members]
    return sorted(out)


def test_hot_cell_clusters_match_union_find(spark, sf001, duck001):
    want = _union_find_clusters(duck001.execute(O.HOT_CELLS_WITH_COUNTS_SQL).fetchdf())
    got = sorted(rows(O.hot_cell_clusters(spark, sf001).toPandas()))
    assert got == want


def test_components_on_chain_and_islands(spark):
    chain = [(i, i + 1) for i in range(40)]  # a long path needs many propagation steps
    edges = spark.createDataFrame(chain + [(100, 101), (102, 101)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(41)] + [(100,), (101,), (102,), (200,)], "node long")
    got = dict(connected_components(nodes, edges).collect())
    assert len(got) == 45
    assert all(got[i] == 0 for i in range(41))
    assert got[100] == got[101] == got[102] == 100 and got[200] == 200


def test_publish_replaces_only_present_days(spark, sf001, duck001, scratch):
    path = f"{scratch}/scores"
    spark.createDataFrame([(1, 1, 99, 1, 0.5, 1)], "x int, y int, z int, cnt long, getis_ord double, rank long") \
        .write.partitionBy("z").parquet(path)
    got = O.publish_cell_scores(spark, sf001, table_path=path)
    assert_same(got, duck001.execute(O.PUBLISH_CELL_SCORES_SQL).fetchdf())
    assert "z=99" in os.listdir(path)  # a day absent from the result is left alone
