"""Hot-cell jobs against the DuckDB reference SQL at sf0.01."""

from hotgrid.plans import hot_cells as H
from tests.helpers import assert_same


def test_cell_counts(spark, sf001, duck001):
    assert_same(H.cell_counts(spark, sf001), duck001.execute(H.CELL_COUNTS_SQL).fetchdf())


def test_cell_scores_all(spark, sf001, duck001):
    assert_same(H.cell_scores_all(spark, sf001), duck001.execute(H.CELL_SCORES_SQL).fetchdf())


def test_hot_cell_analysis_writes_ranked_csv(spark, sf001, duck001, scratch):
    out = f"{scratch}/hot_cells"
    got = H.hot_cell_analysis(spark, sf001, output_path=out)
    assert_same(got, duck001.execute(H.HOT_CELL_ANALYSIS_SQL).fetchdf(), ordered=True)
    # rerun overwrites the folder and still yields one data file
    H.hot_cell_analysis(spark, sf001, output_path=out)
    import os

    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
