"""Hot-cell variants and per-cell statistics against DuckDB reference SQL at sf0.01."""

import pytest

from hotgrid.plans import cell_variants as V
from hotgrid.plans import hot_cells as H
from tests.helpers import assert_same


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (V.hot_cells_day_of_year, V.HOT_CELLS_DAY_OF_YEAR_SQL, True),
        (V.hot_cells_hourly, V.HOT_CELLS_HOURLY_SQL, True),
        (V.hot_cells_dropoff, V.HOT_CELLS_DROPOFF_SQL, True),
        (V.hot_cells_single_month, V.HOT_CELLS_SINGLE_MONTH_SQL, True),
        (V.hot_cells_passenger_weighted, V.HOT_CELLS_PASSENGER_WEIGHTED_SQL, True),
        (V.hot_cells_per_vendor, V.HOT_CELLS_PER_VENDOR_SQL, False),
        (V.hot_cells_by_study_area, V.HOT_CELLS_BY_STUDY_AREA_SQL, False),
        (V.hot_cells_textbook, V.HOT_CELLS_TEXTBOOK_SQL, True),
        (V.cell_scores_multi_band, V.CELL_SCORES_MULTI_BAND_SQL, False),
        (V.local_morans_i_cells, V.LOCAL_MORANS_I_SQL, False),
        (V.cell_count_rollup, V.CELL_COUNT_ROLLUP_SQL, False),
        (V.out_of_area_share, V.OUT_OF_AREA_SHARE_SQL, False),
        (V.cell_trip_stats, V.CELL_TRIP_STATS_SQL, False),
        (V.cell_od_flows, V.CELL_OD_FLOWS_SQL, False),
        (V.taxi_hot_cell_visits, V.TAXI_HOT_CELL_VISITS_SQL, False),
    ],
)
def test_variant_matches_sql(spark, sf001, duck001, job, sql, ordered):
    assert_same(job(spark, sf001), duck001.execute(sql).fetchdf(), ordered=ordered)


def test_approximations_within_bounds(spark, sf001):
    exact_cells = H.occupied_cell_count(spark, sf001).collect()[0][0]
    est = V.approx_distinct_cells(spark, sf001).collect()[0][0]
    assert abs(est - exact_cells) <= 0.03 * exact_cells
    counts = H.cell_counts(spark, sf001).toPandas()
    quant = V.approx_cell_count_quantiles(spark, sf001).toPandas()
    assert list(quant.q) == [0.5, 0.9, 0.99, 0.999]
    for q, v in zip(quant.q, quant.cnt_at_q):
        assert v in set(counts.cnt)
        share = (counts.cnt <= v).mean()
        assert q - 0.01 <= share <= q + 0.01 or (counts.cnt < v).mean() <= q + 0.01
    p = counts.cnt.sum()
    heavy = V.approx_heavy_cells(spark, sf001).toPandas()
    got = {(r.x, r.y, r.z): r.est_cnt for r in heavy.itertuples()}
    for r in counts.itertuples():
        if r.cnt >= 0.001 * p:
            assert abs(got[(r.x, r.y, r.z)] - r.cnt) <= 0.0005 * p
        if r.cnt < 0.0005 * p:
            assert (r.x, r.y, r.z) not in got
