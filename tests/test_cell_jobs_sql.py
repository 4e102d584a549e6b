"""Parsing and per-cell jobs against DuckDB reference SQL at sf0.01."""

import pytest

from hotgrid.plans import cell_variants as V
from hotgrid.plans import hot_cells as H
from tests.helpers import assert_same


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (H.parse_points, H.PARSE_POINTS_SQL, False),
        (H.parse_pickup_times, H.PARSE_PICKUP_TIMES_SQL, False),
        (H.assign_cells, H.ASSIGN_CELLS_SQL, False),
        (H.cell_day_of_year, H.CELL_DAY_OF_YEAR_SQL, False),
        (H.distinct_cells, H.DISTINCT_CELLS_SQL, False),
        (H.occupied_cell_count, H.OCCUPIED_CELL_COUNT_SQL, False),
        (H.grid_moments, H.GRID_MOMENTS_SQL, False),
        (H.cell_neighbor_pairs, H.CELL_NEIGHBOR_PAIRS_SQL, False),
        (H.cold_spot_cells, H.COLD_SPOT_CELLS_SQL, True),
        (H.significant_hot_cells, H.SIGNIFICANT_HOT_CELLS_SQL, False),
        (H.hot_cells_daily_top, H.HOT_CELLS_DAILY_TOP_SQL, False),
        (H.hot_spot_persistence, H.HOT_SPOT_PERSISTENCE_SQL, False),
        (V.trip_validation_report, V.TRIP_VALIDATION_REPORT_SQL, False),
    ],
)
def test_job_matches_sql(spark, sf001, duck001, job, sql, ordered):
    assert_same(job(spark, sf001), duck001.execute(sql).fetchdf(), ordered=ordered)


def test_neighborhood_sums_match(spark, sf001, duck001):
    got = H.neighborhood_sums(spark, sf001)
    assert_same(got, duck001.execute(H.NEIGHBORHOOD_SUMS_SQL).fetchdf())
