"""Deduplication, fix merges, loads and landing-file monitoring."""

import datetime

import pytest
from pyspark.sql import functions as F

from hotgrid.plans import cleaning as CL
from tests.helpers import assert_same, rows


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (CL.dedupe_trips, CL.DEDUPE_TRIPS_SQL, False),
        (CL.hot_cells_on_clean_trips, CL.HOT_CELLS_ON_CLEAN_TRIPS_SQL, True),
        (CL.hot_zones_on_clean_trips, CL.HOT_ZONES_ON_CLEAN_TRIPS_SQL, True),
        (CL.landing_file_summary, CL.LANDING_FILE_SUMMARY_SQL, False),
    ],
)
def test_cleaning_jobs_match_sql(spark, sf001, duck001, job, sql, ordered):
    assert_same(job(spark, sf001), duck001.execute(sql).fetchdf(), ordered=ordered)


def test_apply_trip_fixes_writes_table_and_is_idempotent(spark, sf001, duck001, scratch):
    got = CL.apply_trip_fixes(spark, sf001, table_path=f"{scratch}/clean")
    assert_same(got, duck001.execute(CL.APPLY_TRIP_FIXES_SQL).fetchdf())
    fixes = spark.read.parquet(f"{sf001}/trip_fixes.parquet")
    again = CL.apply_fixes(got, fixes)
    assert rows(again.toPandas()) == rows(got.toPandas())
    unknown = spark.read.parquet(f"{scratch}/clean_unknown_fixes").count()
    trips = spark.read.parquet(f"{sf001}/trip_points.parquet").select("trip_id").distinct()
    assert unknown == fixes.join(trips, "trip_id", "left_anti").count()


def test_load_trip_points_splits_rows(spark, sf001, duck001, scratch):
    got = CL.load_trip_points(spark, sf001, table_path=f"{scratch}/typed")
    assert_same(got, duck001.execute(CL.LOAD_TRIP_POINTS_SQL).fetchdf())
    quarantined = spark.read.parquet(f"{scratch}/typed_quarantine")
    total = spark.read.parquet(f"{sf001}/trip_points.parquet").count()
    assert got.count() + quarantined.count() == total
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_load_zone_boxes_from_text_lines(spark, scratch):
    path = f"{scratch}/zones.tsv"
    lines = ["-73.99,40.75,-73.97,40.77", "-73.97,40.77,-73.99,40.75", "-73.99,40.75,-73.97,40.77",
             " 1, 2, 3, 4", "0,0,2", "a,b,c,d", "NaN,1,2,3", ""]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    typed = CL.load_zones(spark, path, f"{scratch}/zones_typed")
    got = sorted(rows(typed.select("rectangle", "min_x", "max_y").toPandas()))
    assert got == sorted([("-73.99,40.75,-73.97,40.77", -73.99, 40.77)] * 2
                         + [("-73.97,40.77,-73.99,40.75", -73.99, 40.77), (" 1, 2, 3, 4", 1.0, 4.0)])
    q = spark.read.parquet(f"{scratch}/zones_typed_quarantine")
    assert q.count() + typed.count() == spark.read.text(path).count()


def test_fix_order_and_delete(spark):
    ts = datetime.datetime(2009, 3, 1, 12, 0, 0)
    trips = spark.createDataFrame(
        [(1, "2009-01-01 10:00:00", "(1,1)", 5.0), (2, "2009-01-02 10:00:00", "(2,2)", 6.0),
         (3, "2009-01-03 10:00:00", "(3,3)", 7.0)],
        "trip_id long, pickup_time string, pickup_point string, fare_amount double",
    )
    fixes = spark.createDataFrame(
        [
            (10, 1, ts, "update", None, "(9,9)", None),
            (11, 1, ts, "update", "2009-01-05 00:00:00", "(8,8)", 1.0),  # same fix_ts: higher fix_id wins
            (12, 2, ts, "delete", None, None, None),
            (13, 2, ts + datetime.timedelta(days=1), "update", None, "(7,7)", 2.0),  # after delete: ignored
            (14, 4, ts, "update", None, "(6,6)", None),  # unknown trip
        ],
        "fix_id long, trip_id long, fix_ts timestamp, action string, pickup_time string, pickup_point string, fare_amount double",
    )
    got = rows(CL.apply_fixes(trips, fixes).toPandas())
    assert got == [(1, "2009-01-05 00:00:00", "(8,8)", 1.0), (3, "2009-01-03 10:00:00", "(3,3)", 7.0)]
    assert CL.unknown_fixes(trips, fixes).count() == 1
