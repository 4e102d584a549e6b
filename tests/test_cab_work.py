"""Shifts and busiest moments, against reference SQL and on trips made up for the test."""

import datetime

import pytest

from hotgrid.plans import cab_work as W
from hotgrid.sources.tables import TRIP_SCHEMA
from tests.helpers import assert_same

CASES = [(W.cab_shifts, W.CAB_SHIFTS_SQL), (W.busiest_moments, W.BUSIEST_MOMENTS_SQL)]


@pytest.mark.parametrize("job, sql", CASES)
def test_equals_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001.execute(sql).fetchdf())


def write(spark, folder, trips):
    row = {f.name: None for f in TRIP_SCHEMA.fields} | {"source_file": "f", "ingest_ts": datetime.datetime(2009, 3, 1)}
    rows = [row | {"trip_id": i, "medallion": cab, "pickup_time": a, "dropoff_time": b} for i, (cab, a, b) in enumerate(trips)]
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(f"{folder}/trip_points.parquet")
    return folder


def test_trips_inside_others_and_over_midnight(spark, scratch):
    day = lambda d, t: f"2009-01-{d:02d} {t}"
    trips = [
        ("A", day(1, "08:00:00"), day(1, "20:00:00")), ("A", day(1, "09:00:00"), day(1, "09:10:00")),  # one inside the other
        ("A", day(2, "00:00:00"), day(2, "00:10:00")),  # exactly four idle hours
        ("A", day(2, "04:10:01"), day(2, "04:10:01")),  # a second more, and no length
        ("B", day(1, "23:59:00"), day(3, "00:01:00")), ("B", day(2, "12:00:00"), day(2, "12:00:10")), ("B", day(2, "x"), day(2, "13:00:00")),
        ("B", day(5, "10:00:00"), day(5, "09:00:00")), ("B", day(31, "23:00:00"), "2009-02-01 01:00:00"),
    ]
    folder = write(spark, scratch, trips)
    at = lambda d, h, m=0, s=0: datetime.datetime(2009, 1, d, h, m, s)
    assert sorted(tuple(r) for r in W.cab_shifts(spark, folder).collect()) == [
        ("A", at(1, 8), at(2, 0, 10), 3, 12 * 3600 + 600),
        ("A", at(2, 4, 10, 1), at(2, 4, 10, 1), 1, 0),
        ("B", at(1, 23, 59), at(3, 0, 1), 2, 24 * 3600 + 120),
        ("B", at(31, 23), datetime.datetime(2009, 2, 1, 1), 1, 7200),
    ]
    assert sorted(tuple(r) for r in W.busiest_moments(spark, folder).collect()) == [
        (datetime.date(2009, 1, 1), 2, at(1, 9), 600),
        (datetime.date(2009, 1, 2), 2, at(2, 0), 610),
        (datetime.date(2009, 1, 31), 1, at(31, 23), 3600),
    ]


def test_only_trips_without_length(spark, scratch):
    folder = write(spark, scratch, [("A", "2009-01-01 08:00:00", "2009-01-01 08:00:00")])
    assert [tuple(r)[1:] for r in W.busiest_moments(spark, folder).collect()] == [(0, datetime.datetime(2009, 1, 1), 86400)]


@pytest.mark.parametrize("job", [c[0] for c in CASES])
def test_no_rows(spark, scratch, job):
    assert job(spark, write(spark, scratch, [])).collect() == []
