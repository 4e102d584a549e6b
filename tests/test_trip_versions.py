"""Trip history, against reference SQL and on corrections made up for the test."""

import datetime

from hotgrid.plans import trip_versions as V
from hotgrid.plans.cleaning import apply_trip_fixes
from hotgrid.sources.tables import TRIP_SCHEMA
from tests.helpers import assert_same, rows


def test_equals_sql_and_the_clean_table(spark, sf001, duck001, scratch):
    got = V.trip_history(spark, sf001, f"{scratch}/history")
    assert_same(got, duck001.execute(V.TRIP_HISTORY_SQL).fetchdf())
    fields = ["trip_id", *V.FIELDS]
    current = rows(got.where("valid_to IS NULL").select(*fields).toPandas())
    assert current == rows(apply_trip_fixes(spark, sf001).select(*fields).toPandas())
    before = rows(got.toPandas())
    assert rows(V.trip_history(spark, sf001, f"{scratch}/history").toPandas()) == before


def test_one_version_per_instant_and_nothing_after_a_delete(spark):
    at = lambda hour: datetime.datetime(2009, 1, 5, hour)
    empty = {f.name: None for f in TRIP_SCHEMA.fields}
    trips = [empty | {"trip_id": i, "ingest_ts": at(10), "source_file": "f", "pickup_time": "a", "fare_amount": 1.0} for i in range(1, 6)]
    fixes = [
        # (fix, trip, time, action, pickup_time, fare)
        (1, 1, at(8), "update", "b", None), (2, 1, at(12), "update", "b", 1.0), (3, 1, at(13), "update", None, 2.0), (4, 1, at(13), "update", None, 1.0),
        (5, 2, at(9), "delete", None, None), (6, 2, at(11), "update", "c", None),
        (7, 3, at(11), "update", "c", None), (8, 3, at(12), "delete", None, None), (9, 3, at(13), "update", "d", None),
        (10, 4, at(11), "update", "c", None), (11, 4, at(11), "delete", None, None),
        (12, 9, at(11), "update", "c", None),
    ]
    fixes = [(f, t, ts, action, time, None, fare) for f, t, ts, action, time, fare in fixes]
    schema = "fix_id long, trip_id long, fix_ts timestamp, action string, pickup_time string, pickup_point string, fare_amount double"
    got = V.versions(spark.createDataFrame(trips, TRIP_SCHEMA), spark.createDataFrame(fixes, schema))
    seen = sorted((r.trip_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.pickup_time, r.fare_amount) for r in got.collect())
    assert seen == [(1, 10, None, "b", 1.0), (3, 10, 11, "a", 1.0), (3, 11, 12, "c", 1.0), (4, 10, 11, "a", 1.0), (5, 10, None, "a", 1.0)]
