"""Changes of the hot-cell list, against reference SQL and by replaying them."""

import duckdb
from pyspark.sql import functions as F

from hotgrid.plans import list_changes as L
from hotgrid.plans.hot_cells import hot_cell_ranking
from tests.helpers import assert_same


def test_equals_sql(spark, sf0001, scratch):
    trips = spark.read.parquet(f"{sf0001}/trip_points.parquet")
    first = trips.where(F.col("ingest_ts") < "2009-01-16")
    first.write.parquet(f"{scratch}/trip_points.parquet")
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW trip_points AS SELECT * FROM '{scratch}/trip_points.parquet/*.parquet'")
    assert_same(L.hot_list_changes(spark, scratch), duck.execute(L.HOT_LIST_CHANGES_SQL).fetchdf())


def test_replaying_gives_the_ranking(spark, sf0001):
    listed = {}
    changes = L.hot_list_changes(spark, sf0001).collect()
    for r in sorted(changes, key=lambda r: (r.list_date, r.change == "entered")):
        if r.change == "entered":
            assert (r.x, r.y, r.z) not in listed
            listed[r.x, r.y, r.z] = r.list_rank
        else:
            del listed[r.x, r.y, r.z]
    final = hot_cell_ranking(spark.read.parquet(f"{sf0001}/trip_points.parquet"))
    assert set(listed) == {(r.x, r.y, r.z) for r in final.collect()}


def test_no_rows(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/trip_points.parquet").limit(0).write.parquet(f"{scratch}/trip_points.parquet")
    assert L.hot_list_changes(spark, scratch).collect() == []
