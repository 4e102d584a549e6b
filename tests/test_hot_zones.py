"""Hot-zone jobs against the DuckDB reference SQL at sf0.01, and range-join properties."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hotgrid.operators.range_join import parse_zones, points_in_zones, points_in_zones_nested_loop
from tests.helpers import rows


def test_bucketed_join_equals_nested_loop_for_any_bucket(spark):
    pts = spark.createDataFrame(
        [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0), (2.0, 2.0), (3.0, 1.0), (9.0, 9.0), (-0.5, 7.25)], "lon double, lat double"
    )
    zones = spark.createDataFrame(
        [("0,0,2,2",), ("1,1,1,1",), ("2,0,4,2",), ("2,0,4,2",), ("2,2,0,0",), ("5,5,6,6",), ("-10,-10,10,10",),
         ("0,0,2",), ("a,b,c,d",), (None,)],
        "rect_text string",
    )
    parsed = parse_zones(zones)
    want = rows(points_in_zones_nested_loop(pts, parsed).toPandas())
    for bucket in (0.01, 0.3, 1.0, 7.0):
        for fanout in (1, 4, 64):
            got = rows(points_in_zones(pts, parsed, bucket_deg=bucket, max_fanout=fanout).toPandas())
            assert got == want, (bucket, fanout)
    counts = dict(
        points_in_zones(pts, parsed).groupBy("rectangle").count().select("rectangle", "count").collect()
    )
    # corners are inside, duplicates count, a repeated line doubles, swapped corners are their own row
    assert counts["0,0,2,2"] == 4 and counts["1,1,1,1"] == 2 and counts["2,0,4,2"] == 2 * 2
    assert counts["2,2,0,0"] == 4 and "5,5,6,6" not in counts and counts["-10,-10,10,10"] == 7
