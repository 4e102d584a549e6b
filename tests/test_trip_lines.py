"""Trip text by column positions: cells, quarantine, reordered columns, wrong positions."""

import pytest

from hotgrid.plans.trip_lines import load_trip_lines

# lines made up for the test
LINES = [
    "a;2009-01-15 18:30:00;b;c;d;(-73.985,40.755)",
    'b;2009-01-15 18:30:00;"x;y";c;d;(-73.985,40.755);more',
    'c;2009-01-15 18:30:00;b;c;d;"(-73.985;40.755)"',
    "d;2009-02-30 10:00:00;b;c;d;(-73.985,40.755)",
    "e;2009-01-15 18:30:00",
    "",
]


def test_positions(spark, scratch):
    spark.createDataFrame([(t,) for t in LINES], "value string").write.text(f"{scratch}/in")
    got = load_trip_lines(spark, f"{scratch}/in", f"{scratch}/out").orderBy("record").collect()
    assert [(r.record, r.x, r.y, r.z) for r in got] == [("a", -7399, 4075, 15), ("b", -7399, 4075, 15)]
    bad = {r.line: r.reason for r in spark.read.parquet(f"{scratch}/out_quarantine").collect()}
    assert bad == {LINES[2]: "point:malformed", LINES[3]: "time:bad_date", LINES[4]: "point:null", "": "point:null"}
    with pytest.raises(ValueError):
        load_trip_lines(spark, f"{scratch}/in", f"{scratch}/none", point_position=9)


def test_reordered_columns(spark, scratch):
    spark.createDataFrame([("(-73.985,40.755);a;2009-01-15 18:30:00",)], "value string").write.text(f"{scratch}/in")
    got = load_trip_lines(spark, f"{scratch}/in", f"{scratch}/out", time_position=2, point_position=0).first()
    assert (got.x, got.y, got.z, got.record) == (-7399, 4075, 15, "(-73.985,40.755)")
