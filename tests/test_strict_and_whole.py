"""Strict fields, late landing files, long chains and empty tables give whole results."""

import datetime

from pyspark.sql import functions as F
from hotgrid.operators.components import connected_components
from hotgrid.plans import hot_cells
from hotgrid.sources.tables import TRIP_SCHEMA


def trips(spark, rows):
    """Made-up trips of (source_file, ingest hour, pickup_time, pickup_point)."""
    day = datetime.datetime(2009, 1, 10)
    data = [(f, day + datetime.timedelta(hours=h), t, p) for f, h, t, p in rows]
    frame = spark.createDataFrame(data, "source_file string, ingest_ts timestamp, pickup_time string, pickup_point string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA if f.name not in frame.columns]
    return frame.select("*", *missing).select(*[f.name for f in TRIP_SCHEMA])


def test_chain_is_one_component(spark):
    nodes = spark.range(60).withColumnRenamed("id", "node")
    edges = spark.range(59).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.label for r in connected_components(nodes, edges).collect()} == {0}


def test_moments_of_an_empty_table(spark, scratch):
    trips(spark, []).write.parquet(f"{scratch}/trip_points.parquet")
    row = hot_cells.grid_moments(spark, scratch).first()
    assert (row["total"], row["mean"], row["stddev"]) == (0, 0.0, 0.0)
