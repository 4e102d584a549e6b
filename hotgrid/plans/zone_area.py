"""How much ground the zone lists cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.covered_area import covered_area
from hotgrid.operators.range_join import parse_zones
from hotgrid.session import materialize
from hotgrid.sources.tables import read_table

BOUNDS = ["min_x", "min_y", "max_x", "max_y"]


def zone_cover_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """(zone_set, zones, total_area, covered_area) in square degrees per zone list, and for all zones in a row without zone_set."""
    zones = parse_zones(read_table(spark, data_dir, "zone_boxes"), keep=("zone_set",))
    lists = zones.withColumn("zone_set", F.explode(F.array_distinct(F.array("zone_set", F.lit(None)))))
    boxes = materialize(lists.groupBy("zone_set", *BOUNDS).agg(F.count(F.lit(1)).alias("n")))
    area = (F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))
    totals = boxes.groupBy("zone_set").agg(F.sum("n").alias("zones"), F.sum(F.col("n") * area).alias("total_area"))
    totals = materialize(totals.withColumn("part", F.monotonically_increasing_id()))
    named = boxes.where((F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))).alias("b").join(
        totals.alias("t"), F.col("b.zone_set").eqNullSafe(F.col("t.zone_set"))).select("part", *BOUNDS)
    # Rounding must not make the covered area larger than the sum of all areas.
    covered = F.least(F.coalesce("area", F.lit(0.0)), "total_area")
    return totals.join(covered_area(named), "part", "left").select("zone_set", "zones", "total_area", covered.alias("covered_area"))
