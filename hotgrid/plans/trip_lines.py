"""Load headerless trip text whose columns are known by position only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions import parsing as P
from hotgrid.operators import cells as C

QUOTED = '"(?:[^"]|"")*"'


def n_fields(line: Column | str) -> Column:
    """Number of ';'-separated fields; a separator within quotes doesn't count."""
    return F.size(F.split(F.regexp_replace(line, QUOTED, ""), ";"))


def load_trip_lines(
    spark: SparkSession, path: str, table_path: str, time_position: int = 1, point_position: int = 5
) -> DataFrame:
    """Pickups with their cells from ';'-separated lines, by the positions (from 0) of time and point.

    Writes one row per line with a well-formed point and time to ``table_path``, where
    ``record`` is the line's first field, and all other lines with a reason to
    ``<table_path>_quarantine``. Fails if there are lines, but none reaches both positions,
    since the positions are then wrong.
    """
    last = max(time_position, point_position)
    lines = spark.read.text(path, lineSep="\n")
    if not lines.isEmpty() and lines.where(n_fields("value") > last).isEmpty():
        raise ValueError(f"no line of {path} has a field at position {last}")
    schema = ", ".join(f"f{k} string" for k in range(last + 1))
    parsed = lines.select("value", F.from_csv("value", schema, {"sep": ";", "escape": '"'}).alias("fields")).select(
        F.col("value").alias("line"),
        F.col("fields.f0").alias("record"),
        F.col(f"fields.f{time_position}").alias("time_text"),
        F.col(f"fields.f{point_position}").alias("point_text"),
    )
    pickups = C.with_cells(C.valid_pickups(parsed, "point_text", "time_text", keep=("record",)))
    pickups.select("record", F.col("ts").alias("pickup_time"), "lon", "lat", "x", "y", "z").write.mode(
        "overwrite"
    ).parquet(table_path)
    point, time = P.point_reason("point_text"), P.time_reason("time_text")
    reason = F.when(point != "ok", F.concat(F.lit("point:"), point)).otherwise(F.concat(F.lit("time:"), time))
    parsed.where((point != "ok") | (time != "ok")).select("line", reason.alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{table_path}_quarantine")
    return spark.read.parquet(table_path)
