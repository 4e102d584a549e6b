"""Spatial range join of points with axis-aligned rectangles (closed boxes).

Spark has no range join, and a join on a containment predicate alone plans as a
nested loop over all (point, zone) pairs. Here the plane is cut into square buckets;
each zone is expanded to the buckets it overlaps and each point gets the one bucket
it falls in, so the join becomes an equi-join on (level, bx, by) followed by the exact
containment test. A point has exactly one bucket per level and a zone lives on
exactly one level, so every matching pair is produced exactly once - no distinct.

Zones of very different sizes are handled with a pyramid of buckets: 16 x 16 buckets of
one level make one of the next, up to a level whose few buckets hold every finite number.
A zone goes to the finest level where it overlaps at most ``max_fanout`` buckets, which
bounds the expansion of large zones. Points are keyed on every level that holds zones
(a handful of levels at most).

Spark picks a broadcast or a shuffle by the size of the zone side; when both sides are
shuffled on the bucket key, AQE splits buckets that hold a large share of the points (dense clusters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.parsing import rectangle_bounds, rectangle_ok

#: A bucket's number loses so many bits from level to level.
LEVEL_BITS = 4
MAX_LEVEL = 15
DEFAULT_BUCKET_DEG = 0.01
DEFAULT_MAX_FANOUT = 64


def parse_zones(zones: DataFrame, text_col: str = "rect_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed zone lines as (rectangle, min_x, min_y, max_x, max_y, keep...)."""
    b = rectangle_bounds(text_col)
    return zones.where(rectangle_ok(text_col)).select(
        F.col(text_col).alias("rectangle"), *[b[k].alias(k) for k in ("min_x", "min_y", "max_x", "max_y")], *keep
    )


def bucket_number(value: Column | str, bucket_deg: float, level: int = 0) -> Column:
    """Number of the bucket of a coordinate: never falls as the coordinate grows, whatever its size."""
    value = F.col(value) if isinstance(value, str) else value
    return F.shiftright(F.floor(value / F.lit(bucket_deg)), LEVEL_BITS * level)


def bucket_zones(zones: DataFrame, bucket_deg: float = DEFAULT_BUCKET_DEG, max_fanout: int = DEFAULT_MAX_FANOUT) -> DataFrame:
    """Zone rows (with bounds) expanded to (zone columns..., level, bx, by)."""

    def fanout(level: int) -> Column:
        n = [bucket_number(f"max_{c}", bucket_deg, level).cast("double") - bucket_number(f"min_{c}", bucket_deg, level) + 1 for c in "xy"]
        return n[0] * n[1]

    level = F.lit(MAX_LEVEL)
    for lvl in reversed(range(MAX_LEVEL)):
        level = F.when(fanout(lvl) <= max_fanout, F.lit(lvl)).otherwise(level)
    bits = F.col("level") * LEVEL_BITS
    number = lambda bound: F.call_function("shiftright", bucket_number(bound, bucket_deg), bits)
    return (
        zones.withColumn("level", level)
        .withColumn("bx", F.explode(F.sequence(number("min_x"), number("max_x"))))
        .withColumn("by", F.explode(F.sequence(number("min_y"), number("max_y"))))
    )


def _point_keys(levels: list[int], bucket_deg: float, lon: str, lat: str) -> Column:
    return F.array(
        *[
            F.struct(F.lit(lvl).alias("level"), bucket_number(lon, bucket_deg, lvl).alias("bx"), bucket_number(lat, bucket_deg, lvl).alias("by"))
            for lvl in levels
        ]
    )


def contains(lon: str = "lon", lat: str = "lat") -> Column:
    """Closed containment: edges and corners are inside."""
    return (
        (F.col(lon) >= F.col("min_x")) & (F.col(lon) <= F.col("max_x"))
        & (F.col(lat) >= F.col("min_y")) & (F.col(lat) <= F.col("max_y"))
    )


def points_in_zones(
    points: DataFrame,
    zones: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    bucket_deg: float = DEFAULT_BUCKET_DEG,
    max_fanout: int = DEFAULT_MAX_FANOUT,
) -> DataFrame:
    """All (point, zone) pairs with the point inside the zone's closed box.

    ``points`` holds lon/lat doubles (non-null); ``zones`` holds rectangle bounds
    from ``parse_zones``. Output: the point columns followed by the zone columns
    (bounds dropped). Many-to-many: repeated points and zones give repeated pairs.
    """
    keyed_zones = bucket_zones(zones, bucket_deg, max_fanout)
    levels = sorted(r[0] for r in keyed_zones.select("level").distinct().collect())
    if not levels:
        levels = [0]
    keyed_points = points.withColumn("_k", F.explode(_point_keys(levels, bucket_deg, lon, lat))).select(
        "*", F.col("_k.level").alias("level"), F.col("_k.bx").alias("bx"), F.col("_k.by").alias("by")
    ).drop("_k")
    joined = keyed_points.join(keyed_zones, ["level", "bx", "by"], "inner").where(contains(lon, lat))
    return joined.drop("level", "bx", "by", "min_x", "min_y", "max_x", "max_y")


def points_in_zones_nested_loop(points: DataFrame, zones: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """The same pairs by a plain theta join; for checking the bucketed join on small inputs."""
    return points.join(zones, contains(lon, lat), "inner").drop("min_x", "min_y", "max_x", "max_y")
