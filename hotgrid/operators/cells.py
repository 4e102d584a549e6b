"""Trip rows to space-time cells, cell counts and grid moments.

Heavy work (one pass over the trips) ends in a partial + final hash aggregation per
cell, so the volume after the first shuffle depends on the number of occupied cells,
not on the number of trips. Hot cells holding a large share of the rows are absorbed
by the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions import parsing as P
from hotgrid.functions.cells import STUDY_AREA, GridSpec, bucket


def parse_pickups(trips: DataFrame, point_col: str = "pickup_point", time_col: str = "pickup_time") -> DataFrame:
    """Add lon, lat, ts and their statuses for one (point, time) pair of text columns."""
    return trips.select(
        "*",
        P.point_lon(point_col).alias("lon"),
        P.point_lat(point_col).alias("lat"),
        P.parse_time(time_col).alias("ts"),
    )


def valid_pickups(
    trips: DataFrame,
    point_col: str = "pickup_point",
    time_col: str = "pickup_time",
    keep: tuple[str, ...] = ("trip_id",),
) -> DataFrame:
    """Rows whose point and time are both well formed, as (keep..., lon, lat, ts).

    Repeated rows are kept. Only the named columns are read from the source.
    """
    lon = P.point_lon(point_col)
    lat = P.point_lat(point_col)
    ts = P.parse_time(time_col)
    return (
        trips.select(*keep, lon.alias("lon"), lat.alias("lat"), ts.alias("ts"))
        .where(F.col("lon").isNotNull() & F.col("ts").isNotNull())
    )


def valid_points(trips: DataFrame, point_col: str = "pickup_point", keep: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Rows whose point is well formed, as (keep..., lon, lat)."""
    return trips.select(
        *keep, P.point_lon(point_col).alias("lon"), P.point_lat(point_col).alias("lat")
    ).where(F.col("lon").isNotNull())


def with_cells(
    pickups: DataFrame,
    step: float | Column = STUDY_AREA.step,
    time_axis: str = "day_of_month",
    ts_col: str = "ts",
) -> DataFrame:
    """Add x, y and z to rows holding lon, lat and a wall-clock timestamp."""
    axes = {
        "day_of_month": F.dayofmonth(ts_col),
        "day_of_year": F.dayofyear(ts_col),
        "hour": F.hour(ts_col),
    }
    return pickups.withColumns(
        {"x": bucket("lon", step), "y": bucket("lat", step), "z": axes[time_axis].cast("int")}
    )


def assign_cells(trips: DataFrame, time_axis: str = "day_of_month", keep: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """(keep..., x, y, z) for every trip row with a well-formed pickup point and time."""
    return with_cells(valid_pickups(trips, keep=keep), time_axis=time_axis).select(*keep, "x", "y", "z")


def cell_counts(cells: DataFrame, keys: tuple[str, ...] = (), axes: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """cnt = rows per occupied cell (per group of ``keys``)."""
    return cells.groupBy(*keys, *axes).agg(F.count(F.lit(1)).alias("cnt"))


def cell_values(
    cells: DataFrame, value: Column, keys: tuple[str, ...] = (), axes: tuple[str, ...] = ("x", "y", "z")
) -> DataFrame:
    """cnt = sum of ``value`` per occupied cell; a cell with rows is occupied even at 0."""
    return cells.groupBy(*keys, *axes).agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("cnt"))


def grid_moments(counts: DataFrame, n_cells: int | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean and population deviation of cnt over all ``n_cells`` grid cells.

    Empty cells count as zero, so the sums run over occupied cells only and are
    divided by the grid size. cnt and cnt^2 are summed exactly (decimal), so the
    result does not depend on partitioning. stddev is null unless the variance is
    positive; occupied cells outside the grid still enter the sums.
    """
    cnt = F.col("cnt").cast("decimal(38,0)")
    agg = counts.groupBy(*keys).agg(
        F.sum("cnt").cast("long").alias("total"),
        F.sum(cnt * cnt).cast("decimal(38,0)").alias("sum_sq"),
    )
    return moments_of_totals(agg, n_cells, keys)


def moments_of_totals(totals: DataFrame, n_cells: int | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """The moments from ``total`` and ``sum_sq``, the sums of cnt and of its square."""
    n = n_cells if isinstance(n_cells, Column) else F.lit(int(n_cells))
    n_d = n.cast("double")
    mean = F.col("total").cast("double") / n_d
    variance = F.col("sum_sq").cast("double") / n_d - mean * mean
    return totals.select(
        *keys,
        n.cast("long").alias("n_cells"),
        "total",
        "sum_sq",
        mean.alias("mean"),
        F.when(variance > 0, F.sqrt(variance)).alias("stddev"),
        variance.alias("variance"),
    )
