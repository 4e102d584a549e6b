"""Grid specification and cell-coordinate expressions.

A space-time cell is an integer triple (x, y, z): x and y are longitude and latitude
buckets of ``step`` degrees, z a time bucket (day of month by default). Buckets use
IEEE double division floored toward minus infinity, so 40.51 / 0.01 lands in 4050,
not 4051 - the division is never replaced by a multiplication or a decimal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """Bounds of a study grid. The defaults are the standard hot-cell study area:
    longitude -74.50 .. -73.70, latitude 40.50 .. 40.90, 0.01 degree cells and days
    1 .. 31 of the month (81 x 41 x 31 = 102951 cells)."""

    min_lon: float = -74.50
    min_lat: float = 40.50
    max_lon: float = -73.70
    max_lat: float = 40.90
    step: float = 0.01
    first_t: int = 1
    last_t: int = 31

    @property
    def min_x(self) -> int:
        return round(self.min_lon / self.step)

    @property
    def max_x(self) -> int:
        return round(self.max_lon / self.step)

    @property
    def min_y(self) -> int:
        return round(self.min_lat / self.step)

    @property
    def max_y(self) -> int:
        return round(self.max_lat / self.step)

    @property
    def n_x(self) -> int:
        return self.max_x - self.min_x + 1

    @property
    def n_y(self) -> int:
        return self.max_y - self.min_y + 1

    @property
    def n_t(self) -> int:
        return self.last_t - self.first_t + 1

    @property
    def n_cells(self) -> int:
        """Number of cells of the study grid, computed from rounded integer bounds."""
        return self.n_x * self.n_y * self.n_t

    def with_time_axis(self, first_t: int, last_t: int) -> "GridSpec":
        return GridSpec(self.min_lon, self.min_lat, self.max_lon, self.max_lat, self.step, first_t, last_t)


STUDY_AREA = GridSpec()
# Time axes other than day of month: day of year (1..366) and hour of day (0..23).
DAY_OF_YEAR_AREA = STUDY_AREA.with_time_axis(1, 366)
HOUR_OF_DAY_AREA = STUDY_AREA.with_time_axis(0, 23)


def bucket(value: Column | str, step: float | Column = STUDY_AREA.step) -> Column:
    """floor(value / step) as int; null for null input or an out-of-range bucket."""
    v = F.col(value) if isinstance(value, str) else value
    s = step if isinstance(step, Column) else F.lit(float(step))
    return F.floor(v / s).try_cast("int")


def cell_x(lon: Column | str, step: float | Column = STUDY_AREA.step) -> Column:
    return bucket(lon, step)


def cell_y(lat: Column | str, step: float | Column = STUDY_AREA.step) -> Column:
    return bucket(lat, step)


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(ts)


def day_of_year(ts: Column | str) -> Column:
    return F.dayofyear(ts)


def in_grid(grid: GridSpec = STUDY_AREA, x: str = "x", y: str = "y", z: str | None = "z") -> Column:
    """True when a cell lies inside the grid's integer bounds."""
    cond = F.col(x).between(grid.min_x, grid.max_x) & F.col(y).between(grid.min_y, grid.max_y)
    if z is not None:
        cond = cond & F.col(z).between(grid.first_t, grid.last_t)
    return cond
