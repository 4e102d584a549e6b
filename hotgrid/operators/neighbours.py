"""Box neighbourhoods of occupied cells without a pairwise comparison.

Two cells are neighbours when they differ by at most ``radius`` on every axis (a
Chebyshev box, the cell itself included). Instead of testing all pairs of cells,
each occupied cell is expanded by the (2r+1)^d literal offsets to the cells it is a
neighbour *of*, and the expanded rows are aggregated per target cell: the number of
rows is the number of occupied neighbours (W) and their summed value is L. A target
receives a zero-offset row exactly when it is occupied itself, which restricts the
result to occupied cells without a join. The work is (2r+1)^d rows per occupied cell,
linear in the number of cells, with a single shuffle and map-side partial sums.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES_3D = ("x", "y", "z")


def offsets(n_axes: int, radius: int) -> list[tuple[int, ...]]:
    return list(itertools.product(range(-radius, radius + 1), repeat=n_axes))


def _offset_array(n_axes: int, radius: int) -> Column:
    """Literal array of structs (d0, d1, ..., ring): one per offset of the box."""
    return F.array(
        *[
            F.struct(
                *[F.lit(d).alias(f"d{i}") for i, d in enumerate(off)],
                F.lit(max((abs(d) for d in off), default=0)).alias("ring"),
            )
            for off in offsets(n_axes, radius)
        ]
    )


def expand_to_neighbours(
    counts: DataFrame, axes: tuple[str, ...] = AXES_3D, keys: tuple[str, ...] = (), radius: int = 1, value: str = "cnt"
) -> DataFrame:
    """One row per (occupied source cell, target cell within ``radius``).

    Output: keys..., target axes, v (the source value) and ring (the Chebyshev
    distance between source and target, 0 for the cell itself).
    """
    exploded = counts.select(*keys, *axes, F.col(value).alias("v"), F.inline(_offset_array(len(axes), radius)))
    return exploded.select(
        *keys,
        *[(F.col(a) + F.col(f"d{i}")).alias(a) for i, a in enumerate(axes)],
        "v",
        "ring",
    )


def neighbourhood_sums(
    counts: DataFrame, axes: tuple[str, ...] = AXES_3D, keys: tuple[str, ...] = (), radius: int = 1, value: str = "cnt"
) -> DataFrame:
    """Per occupied cell: w = occupied cells within ``radius`` (itself included),
    l = their summed value and own = the cell's own value.
    Columns: keys..., axes..., w, l, own."""
    expanded = expand_to_neighbours(counts, axes, keys, radius, value)
    return (
        expanded.groupBy(*keys, *axes)
        .agg(
            F.count(F.lit(1)).alias("w"),
            F.sum("v").cast("long").alias("l"),
            F.max((F.col("ring") == 0).cast("int")).alias("occupied"),
            F.max(F.when(F.col("ring") == 0, F.col("v"))).alias("own"),
        )
        .where(F.col("occupied") == 1)
        .drop("occupied")
    )


def multi_band_sums(
    counts: DataFrame, radii: tuple[int, ...] = (1, 2, 3), axes: tuple[str, ...] = AXES_3D,
    keys: tuple[str, ...] = (), value: str = "cnt",
) -> DataFrame:
    """w and l for several radii from one expansion with the largest radius.

    Columns: keys..., axes..., radius, w, l - one row per (occupied cell, radius).
    """
    expanded = expand_to_neighbours(counts, axes, keys, max(radii), value)
    aggs = [F.max((F.col("ring") == 0).cast("int")).alias("occupied")]
    for r in radii:
        inside = F.col("ring") <= r
        aggs.append(F.count(F.when(inside, F.lit(1))).alias(f"w{r}"))
        aggs.append(F.coalesce(F.sum(F.when(inside, F.col("v"))), F.lit(0)).cast("long").alias(f"l{r}"))
    sums = expanded.groupBy(*keys, *axes).agg(*aggs).where(F.col("occupied") == 1)
    per_radius = F.array(
        *[F.struct(F.lit(r).alias("radius"), F.col(f"w{r}").alias("w"), F.col(f"l{r}").alias("l")) for r in radii]
    )
    return sums.select(*keys, *axes, F.inline(per_radius))


def neighbour_pairs(
    counts: DataFrame, axes: tuple[str, ...] = AXES_3D, radius: int = 1, value: str = "cnt"
) -> DataFrame:
    """Band self-join of occupied cells as an equi-join on shifted coordinates.

    Output: axes..., n<axes>..., n<value> - one row per ordered pair of occupied
    cells within ``radius`` on every axis, the cell itself included.
    """
    shifted = counts.select(*axes, F.inline(_offset_array(len(axes), radius))).select(
        *axes, *[(F.col(a) + F.col(f"d{i}")).alias(f"n{a}") for i, a in enumerate(axes)]
    )
    other = counts.select(*[F.col(a).alias(f"n{a}") for a in axes], F.col(value).alias(f"n{value}"))
    return shifted.join(other, [f"n{a}" for a in axes], "inner").select(
        *axes, *[f"n{a}" for a in axes], f"n{value}"
    )
