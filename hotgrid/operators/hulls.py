"""Convex hulls of many groups of positions at once.

Only the lowest and the highest position of a column (one px) can be corners, and Spark
finds these before it shuffles. Hulls of blocks of columns follow, and the hull of a group
is that of its blocks' corners, so no task holds all positions of a large group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMNS = 8192


def hull(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners counter-clockwise from the westernmost, then southernmost; none on a straight line between others."""
    places = sorted(set(places))
    if len(places) < 3:
        return places

    def side(ordered):
        out = []
        for x, y in ordered:
            while len(out) > 1 and (out[-1][0] - out[-2][0]) * (y - out[-2][1]) <= (out[-1][1] - out[-2][1]) * (x - out[-2][0]):
                out.pop()
            out.append((x, y))
        return out[:-1]

    return side(places) + side(places[::-1])


def column_ends(places: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., px, low, high): the lowest and the highest position of each column."""
    return places.groupBy(*keys, "px").agg(F.min("py").alias("low"), F.max("py").alias("high"))


def convex_hulls(ends: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., corner, corner_x, corner_y) from rows of (keys..., px, low, high); corners count from 1."""
    names = [*keys, "corner", "corner_x", "corner_y"]
    types = dict(ends.dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), "corner int, corner_x long, corner_y long"])

    def corners(group: pd.DataFrame) -> pd.DataFrame:
        px = group["px"].tolist()
        found = hull([*zip(px, group["low"].tolist()), *zip(px, group["high"].tolist())])
        first = group[keys].iloc[0].tolist()
        return pd.DataFrame([(*first, i + 1, x, y) for i, (x, y) in enumerate(found)], columns=names)

    blocks = ends.withColumn("block", F.expr(f"px div {BLOCK_COLUMNS}")).groupBy(*keys, "block").applyInPandas(corners, schema)
    rest = blocks.select(*keys, F.col("corner_x").alias("px"), F.col("corner_y").alias("low"), F.col("corner_y").alias("high"))
    return rest.groupBy(*keys).applyInPandas(corners, schema)
