"""Area that boxes cover together, places in several boxes counted once.

The plane is cut into vertical strips with equally many different box edges. Within a strip,
boxes with the same left and right ends shrink to the stretches that they cover together, so
boxes that pass through the whole strip hardly add to it. A line then sweeps each strip.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.ranking import global_rank

STRIP_EDGES = 10_000


def swept_area(left: np.ndarray, low: np.ndarray, right: np.ndarray, high: np.ndarray) -> float:
    """Area under the boxes: between two edges, the line's covered length doesn't change."""
    ys = np.unique(np.concatenate([low, high]))
    lengths, depth = np.diff(ys), np.zeros(len(ys) - 1, np.int64)
    first, last = np.searchsorted(ys, low), np.searchsorted(ys, high)
    edges = np.concatenate([left, right])
    area, before, covered = 0.0, 0.0, 0.0
    order = np.argsort(edges, kind="stable")
    xs, starts = np.unique(edges[order], return_index=True)
    for x, here in zip(xs.tolist(), np.split(order, starts[1:])):
        area += (x - before) * covered
        for e in here.tolist():
            box = e % len(left)
            depth[first[box] : last[box]] += 1 if e < len(left) else -1
        before, covered = x, float(lengths[depth > 0].sum())
    return area


def _strip_area(group: pd.DataFrame) -> pd.DataFrame:
    area = swept_area(*(group[c].to_numpy() for c in ("min_x", "min_y", "max_x", "max_y")))
    return pd.DataFrame({"part": group["part"].iloc[:1], "area": [area]})


def covered_area(boxes: DataFrame, strip_edges: int = STRIP_EDGES) -> DataFrame:
    """(part, area) from boxes (part, min_x, min_y, max_x, max_y) with width and height; ``part`` is a long."""
    edges = boxes.select("part", F.explode(F.array("min_x", "max_x")).alias("x")).distinct()
    ranked = global_rank(edges, [F.col("part"), F.col("x")]).select("part", "x", F.expr(f"rank div {strip_edges}").alias("strip"))
    starts = ranked.groupBy("part", "strip").agg(F.min("x").alias("start"))
    strips = starts.withColumn("end", F.lead("start").over(Window.partitionBy("part").orderBy("strip")))

    for end, name in (("min_x", "first"), ("max_x", "last")):
        boxes = boxes.join(ranked.select("part", F.col("x").alias(end), F.col("strip").alias(name)), ["part", end])
    cut = boxes.withColumn("strip", F.explode(F.sequence("first", "last"))).join(strips, ["part", "strip"]).select(
        "part", "strip", F.greatest("min_x", "start").alias("min_x"), F.least("max_x", "end").alias("max_x"), "min_y", "max_y").where("min_x < max_x")

    ends = ["part", "strip", "min_x", "max_x"]
    upward = Window.partitionBy(*ends).orderBy("min_y", "max_y")
    below = F.max("max_y").over(upward.rowsBetween(Window.unboundedPreceding, -1))
    apart = cut.withColumn("gap", F.coalesce(F.col("min_y") > below, F.lit(True)).cast("int"))
    stretches = apart.withColumn("run", F.sum("gap").over(upward.rowsBetween(Window.unboundedPreceding, 0)))
    merged = stretches.groupBy(*ends, "run").agg(F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))
    areas = merged.groupBy("part", "strip").applyInPandas(_strip_area, "part long, area double")
    return areas.groupBy("part").agg(F.sum("area").alias("area"))
