"""Outlines of hot-cell clusters for the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.functions.places import micro
from hotgrid.operators import cells as C
from hotgrid.operators.hulls import column_ends, convex_hulls
from hotgrid.plans.cell_outputs import hot_cell_clusters
from hotgrid.plans.hot_cells import trips_of

CLUSTER = ["cluster_x", "cluster_y", "cluster_z"]


def hot_cluster_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corners of the convex hull of each cluster's pickups, in millionths of a degree, counter-clockwise.

    Pickups shrink to the ends of each column of their cell before they meet the clusters.
    """
    clusters = hot_cell_clusters(spark, data_dir).select("x", "y", "z", *CLUSTER)
    pickups = C.with_cells(C.valid_pickups(trips_of(spark, data_dir), keep=()))
    ends = column_ends(pickups.select("x", "y", "z", micro("lon").alias("px"), micro("lat").alias("py")), ["x", "y", "z"])
    return convex_hulls(ends.join(clusters, ["x", "y", "z"]).select(*CLUSTER, "px", "low", "high"), CLUSTER)
