"""Hot-cell results that are grouped further or published as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import getis_ord as G
from hotgrid.operators import neighbours as NB
from hotgrid.operators.components import label_components
from hotgrid.operators.ranking import global_rank
from hotgrid.plans.common_sql import VALID_PICKUPS, gi_star_sql
from hotgrid.plans.hot_cells import N, counts_of
from hotgrid.session import job_dir, shared_dir

HOT_THRESHOLD = 1.96  # two-sided 95 % z-score


def hot_cell_clusters(spark: SparkSession, data_dir: str, threshold: float = HOT_THRESHOLD) -> DataFrame:
    """Connected clusters of hot cells (Gi* >= threshold) adjacent within one step
    on every axis; each cluster is named by its smallest member in (x, y, z) order."""
    shared_dir(spark)
    counts = counts_of(spark, data_dir)
    scores = G.cell_scores(counts, N)
    hot = scores.where(F.col("getis_ord") >= threshold).select("x", "y", "z", F.col("own").alias("cnt"))
    hot = hot.checkpoint(eager=True)
    edges = NB.neighbour_pairs(hot).select(
        F.col("x").alias("src_x"), F.col("y").alias("src_y"), F.col("z").alias("src_z"),
        F.col("nx").alias("dst_x"), F.col("ny").alias("dst_y"), F.col("nz").alias("dst_z"),
    )
    labels = label_components(hot.select("x", "y", "z"), edges, ["x", "y", "z"])
    members = labels.join(hot, ["x", "y", "z"])
    sizes = members.groupBy("label_x", "label_y", "label_z").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.sum("cnt").cast("long").alias("cluster_pickups")
    )
    return members.join(sizes, ["label_x", "label_y", "label_z"]).select(
        "x", "y", "z", F.col("label_x").alias("cluster_x"), F.col("label_y").alias("cluster_y"),
        F.col("label_z").alias("cluster_z"), "cluster_size", "cluster_pickups",
    )


def publish_scores(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write every occupied cell's count, score and global rank to a table
    partitioned by z, replacing only the partitions of the days present."""
    counts = counts_of(spark, data_dir)
    scores = G.cell_scores(counts, N).select("x", "y", "z", F.col("own").alias("cnt"), "getis_ord")
    ranked = global_rank(scores, G.rank_order())
    (
        ranked.select("x", "y", "z", "cnt", "getis_ord", "rank")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("z")
        .parquet(table_path)
    )
    written_days = ranked.select("z").distinct()
    table = spark.read.parquet(table_path).join(written_days, "z", "left_semi")
    return table.select("x", "y", F.col("z").cast("int").alias("z"), "cnt", "getis_ord", "rank")


def publish_cell_scores(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    return publish_scores(spark, data_dir, table_path or job_dir(spark, "cell_scores"))


# Hot cells with their counts; the clustering itself is checked by a union-find.
HOT_CELLS_WITH_COUNTS_SQL = f"""WITH {VALID_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', N)}
SELECT s.x, s.y, s.z, c.cnt FROM scored s JOIN counts c USING (x, y, z) WHERE getis_ord >= {HOT_THRESHOLD}"""

PUBLISH_CELL_SCORES_SQL = f"""WITH {VALID_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', N)}
SELECT s.x, s.y, s.z, c.cnt, s.getis_ord,
       row_number() OVER (ORDER BY s.getis_ord DESC NULLS LAST, s.x, s.y, s.z) AS rank
FROM scored s JOIN counts c USING (x, y, z)"""
