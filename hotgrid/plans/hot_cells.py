"""Hot-cell jobs: cells, counts, moments, neighbourhoods and Gi* rankings.

Every job takes (spark, data_dir), reads the trip table of that folder and returns
a DataFrame. The plan for the headline ranking is:

    scan(pickup_point, pickup_time) -> parse + cell (one codegen stage)
      -> partial/final count per cell           (shuffle 1: occupied cells only)
      -> 27-offset expansion + sum per target   (shuffle 2: 27 rows per cell)
      -> one-row moments as scalar subqueries    (both read the materialized counts)
      -> TakeOrderedAndProject(50)
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions import parsing as P
from hotgrid.functions.cells import STUDY_AREA
from hotgrid.operators import cells as C
from hotgrid.operators import getis_ord as G
from hotgrid.operators import neighbours as NB
from hotgrid.plans.common_sql import NUMBER_RE, VALID_PICKUPS, gi_star_sql, parse_time
from hotgrid.session import job_dir, materialize
from hotgrid.sources.tables import read_csv_result, read_table, read_trips, write_single_csv

log = logging.getLogger(__name__)

N = STUDY_AREA.n_cells


def trips_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_points")


def counts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups per occupied cell, materialized once: the grid moments and the
    neighbourhood sums both read these counts, and the trips are scanned only once."""
    return materialize(C.cell_counts(C.assign_cells(trips_of(spark, data_dir), keep=())))


def scores_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.cell_scores(counts_of(spark, data_dir), N)


# --- building blocks as jobs ------------------------------------------------------

def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup point text -> lon, lat with a status per trip row."""
    t = trips_of(spark, data_dir)
    return t.select(
        "trip_id",
        P.point_lon("pickup_point").alias("lon"),
        P.point_lat("pickup_point").alias("lat"),
        P.point_status("pickup_point").alias("status"),
    )


def parse_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup time text -> wall-clock timestamp with a status per trip row."""
    t = trips_of(spark, data_dir)
    return t.select("trip_id", P.parse_time("pickup_time").alias("pickup_time"), P.time_status("pickup_time").alias("status"))


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip_id, x, y, z) for every valid pickup."""
    return C.assign_cells(trips_of(spark, data_dir))


def cell_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip_id, x, y, day_of_year) for every valid pickup."""
    cells = C.assign_cells(trips_of(spark, data_dir), time_axis="day_of_year")
    return cells.select("trip_id", "x", "y", F.col("z").alias("day_of_year"))


def distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.assign_cells(trips_of(spark, data_dir), keep=()).distinct()


def occupied_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = C.assign_cells(trips_of(spark, data_dir), keep=()).distinct()
    return cells.agg(F.count(F.lit(1)).alias("cells"))


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_of(spark, data_dir)


def grid_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    m = C.grid_moments(counts_of(spark, data_dir), N)
    # A table without valid pickups still has one row of moments.
    return m.select("n_cells", F.coalesce("total", F.lit(0)).alias("total"),
                    F.coalesce("sum_sq", F.lit(0).cast("decimal(38,0)")).alias("sum_sq"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("mean", "stddev")])


def neighborhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied cell: occupied neighbours w (itself included) and their pickups l."""
    return NB.neighbourhood_sums(counts_of(spark, data_dir)).select("x", "y", "z", "w", "l")


def cell_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return NB.neighbour_pairs(counts_of(spark, data_dir))


def cell_scores_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* of every occupied cell (occupied-only neighbours, out-of-area cells kept)."""
    return scores_of(spark, data_dir).select("x", "y", "z", "getis_ord")


# --- the ranking ----------------------------------------------------------------

def rejected_pickups(trips: DataFrame, point_col: str = "pickup_point", time_col: str = "pickup_time") -> DataFrame:
    """Rows set aside by the hot-cell analysis, with the raw texts and a reason."""
    point = P.point_reason(point_col)
    time = P.time_reason(time_col)
    reason = F.when(point != "ok", F.concat(F.lit("pickup_point:"), point)).otherwise(
        F.concat(F.lit("pickup_time:"), time)
    )
    return trips.where((point != "ok") | (time != "ok")).select(
        "trip_id", "source_file", F.col(point_col), F.col(time_col), reason.alias("reason")
    )


def hot_cell_ranking(trips: DataFrame, k: int = 50) -> DataFrame:
    """Top-k cells by Gi*: x, y, z, getis_ord in rank order."""
    counts = materialize(C.cell_counts(C.assign_cells(trips, keep=())))
    return G.top_cells(G.cell_scores(counts, N).select("x", "y", "z", "getis_ord"), k)


HOT_CELL_SCHEMA = "x int, y int, z int"


def run_hot_cell_analysis(spark: SparkSession, trip_path: str, output_path: str, k: int = 50) -> DataFrame:
    """Rank cells of the trips at ``trip_path`` and write the top k as one CSV file.

    The folder is replaced on rerun; rows with a malformed point or time are first
    written to ``<output_path>_rejected``. Returns the written rows.
    """
    trips = read_trips(spark, trip_path)
    rejected_pickups(trips).write.mode("overwrite").parquet(f"{output_path}_rejected")
    log.info("hot cell analysis: %d rows set aside", spark.read.parquet(f"{output_path}_rejected").count())
    top = hot_cell_ranking(trips, k)
    # the result is written last, so its _SUCCESS marker means the whole analysis is done
    write_single_csv(top, output_path, G.rank_order(), columns=["x", "y", "z"])
    return read_csv_result(spark, output_path, HOT_CELL_SCHEMA)


def hot_cell_analysis(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The headline hot-cell analysis over ``data_dir``'s trip table."""
    from hotgrid.sources.tables import table_path

    out = output_path or job_dir(spark, "hot_cell_analysis")
    return run_hot_cell_analysis(spark, table_path(data_dir, "trip_points"), out)


def cold_spot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 occupied cells with the lowest non-null Gi*."""
    s = scores_of(spark, data_dir).where(F.col("getis_ord").isNotNull()).select("x", "y", "z", "getis_ord")
    return G.top_cells(s, 50, ascending=True)


def significant_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose Gi* z-score passes a two-sided 99 %, 95 % or 90 % threshold."""
    s = scores_of(spark, data_dir).select("x", "y", "z", "getis_ord")
    g = F.col("getis_ord")
    # z-score thresholds of two-sided 99 %, 95 % and 90 % confidence
    category = (
        F.when(g >= 2.576, "hot_99").when(g >= 1.96, "hot_95").when(g >= 1.645, "hot_90")
        .when(g <= -2.576, "cold_99").when(g <= -1.96, "cold_95").when(g <= -1.645, "cold_90")
    )
    return s.withColumn("category", category).where(F.col("category").isNotNull())


def hot_cells_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best cells per day of month."""
    s = scores_of(spark, data_dir).select("x", "y", "z", "getis_ord")
    ranked = G.top_cells_per_group(s, ("z",), 5, axes=("x", "y"))
    return ranked.select("z", F.col("rank").cast("int"), "x", "y", "getis_ord")


def hot_spot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map cell: days it is significantly hot (Gi* >= 1.96) and its best score."""
    s = scores_of(spark, data_dir)
    hot = F.col("getis_ord") >= 1.96
    agg = s.groupBy("x", "y").agg(
        F.count(F.when(hot, F.lit(1))).alias("hot_days"),
        F.min(F.when(hot, F.col("z"))).alias("first_day"),
        F.max(F.when(hot, F.col("z"))).alias("last_day"),
        F.max("getis_ord").alias("max_getis_ord"),
    )
    return agg.where(F.col("hot_days") > 0)


# --- reference SQL (DuckDB) -----------------------------------------------------------

CELL_COUNTS_SQL = f"""WITH {VALID_PICKUPS}
SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z"""

CELL_SCORES_SQL = f"""WITH {VALID_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', N)}
SELECT x, y, z, getis_ord FROM scored"""

HOT_CELL_ANALYSIS_SQL = f"""WITH {VALID_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', N)}
SELECT x, y, z FROM scored ORDER BY getis_ord DESC NULLS LAST, x, y, z LIMIT 50"""

_COUNTS_CTE = "counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z)"
_POINT_FIELDS = """pf AS (
  SELECT trip_id, pickup_point, pickup_time,
         trim(split_part(translate(pickup_point, '()', ''), ',', 1)) AS f0,
         trim(split_part(translate(pickup_point, '()', ''), ',', 2)) AS f1
  FROM trip_points
)"""

PARSE_POINTS_SQL = f"""WITH {_POINT_FIELDS},
ok AS (SELECT *, coalesce(regexp_full_match(f0, '{NUMBER_RE}') AND regexp_full_match(f1, '{NUMBER_RE}'), false) AS good FROM pf)
SELECT trip_id, CASE WHEN good THEN CAST(f0 AS DOUBLE) END AS lon, CASE WHEN good THEN CAST(f1 AS DOUBLE) END AS lat,
       CASE WHEN pickup_point IS NULL THEN 'null' WHEN good THEN 'ok' ELSE 'malformed' END AS status
FROM ok"""

PARSE_PICKUP_TIMES_SQL = f"""WITH t AS (SELECT trip_id, pickup_time AS raw, {parse_time('pickup_time')} AS ts FROM trip_points)
SELECT trip_id, ts AS pickup_time,
       CASE WHEN raw IS NULL THEN 'null' WHEN ts IS NOT NULL THEN 'ok' ELSE 'malformed' END AS status
FROM t"""

ASSIGN_CELLS_SQL = f"WITH {VALID_PICKUPS} SELECT trip_id, x, y, z FROM valid"

CELL_DAY_OF_YEAR_SQL = f"WITH {VALID_PICKUPS} SELECT trip_id, x, y, CAST(dayofyear(ts) AS INTEGER) AS day_of_year FROM valid"

DISTINCT_CELLS_SQL = f"WITH {VALID_PICKUPS} SELECT DISTINCT x, y, z FROM valid"

OCCUPIED_CELL_COUNT_SQL = f"WITH {VALID_PICKUPS} SELECT count(*) AS cells FROM (SELECT DISTINCT x, y, z FROM valid)"

GRID_MOMENTS_SQL = f"""WITH {VALID_PICKUPS}, {_COUNTS_CTE}
SELECT {N} AS n_cells, coalesce(sum(cnt), 0) AS total, coalesce(sum(cnt::HUGEINT * cnt), 0) AS sum_sq,
       coalesce(sum(cnt), 0)::DOUBLE / {N} AS mean,
       CASE WHEN sum(cnt::HUGEINT * cnt)::DOUBLE / {N} - (sum(cnt)::DOUBLE / {N}) ^ 2 > 0
            THEN sqrt(sum(cnt::HUGEINT * cnt)::DOUBLE / {N} - (sum(cnt)::DOUBLE / {N}) ^ 2) END AS stddev
FROM counts"""

NEIGHBORHOOD_SUMS_SQL = f"""WITH {VALID_PICKUPS}, {_COUNTS_CTE}
SELECT a.x, a.y, a.z, count(*) AS w, sum(b.cnt) AS l
FROM counts a JOIN counts b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
     AND b.z BETWEEN a.z - 1 AND a.z + 1
GROUP BY a.x, a.y, a.z"""

CELL_NEIGHBOR_PAIRS_SQL = f"""WITH {VALID_PICKUPS}, {_COUNTS_CTE}
SELECT a.x, a.y, a.z, b.x AS nx, b.y AS ny, b.z AS nz, b.cnt AS ncnt
FROM counts a JOIN counts b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
     AND b.z BETWEEN a.z - 1 AND a.z + 1"""

_SCORED = f"WITH {VALID_PICKUPS}, {_COUNTS_CTE},\n{gi_star_sql('counts', N)}"

COLD_SPOT_CELLS_SQL = f"""{_SCORED}
SELECT x, y, z, getis_ord FROM scored WHERE getis_ord IS NOT NULL ORDER BY getis_ord, x, y, z LIMIT 50"""

SIGNIFICANT_HOT_CELLS_SQL = f"""{_SCORED}
SELECT * FROM (
  SELECT x, y, z, getis_ord,
         CASE WHEN getis_ord >= 2.576 THEN 'hot_99' WHEN getis_ord >= 1.96 THEN 'hot_95' WHEN getis_ord >= 1.645 THEN 'hot_90'
              WHEN getis_ord <= -2.576 THEN 'cold_99' WHEN getis_ord <= -1.96 THEN 'cold_95'
              WHEN getis_ord <= -1.645 THEN 'cold_90' END AS category
  FROM scored
) WHERE category IS NOT NULL"""

HOT_CELLS_DAILY_TOP_SQL = f"""{_SCORED}
SELECT z, CAST(rank AS INTEGER) AS rank, x, y, getis_ord FROM (
  SELECT *, row_number() OVER (PARTITION BY z ORDER BY getis_ord DESC NULLS LAST, x, y) AS rank FROM scored
) WHERE rank <= 5"""

HOT_SPOT_PERSISTENCE_SQL = f"""{_SCORED}
SELECT x, y, count(*) FILTER (WHERE getis_ord >= 1.96) AS hot_days,
       min(z) FILTER (WHERE getis_ord >= 1.96) AS first_day, max(z) FILTER (WHERE getis_ord >= 1.96) AS last_day,
       max(getis_ord) AS max_getis_ord
FROM scored GROUP BY x, y HAVING count(*) FILTER (WHERE getis_ord >= 1.96) > 0"""
