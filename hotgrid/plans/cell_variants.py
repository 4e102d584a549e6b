"""Variants of the hot-cell ranking and per-cell statistics.

Each variant changes one input of the same pipeline - the time axis, the located
event, the cell value, the grid, the grouping - and reuses the offset-expanded
neighbourhood sums and the Gi* expression of ``hotgrid.operators.getis_ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions import parsing as P
from hotgrid.functions.cells import DAY_OF_YEAR_AREA, HOUR_OF_DAY_AREA, STUDY_AREA, GridSpec, bucket, in_grid
from hotgrid.operators import cells as C
from hotgrid.operators import getis_ord as G
from hotgrid.operators import neighbours as NB
from hotgrid.operators.range_join import points_in_zones
from hotgrid.plans.common_sql import VALID_PICKUPS, cell, gi_star_sql, parse_time, point_lat, point_lon
from hotgrid.plans.hot_cells import N, counts_of, scores_of, trips_of
from hotgrid.session import materialize
from hotgrid.sources.tables import read_table

SCORE_COLS = ("x", "y", "z", "getis_ord")


def _top50(counts: DataFrame, n_cells: int) -> DataFrame:
    return G.top_cells(G.cell_scores(counts, n_cells).select(*SCORE_COLS), 50)


def hot_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking with z = day of year, so months stay apart (N = 81 x 41 x 366)."""
    cells = C.assign_cells(trips_of(spark, data_dir), time_axis="day_of_year", keep=())
    return _top50(C.cell_counts(cells), DAY_OF_YEAR_AREA.n_cells)


def hot_cells_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking with z = hour of day across all dates (N = 81 x 41 x 24)."""
    cells = C.assign_cells(trips_of(spark, data_dir), time_axis="hour", keep=())
    return _top50(C.cell_counts(cells), HOUR_OF_DAY_AREA.n_cells)


def hot_cells_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking of drop-off locations and times."""
    v = C.valid_pickups(trips_of(spark, data_dir), "dropoff_point", "dropoff_time", keep=())
    return _top50(C.cell_counts(C.with_cells(v).select("x", "y", "z")), N)


def hot_cells_single_month(spark: SparkSession, data_dir: str, month: str = "2009-01") -> DataFrame:
    """Ranking over the pickups of one calendar month ('yyyy-MM')."""
    year, mon = (int(p) for p in month.split("-"))
    v = C.valid_pickups(trips_of(spark, data_dir), keep=()).where(
        (F.year("ts") == year) & (F.month("ts") == mon)
    )
    return _top50(C.cell_counts(C.with_cells(v).select("x", "y", "z")), N)


def hot_cells_passenger_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking where a cell's value is its passengers (null counting as 0)."""
    cells = C.assign_cells(trips_of(spark, data_dir), keep=("passenger_count",))
    return _top50(C.cell_values(cells, F.coalesce("passenger_count", F.lit(0))), N)


def hot_cells_per_vendor(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ranking per meter vendor (trimmed, upper-cased; null is its own vendor)."""
    cells = C.assign_cells(trips_of(spark, data_dir), keep=("vendor_code",)).withColumn(
        "vendor", F.upper(F.trim("vendor_code"))
    )
    counts = C.cell_counts(cells, keys=("vendor",))
    scores = G.cell_scores(counts, N, keys=("vendor",))
    ranked = G.top_cells_per_group(scores, ("vendor",), k)
    return ranked.select("vendor", F.col("rank").cast("int"), "x", "y", "z", "getis_ord")


def hot_cells_by_study_area(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Ranking once per study area, each with its own bounds, cell size and days.

    Pickups are matched to the areas containing them by the bucketed range join, and
    every later step is keyed by area.
    """
    areas = read_table(spark, data_dir, "study_areas")
    n_area = (
        (F.round(F.col("max_lon") / F.col("cell_deg")) - F.round(F.col("min_lon") / F.col("cell_deg")) + 1)
        * (F.round(F.col("max_lat") / F.col("cell_deg")) - F.round(F.col("min_lat") / F.col("cell_deg")) + 1)
        * (F.col("last_day") - F.col("first_day") + 1)
    ).cast("long")
    areas = areas.select("area_code", "min_lon", "min_lat", "max_lon", "max_lat", "cell_deg", "first_day", "last_day",
                         n_area.alias("area_n"))
    boxes = areas.withColumnsRenamed({"min_lon": "min_x", "min_lat": "min_y", "max_lon": "max_x", "max_lat": "max_y"})
    v = C.valid_pickups(trips_of(spark, data_dir), keep=()).withColumn("day", F.dayofmonth("ts"))
    inside = points_in_zones(v, boxes).where(F.col("day").between(F.col("first_day"), F.col("last_day")))
    cells = inside.select(
        "area_code", "area_n", bucket("lon", F.col("cell_deg")).alias("x"),
        bucket("lat", F.col("cell_deg")).alias("y"), F.col("day").cast("int").alias("z"),
    )
    keys = ("area_code", "area_n")
    counts = C.cell_counts(cells, keys=keys)
    scores = G.cell_scores(counts, F.col("area_n"), keys=keys)
    ranked = G.top_cells_per_group(scores, ("area_code",), k)
    return ranked.select("area_code", F.col("rank").cast("int"), "x", "y", "z", "getis_ord")


def hot_cells_textbook(spark: SparkSession, data_dir: str, grid: GridSpec = STUDY_AREA, k: int = 50) -> DataFrame:
    """Textbook Gi*: pickups clipped to the grid, every grid cell scored, empty
    neighbours counting with zero pickups.

    W of a grid cell depends only on its position (27 inside, fewer on faces, edges
    and corners). L comes from expanding occupied cells to their in-grid neighbours.
    Cells whose neighbourhood is empty (L = 0) are scored from a dense grid of
    ``grid.n_cells`` rows generated by ``spark.range``; its size is set by the grid,
    not by the data.
    """
    # a filter before the counts would parse each text again for every bound
    counts = materialize(C.cell_counts(C.assign_cells(trips_of(spark, data_dir), keep=()))).where(in_grid(grid))
    moments = C.grid_moments(counts, grid.n_cells)
    sums = (
        NB.expand_to_neighbours(counts)
        .where(in_grid(grid))
        .groupBy("x", "y", "z")
        .agg(F.sum("v").cast("long").alias("l"))
    )
    nx, ny = grid.n_x, grid.n_y
    dense = spark.range(grid.n_cells).select(
        (F.col("id") % nx + grid.min_x).cast("int").alias("x"),
        ((F.col("id") / nx).cast("long") % ny + grid.min_y).cast("int").alias("y"),
        ((F.col("id") / (nx * ny)).cast("long") + grid.first_t).cast("int").alias("z"),
    )

    def span(c, lo, hi):
        return (F.least(F.col(c) + 1, F.lit(hi)) - F.greatest(F.col(c) - 1, F.lit(lo)) + 1).cast("long")

    w = span("x", grid.min_x, grid.max_x) * span("y", grid.min_y, grid.max_y) * span("z", grid.first_t, grid.last_t)
    full = dense.join(sums, ["x", "y", "z"], "left").select(
        "x", "y", "z", w.alias("w"), F.coalesce("l", F.lit(0)).alias("l")
    )
    scored = G.score_sums(full, moments)
    return G.top_cells(scored.select(*SCORE_COLS), k)


def cell_scores_multi_band(spark: SparkSession, data_dir: str, radii: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Gi* of every occupied cell for several neighbourhood radii in one expansion."""
    counts = counts_of(spark, data_dir)
    moments = C.grid_moments(counts, N)
    sums = NB.multi_band_sums(counts, radii)
    return G.score_sums(sums, moments).select(
        "x", "y", "z", F.col("radius").cast("int"), F.col("w").cast("long"), F.col("l").cast("long"), "getis_ord"
    )


def local_morans_i_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local Moran's I of each occupied cell against its occupied neighbours
    (itself excluded), with its HH / LL / HL / LH quadrant."""
    counts = counts_of(spark, data_dir)
    moments = C.grid_moments(counts, N)
    sums = NB.neighbourhood_sums(counts)
    own, mean, var = F.col("own").cast("double"), moments.select("mean").scalar(), moments.select("variance").scalar()
    n_nb = F.col("w") - 1
    nb_dev = (F.col("l") - F.col("own")).cast("double") - n_nb.cast("double") * mean
    nb_mean = (F.col("l") - F.col("own")).cast("double") / n_nb.cast("double")
    morans = F.when(var > 0, F.when(n_nb == 0, F.lit(0.0)).otherwise((own - mean) / var * nb_dev))
    quadrant = (
        F.when(n_nb == 0, F.lit(None).cast("string"))
        .when((own > mean) & (nb_mean > mean), "HH")
        .when((own <= mean) & (nb_mean <= mean), "LL")
        .when(own > mean, "HL")
        .otherwise("LH")
    )
    return sums.select("x", "y", "z", morans.alias("morans_i"), quadrant.alias("quadrant"))


def cell_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per cell, per map cell, per day and in total.

    The grouping sets run over the cell counts rather than the trip rows, so the
    expansion into four grouping sets costs four rows per occupied cell.
    """
    counts = counts_of(spark, data_dir)
    rolled = counts.groupingSets([["x", "y", "z"], ["x", "y"], ["z"], []], "x", "y", "z").agg(
        F.sum("cnt").cast("long").alias("pickups"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "xyz").when(F.col("gid") == 1, "xy").when(F.col("gid") == 6, "z").otherwise("all")
    )
    return rolled.select(level.alias("level"), "x", "y", "z", "pickups")


def out_of_area_share(spark: SparkSession, data_dir: str, grid: GridSpec = STUDY_AREA) -> DataFrame:
    """Per wall-clock pickup date: valid pickups, those outside the grid, those at (0,0)."""
    v = C.with_cells(C.valid_pickups(trips_of(spark, data_dir), keep=()))
    outside = ~(F.col("x").between(grid.min_x, grid.max_x) & F.col("y").between(grid.min_y, grid.max_y))
    agg = v.groupBy(F.to_date("ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("pickups"),
        F.count(F.when(outside, F.lit(1))).alias("outside"),
        F.count(F.when((F.col("lon") == 0) & (F.col("lat") == 0), F.lit(1))).alias("at_origin"),
    )
    return agg.withColumn("outside_share", F.col("outside") / F.col("pickups"))


def cell_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup map cell: trips, mean duration, mean fare and mean distance."""
    v = C.valid_pickups(trips_of(spark, data_dir), keep=("dropoff_time", "fare_amount", "trip_distance"))
    v = C.with_cells(v)
    drop = P.parse_time("dropoff_time")
    seconds = (P.epoch_seconds_ntz(drop) - P.epoch_seconds_ntz("ts")).cast("double")
    duration = F.when(drop.isNotNull() & (drop >= F.col("ts")), seconds)
    return v.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(duration).alias("avg_duration_s"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def cell_od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance between pickup and drop-off map cells."""
    t = trips_of(spark, data_dir)
    rows = t.select(
        bucket(P.point_lon("pickup_point")).alias("from_x"), bucket(P.point_lat("pickup_point")).alias("from_y"),
        bucket(P.point_lon("dropoff_point")).alias("to_x"), bucket(P.point_lat("dropoff_point")).alias("to_y"),
        P.point_ok("pickup_point").alias("ok_p"), P.point_ok("dropoff_point").alias("ok_d"), "trip_distance",
    ).where(F.col("ok_p") & F.col("ok_d"))
    return rows.groupBy("from_x", "from_y", "to_x", "to_y").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance")
    )


def trip_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (field, reason) for the four located / timed fields, one pass."""
    t = trips_of(spark, data_dir)
    checks = F.array(
        F.struct(F.lit("pickup_point").alias("field"), P.point_reason("pickup_point").alias("reason")),
        F.struct(F.lit("dropoff_point").alias("field"), P.point_reason("dropoff_point").alias("reason")),
        F.struct(F.lit("pickup_time").alias("field"), P.time_reason("pickup_time").alias("reason")),
        F.struct(F.lit("dropoff_time").alias("field"), P.time_reason("dropoff_time").alias("reason")),
    )
    return t.select(F.inline(checks)).groupBy("field", "reason").agg(F.count(F.lit(1)).alias("rows"))


def taxi_hot_cell_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab: valid pickups and those starting in one of the 50 top-ranked cells.

    The top cells are at most 50 rows, so broadcasting them is bounded.
    """
    trips = trips_of(spark, data_dir)
    top = G.top_cells(G.cell_scores(C.cell_counts(C.assign_cells(trips, keep=())), N), 50).select(
        "x", "y", "z", F.lit(1).alias("hot")
    )
    cells = C.assign_cells(trips, keep=("medallion",))
    joined = cells.join(F.broadcast(top), ["x", "y", "z"], "left")
    agg = joined.groupBy("medallion").agg(
        F.count(F.lit(1)).alias("pickups"), F.count("hot").alias("hot_pickups")
    )
    return agg.withColumn("hot_share", F.col("hot_pickups") / F.col("pickups"))


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the occupied cells (1 % relative standard error)."""
    cells = C.assign_cells(trips_of(spark, data_dir), keep=())
    return cells.agg(
        F.approx_count_distinct(F.xxhash64("x", "y", "z"), rsd=0.01).cast("double").alias("cells_est")
    )


def approx_cell_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of cnt over occupied cells (values are actual counts)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    agg = counts_of(spark, data_dir).agg(F.percentile_approx("cnt", qs, 10000).alias("v"))
    return agg.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").cast("array<double>").alias("cnt_at_q")))
    )


def approx_heavy_cells(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Cells holding at least ``share`` of the valid pickups.

    Per-cell counts are already a partial + final hash aggregation whose size is the
    number of occupied cells, so the heavy hitters are taken from exact counts: the
    estimate is exact and the threshold is applied against the exact total.
    """
    counts = counts_of(spark, data_dir)
    total = counts.agg(F.sum("cnt").alias("p")).scalar()
    return (
        counts.where(F.col("cnt") >= F.lit(share) * total)
        .select("x", "y", "z", F.col("cnt").cast("double").alias("est_cnt"))
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------

def _ranking_sql(valid_cte: str, n_cells: int, counts_expr: str = "count(*)") -> str:
    return f"""WITH {valid_cte},
counts AS (SELECT x, y, z, {counts_expr} AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', n_cells)}
SELECT x, y, z, getis_ord FROM scored ORDER BY getis_ord DESC NULLS LAST, x, y, z LIMIT 50"""


HOT_CELLS_DAY_OF_YEAR_SQL = _ranking_sql(
    VALID_PICKUPS.replace("CAST(dayofmonth(ts) AS INTEGER) AS z", "CAST(dayofyear(ts) AS INTEGER) AS z"),
    DAY_OF_YEAR_AREA.n_cells,
)
HOT_CELLS_HOURLY_SQL = _ranking_sql(
    VALID_PICKUPS.replace("CAST(dayofmonth(ts) AS INTEGER) AS z", "CAST(hour(ts) AS INTEGER) AS z"),
    HOUR_OF_DAY_AREA.n_cells,
)
HOT_CELLS_DROPOFF_SQL = _ranking_sql(
    VALID_PICKUPS.replace(point_lon("pickup_point"), point_lon("dropoff_point"))
    .replace(point_lat("pickup_point"), point_lat("dropoff_point"))
    .replace(parse_time("pickup_time"), parse_time("dropoff_time")),
    N,
)
HOT_CELLS_SINGLE_MONTH_SQL = _ranking_sql(
    VALID_PICKUPS.replace("FROM parsed WHERE lon IS NOT NULL AND ts IS NOT NULL",
                          "FROM parsed WHERE lon IS NOT NULL AND ts IS NOT NULL AND year(ts) = 2009 AND month(ts) = 1"),
    N,
)
HOT_CELLS_PASSENGER_WEIGHTED_SQL = _ranking_sql(VALID_PICKUPS, N, "coalesce(sum(passenger_count), 0)")

HOT_CELLS_PER_VENDOR_SQL = f"""WITH {VALID_PICKUPS},
counts AS (SELECT upper(trim(vendor_code)) AS vendor, x, y, z, count(*) AS cnt FROM valid GROUP BY ALL),
{gi_star_sql('counts', N, keys=('vendor',))}
SELECT vendor, CAST(rank AS INTEGER) AS rank, x, y, z, getis_ord FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY getis_ord DESC NULLS LAST, x, y, z) AS rank FROM scored
) WHERE rank <= 10"""

HOT_CELLS_BY_STUDY_AREA_SQL = f"""WITH {VALID_PICKUPS},
areas AS (
  SELECT *, CAST((round(max_lon / cell_deg) - round(min_lon / cell_deg) + 1)
               * (round(max_lat / cell_deg) - round(min_lat / cell_deg) + 1)
               * (last_day - first_day + 1) AS BIGINT) AS n FROM study_areas
),
counts AS (
  SELECT a.area_code, a.n, CAST(floor(v.lon / a.cell_deg) AS INTEGER) AS x,
         CAST(floor(v.lat / a.cell_deg) AS INTEGER) AS y, v.z, count(*) AS cnt
  FROM valid v JOIN areas a ON v.lon BETWEEN a.min_lon AND a.max_lon AND v.lat BETWEEN a.min_lat AND a.max_lat
                           AND v.z BETWEEN a.first_day AND a.last_day
  GROUP BY ALL
),
m AS (
  SELECT area_code, n, sum(cnt)::DOUBLE / n AS mean,
         CASE WHEN sum(cnt::HUGEINT * cnt)::DOUBLE / n - (sum(cnt)::DOUBLE / n) ^ 2 > 0
              THEN sqrt(sum(cnt::HUGEINT * cnt)::DOUBLE / n - (sum(cnt)::DOUBLE / n) ^ 2) END AS s
  FROM counts GROUP BY area_code, n
),
nb AS (
  SELECT a.area_code, a.x, a.y, a.z, count(*) AS w, sum(b.cnt) AS l
  FROM counts a JOIN counts b ON a.area_code = b.area_code AND b.x BETWEEN a.x - 1 AND a.x + 1
       AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1
  GROUP BY ALL
),
scored AS (
  SELECT nb.area_code, x, y, z,
         CASE WHEN s > 0 AND w < n THEN (l - w * mean) / (s * sqrt((n * w - w * w) / (n - 1.0))) END AS getis_ord
  FROM nb JOIN m USING (area_code)
)
SELECT area_code, CAST(rank AS INTEGER) AS rank, x, y, z, getis_ord FROM (
  SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY getis_ord DESC NULLS LAST, x, y, z) AS rank FROM scored
) WHERE rank <= 50"""

_G = STUDY_AREA
HOT_CELLS_TEXTBOOK_SQL = f"""WITH {VALID_PICKUPS},
counts AS (
  SELECT x, y, z, count(*) AS cnt FROM valid
  WHERE x BETWEEN {_G.min_x} AND {_G.max_x} AND y BETWEEN {_G.min_y} AND {_G.max_y} AND z BETWEEN {_G.first_t} AND {_G.last_t}
  GROUP BY ALL
),
m AS (
  SELECT sum(cnt)::DOUBLE / {N} AS mean,
         CASE WHEN sum(cnt::HUGEINT * cnt)::DOUBLE / {N} - (sum(cnt)::DOUBLE / {N}) ^ 2 > 0
              THEN sqrt(sum(cnt::HUGEINT * cnt)::DOUBLE / {N} - (sum(cnt)::DOUBLE / {N}) ^ 2) END AS s FROM counts
),
grid AS (
  SELECT gx.x, gy.y, gz.z FROM range({_G.min_x}, {_G.max_x + 1}) gx(x), range({_G.min_y}, {_G.max_y + 1}) gy(y),
       range({_G.first_t}, {_G.last_t + 1}) gz(z)
),
nb AS (
  SELECT g.x, g.y, g.z, count(*) AS w, coalesce(sum(c.cnt), 0) AS l
  FROM grid g JOIN grid h ON h.x BETWEEN g.x - 1 AND g.x + 1 AND h.y BETWEEN g.y - 1 AND g.y + 1 AND h.z BETWEEN g.z - 1 AND g.z + 1
  LEFT JOIN counts c ON c.x = h.x AND c.y = h.y AND c.z = h.z
  GROUP BY ALL
)
SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z,
       CASE WHEN s > 0 AND w < {N} THEN (l - w * mean) / (s * sqrt(({N}.0 * w - w * w) / ({N}.0 - 1))) END AS getis_ord
FROM nb, m ORDER BY getis_ord DESC NULLS LAST, x, y, z LIMIT 50"""

CELL_SCORES_MULTI_BAND_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH {VALID_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', N, radius=r)}
SELECT x, y, z, {r} AS radius, w, l, getis_ord FROM scored)"""
    for r in (1, 2, 3)
)

LOCAL_MORANS_I_SQL = f"""WITH {VALID_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
m AS (SELECT sum(cnt)::DOUBLE / {N} AS mean,
             sum(cnt::HUGEINT * cnt)::DOUBLE / {N} - (sum(cnt)::DOUBLE / {N}) ^ 2 AS v FROM counts),
nb AS (
  SELECT a.x, a.y, a.z, any_value(a.cnt) AS cnt, count(b.cnt) AS k, sum(b.cnt) AS s
  FROM counts a LEFT JOIN counts b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
       AND b.z BETWEEN a.z - 1 AND a.z + 1 AND NOT (a.x = b.x AND a.y = b.y AND a.z = b.z)
  GROUP BY a.x, a.y, a.z
)
SELECT x, y, z,
  CASE WHEN v > 0 THEN CASE WHEN k = 0 THEN 0.0 ELSE (cnt - mean) / v * (s - k * mean) END END AS morans_i,
  CASE WHEN k = 0 THEN NULL WHEN cnt > mean AND s / k > mean THEN 'HH' WHEN cnt <= mean AND s / k <= mean THEN 'LL'
       WHEN cnt > mean THEN 'HL' ELSE 'LH' END AS quadrant
FROM nb, m"""

CELL_COUNT_ROLLUP_SQL = f"""WITH {VALID_PICKUPS}
SELECT CASE GROUPING(x, y, z) WHEN 0 THEN 'xyz' WHEN 1 THEN 'xy' WHEN 6 THEN 'z' ELSE 'all' END AS level,
       x, y, z, count(*) AS pickups
FROM valid GROUP BY GROUPING SETS ((x, y, z), (x, y), (z), ())"""

OUT_OF_AREA_SHARE_SQL = f"""WITH {VALID_PICKUPS}
SELECT CAST(ts AS DATE) AS pickup_date, count(*) AS pickups,
       count(*) FILTER (WHERE NOT (x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090)) AS outside,
       count(*) FILTER (WHERE lon = 0 AND lat = 0) AS at_origin,
       count(*) FILTER (WHERE NOT (x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090)) / count(*) AS outside_share
FROM valid GROUP BY ALL"""

CELL_TRIP_STATS_SQL = f"""WITH {VALID_PICKUPS},
d AS (SELECT *, {parse_time('dropoff_time')} AS dts FROM valid)
SELECT x, y, count(*) AS trips,
       avg(CASE WHEN dts >= ts THEN epoch(dts) - epoch(ts) END) AS avg_duration_s,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM d GROUP BY x, y"""

CELL_OD_FLOWS_SQL = f"""WITH p AS (
  SELECT {point_lon('pickup_point')} AS lon, {point_lat('pickup_point')} AS lat,
         {point_lon('dropoff_point')} AS dlon, {point_lat('dropoff_point')} AS dlat, trip_distance FROM trip_points
)
SELECT {cell('lon')} AS from_x, {cell('lat')} AS from_y, {cell('dlon')} AS to_x, {cell('dlat')} AS to_y,
       count(*) AS trips, avg(trip_distance) AS avg_distance
FROM p WHERE lon IS NOT NULL AND dlon IS NOT NULL GROUP BY ALL"""

TAXI_HOT_CELL_VISITS_SQL = f"""WITH {VALID_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', N)},
top AS (SELECT x, y, z FROM scored ORDER BY getis_ord DESC NULLS LAST, x, y, z LIMIT 50)
SELECT medallion, count(*) AS pickups, count(t.x) AS hot_pickups, count(t.x) / count(*) AS hot_share
FROM valid v LEFT JOIN top t USING (x, y, z) GROUP BY medallion"""

TRIP_VALIDATION_REPORT_SQL = f"""WITH r AS (
  SELECT
    CASE WHEN pickup_point IS NULL THEN 'null' WHEN {point_lon('pickup_point')} IS NOT NULL THEN 'ok'
         WHEN regexp_full_match(trim(split_part(translate(pickup_point, '()', ''), ',', 1)), '[+-]?(?i:nan|inf|infinity)')
           OR regexp_full_match(trim(split_part(translate(pickup_point, '()', ''), ',', 2)), '[+-]?(?i:nan|inf|infinity)')
         THEN 'non_finite' ELSE 'malformed' END AS pickup_point,
    CASE WHEN dropoff_point IS NULL THEN 'null' WHEN {point_lon('dropoff_point')} IS NOT NULL THEN 'ok'
         WHEN regexp_full_match(trim(split_part(translate(dropoff_point, '()', ''), ',', 1)), '[+-]?(?i:nan|inf|infinity)')
           OR regexp_full_match(trim(split_part(translate(dropoff_point, '()', ''), ',', 2)), '[+-]?(?i:nan|inf|infinity)')
         THEN 'non_finite' ELSE 'malformed' END AS dropoff_point,
    CASE WHEN pickup_time IS NULL THEN 'null' WHEN {parse_time('pickup_time')} IS NOT NULL THEN 'ok'
         WHEN regexp_full_match(pickup_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'bad_date'
         ELSE 'malformed' END AS pickup_time,
    CASE WHEN dropoff_time IS NULL THEN 'null' WHEN {parse_time('dropoff_time')} IS NOT NULL THEN 'ok'
         WHEN regexp_full_match(dropoff_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'bad_date'
         ELSE 'malformed' END AS dropoff_time
  FROM trip_points
)
SELECT field, reason, count(*) AS rows FROM (
  SELECT 'pickup_point' AS field, pickup_point AS reason FROM r UNION ALL
  SELECT 'dropoff_point', dropoff_point FROM r UNION ALL
  SELECT 'pickup_time', pickup_time FROM r UNION ALL
  SELECT 'dropoff_time', dropoff_time FROM r
) GROUP BY field, reason"""
