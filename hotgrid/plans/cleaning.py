"""Trip cleaning: deduplication, merging corrections, typed loads with quarantine.

Repeated deliveries share a trip_id; the first arrival wins. Corrections (fixes)
are merged per trip in (fix_ts, fix_id) order: updates replace the fields they
carry, a delete removes the trip. Both steps are keyed by trip_id, so the
deduplication's aggregation and the merge join share one hash partitioning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions import parsing as P
from hotgrid.operators import cells as C
from hotgrid.operators import getis_ord as G
from hotgrid.plans.common_sql import VALID_PICKUPS, gi_star_sql, parse_time, point_lat, point_lon
from hotgrid.plans.hot_cells import N
from hotgrid.plans.hot_zones import ZONES_SQL, zone_counts
from hotgrid.session import job_dir
from hotgrid.sources.tables import TRIP_SCHEMA, read_table, read_trips, read_zones

log = logging.getLogger(__name__)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
ARRIVAL_ORDER = ["ingest_ts", "source_file"]
LATE_SECONDS = 48 * 3600


def _rest_columns() -> list[str]:
    return [c for c in TRIP_COLUMNS if c not in ARRIVAL_ORDER and c != "trip_id"]


def dedupe(trips: DataFrame, columns: list[str] = TRIP_COLUMNS) -> DataFrame:
    """One row per trip_id: its first arrival, the given columns unchanged.

    The smallest struct (ingest_ts, source_file, remaining columns) per trip_id is
    its earliest arrival, ties broken by file name and then by the row itself, so
    exact copies collapse to one row. As an aggregation it combines map-side: a
    trip_id delivered very many times costs one row per map task in the shuffle.
    Columns after the last given one can't change the others and aren't read.
    """
    order = [*ARRIVAL_ORDER, *_rest_columns()]
    order = order[: 1 + max((order.index(c) for c in columns if c != "trip_id"), default=0)]
    first = trips.groupBy("trip_id").agg(F.min(F.struct(*order)).alias("_first"))
    return first.select("trip_id", *[F.col(f"_first.{c}").alias(c) for c in order]).select(*columns)


def merged_fixes(fixes: DataFrame) -> DataFrame:
    """Per trip: whether any fix deletes it and the last non-null value of each
    updated field in (fix_ts, fix_id) order."""
    order = F.struct("fix_ts", "fix_id")
    is_update = F.col("action") == "update"

    def last_value(c: str):
        return F.max_by(c, F.when(is_update & F.col(c).isNotNull(), order)).alias(f"new_{c}")

    return fixes.groupBy("trip_id").agg(
        F.max((F.col("action") == "delete").cast("int")).alias("deleted"),
        last_value("pickup_time"),
        last_value("pickup_point"),
        last_value("fare_amount"),
    )


def apply_fixes(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Upsert fixes into a one-row-per-trip table; deleted trips disappear.

    Rerunning with the same fixes on the result gives the same table: updates
    write the same values and deletes remove rows already gone.
    """
    m = merged_fixes(fixes)
    joined = trips.join(m, "trip_id", "left")
    fixed = [c for c in ("pickup_time", "pickup_point", "fare_amount") if c in trips.columns]
    out = joined.where(F.coalesce(F.col("deleted"), F.lit(0)) == 0).withColumns(
        {c: F.coalesce(f"new_{c}", c) for c in fixed}
    )
    return out.select(*trips.columns)


def unknown_fixes(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes naming a trip_id that was never delivered."""
    return fixes.join(trips.select("trip_id"), "trip_id", "left_anti")


CLEAN_COLUMNS = ["trip_id", "pickup_time", "pickup_point", "fare_amount", "medallion", "dropoff_time",
                 "dropoff_point", "source_file", "ingest_ts"]


def clean_trips(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The given columns of deduplicated trips with all fixes applied."""
    trips = read_table(spark, data_dir, "trip_points")
    fixes = read_table(spark, data_dir, "trip_fixes")
    return apply_fixes(dedupe(trips, ["trip_id", *columns]), fixes)


# --- jobs ---------------------------------------------------------------------------

def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe(read_table(spark, data_dir, "trip_points"))


def write_clean_trips(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the cleaned trip table and a report of fixes for unknown trips."""
    trips = read_table(spark, data_dir, "trip_points")
    fixes = read_table(spark, data_dir, "trip_fixes")
    apply_fixes(dedupe(trips, CLEAN_COLUMNS), fixes).write.mode("overwrite").parquet(table_path)
    unknown_fixes(trips, fixes).write.mode("overwrite").parquet(f"{table_path}_unknown_fixes")
    log.info("apply fixes: %d fixes name unknown trips", spark.read.parquet(f"{table_path}_unknown_fixes").count())
    return spark.read.parquet(table_path)


def apply_trip_fixes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Deduplicated trips with corrections merged, written as the cleaned trip table."""
    return write_clean_trips(spark, data_dir, table_path or job_dir(spark, "clean_trips"))


def hot_cells_on_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-cell ranking over deduplicated, corrected trips (with the score)."""
    counts = C.cell_counts(C.assign_cells(clean_trips(spark, data_dir, ["pickup_time", "pickup_point"]), keep=()))
    return G.top_cells(G.cell_scores(counts, N).select("x", "y", "z", "getis_ord"), 50)


def hot_zones_on_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone text over deduplicated, corrected trips, ordered by text."""
    points = C.valid_points(clean_trips(spark, data_dir, ["pickup_point"]), keep=())
    return zone_counts(points, read_table(spark, data_dir, "zone_boxes")).orderBy("rectangle")


def lag_seconds(ts_col: str = "ts") -> F.Column:
    """ingest_ts minus the pickup wall clock read as UTC, in seconds."""
    return F.unix_micros("ingest_ts") / F.lit(1e6) - P.epoch_seconds_ntz(ts_col)


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, valid pickups, repeats dropped by dedupe, late rows.

    repeated = the file's rows minus the rows of the file that dedupe keeps.
    """
    trips = read_table(spark, data_dir, "trip_points")
    parsed = trips.select(
        "source_file", "ingest_ts", P.parse_time("pickup_time").alias("ts"), P.point_ok("pickup_point").alias("point_ok")
    )
    valid = F.col("point_ok") & F.col("ts").isNotNull()
    per_file = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
        F.count(F.when(valid & (lag_seconds() > LATE_SECONDS), F.lit(1))).alias("late"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
    )
    kept = dedupe(trips, ARRIVAL_ORDER).groupBy("source_file").agg(F.count(F.lit(1)).alias("kept"))
    same_file = per_file["source_file"].eqNullSafe(kept["source_file"])
    return per_file.join(kept, same_file, "left").select(
        per_file["source_file"], "rows", "valid",
        (F.col("rows") - F.coalesce("kept", F.lit(0))).alias("repeated"),
        "late", "first_ingest", "last_ingest",
    )


TYPED_TRIP_COLUMNS = ["trip_id", "medallion", "pickup_time", "pickup_lon", "pickup_lat", "dropoff_time",
                      "dropoff_lon", "dropoff_lat", "fare_amount", "source_file", "ingest_ts"]


def typed_trips(trips: DataFrame) -> DataFrame:
    """Rows with a well-formed pickup point and time, parsed into typed columns."""
    return trips.select(
        "trip_id", "medallion",
        P.parse_time("pickup_time").alias("pickup_time"),
        P.point_lon("pickup_point").alias("pickup_lon"), P.point_lat("pickup_point").alias("pickup_lat"),
        P.parse_time("dropoff_time").alias("dropoff_time"),
        P.point_lon("dropoff_point").alias("dropoff_lon"), P.point_lat("dropoff_point").alias("dropoff_lat"),
        "fare_amount", "source_file", "ingest_ts",
    ).where(F.col("pickup_lon").isNotNull() & F.col("pickup_time").isNotNull())


def quarantined_trips(trips: DataFrame) -> DataFrame:
    """Rows with a bad pickup point or time: the raw row and a reason."""
    point, time = P.point_reason("pickup_point"), P.time_reason("pickup_time")
    reason = F.when(point != "ok", F.concat(F.lit("pickup_point:"), point)).otherwise(
        F.concat(F.lit("pickup_time:"), time)
    )
    return trips.where((point != "ok") | (time != "ok")).select(*TRIP_COLUMNS, reason.alias("reason"))


def load_trips(spark: SparkSession, trip_path: str, table_path: str) -> DataFrame:
    """Read raw trip lines with the declared schema, write the typed table to
    ``table_path`` and bad rows to ``<table_path>_quarantine``."""
    trips = read_trips(spark, trip_path)
    typed_trips(trips).write.mode("overwrite").parquet(table_path)
    quarantined_trips(trips).write.mode("overwrite").parquet(f"{table_path}_quarantine")
    return spark.read.parquet(table_path)


def load_trip_points(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    from hotgrid.sources.tables import table_path as tp

    return load_trips(spark, tp(data_dir, "trip_points"), table_path or job_dir(spark, "trips_typed"))


TYPED_ZONE_COLUMNS = ["rectangle", "min_x", "min_y", "max_x", "max_y", "zone_set", "zone_name"]


def typed_zones(zones: DataFrame) -> DataFrame:
    b = P.rectangle_bounds("rect_text")
    extra = [F.lower(F.trim("zone_set")).alias("zone_set") if "zone_set" in zones.columns else F.lit(None).cast("string").alias("zone_set"),
             F.col("zone_name") if "zone_name" in zones.columns else F.lit(None).cast("string").alias("zone_name")]
    return zones.where(P.rectangle_ok("rect_text")).select(
        F.col("rect_text").alias("rectangle"), *[b[k].alias(k) for k in ("min_x", "min_y", "max_x", "max_y")], *extra
    )


def load_zones(spark: SparkSession, zone_path: str, table_path: str) -> DataFrame:
    """Read zone lines, write the typed zone table and quarantine malformed lines."""
    zones = read_zones(spark, zone_path)
    typed_zones(zones).write.mode("overwrite").parquet(table_path)
    zones.where(~P.rectangle_ok("rect_text")).select(
        "rect_text", P.rectangle_status("rect_text").alias("reason")
    ).write.mode("overwrite").parquet(f"{table_path}_quarantine")
    return spark.read.parquet(table_path)


def load_zone_boxes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    from hotgrid.sources.tables import table_path as tp

    return load_zones(spark, tp(data_dir, "zone_boxes"), table_path or job_dir(spark, "zones_typed"))


# --- reference SQL (DuckDB) ------------------------------------------------------------

_REST = ", ".join(c for c in TRIP_COLUMNS if c not in ("trip_id", "ingest_ts", "source_file"))
DEDUPE_SQL = f"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts, source_file, {_REST}) AS rn FROM trip_points
  ) WHERE rn = 1
)"""

DEDUPE_TRIPS_SQL = f"WITH {DEDUPE_SQL} SELECT * FROM dedup"

CLEAN_SQL = f"""{DEDUPE_SQL},
fx AS (
  SELECT DISTINCT trip_id,
    bool_or(action = 'delete') OVER w AS deleted,
    last_value(CASE WHEN action = 'update' THEN pickup_time END IGNORE NULLS) OVER w AS new_pickup_time,
    last_value(CASE WHEN action = 'update' THEN pickup_point END IGNORE NULLS) OVER w AS new_pickup_point,
    last_value(CASE WHEN action = 'update' THEN fare_amount END IGNORE NULLS) OVER w AS new_fare_amount
  FROM trip_fixes
  WINDOW w AS (PARTITION BY trip_id ORDER BY fix_ts, fix_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
clean AS (
  SELECT d.trip_id, coalesce(f.new_pickup_time, d.pickup_time) AS pickup_time,
         coalesce(f.new_pickup_point, d.pickup_point) AS pickup_point,
         coalesce(f.new_fare_amount, d.fare_amount) AS fare_amount,
         d.medallion, d.dropoff_time, d.dropoff_point, d.source_file, d.ingest_ts
  FROM dedup d LEFT JOIN fx f USING (trip_id)
  WHERE NOT coalesce(f.deleted, false)
)"""

APPLY_TRIP_FIXES_SQL = f"WITH {CLEAN_SQL} SELECT * FROM clean"

_CLEAN_PICKUPS = VALID_PICKUPS.replace("FROM trip_points", "FROM clean")

HOT_CELLS_ON_CLEAN_TRIPS_SQL = f"""WITH {CLEAN_SQL},
{_CLEAN_PICKUPS},
counts AS (SELECT x, y, z, count(*) AS cnt FROM valid GROUP BY x, y, z),
{gi_star_sql('counts', N)}
SELECT x, y, z, getis_ord FROM scored ORDER BY getis_ord DESC NULLS LAST, x, y, z LIMIT 50"""

HOT_ZONES_ON_CLEAN_TRIPS_SQL = f"""WITH {CLEAN_SQL},
{ZONES_SQL.replace('FROM trip_points', 'FROM clean')}
SELECT rectangle, count(*) AS count FROM pairs GROUP BY rectangle ORDER BY rectangle"""

LANDING_FILE_SUMMARY_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts, source_file, {_REST}) AS arrival,
         {point_lon('pickup_point')} AS lon, {parse_time('pickup_time')} AS ts
  FROM trip_points
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE lon IS NOT NULL AND ts IS NOT NULL) AS valid,
       count(*) FILTER (WHERE arrival > 1) AS repeated,
       count(*) FILTER (WHERE lon IS NOT NULL AND ts IS NOT NULL
                        AND epoch(ingest_ts) - epoch(ts) > {LATE_SECONDS}) AS late,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM r GROUP BY source_file"""

LOAD_TRIP_POINTS_SQL = f"""
SELECT trip_id, medallion, {parse_time('pickup_time')} AS pickup_time,
       {point_lon('pickup_point')} AS pickup_lon, {point_lat('pickup_point')} AS pickup_lat,
       {parse_time('dropoff_time')} AS dropoff_time,
       {point_lon('dropoff_point')} AS dropoff_lon, {point_lat('dropoff_point')} AS dropoff_lat,
       fare_amount, source_file, ingest_ts
FROM trip_points
WHERE {point_lon('pickup_point')} IS NOT NULL AND {parse_time('pickup_time')} IS NOT NULL"""
