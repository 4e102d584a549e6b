"""Every version of each trip, with the period in which reports would have shown it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.plans.cleaning import DEDUPE_SQL, dedupe
from hotgrid.session import job_dir
from hotgrid.sources.tables import read_table

FIELDS = ("pickup_time", "pickup_point", "fare_amount")


def versions(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """(trip_id, valid_from, valid_to, fields...) per version of a trip; valid_to is null while current.

    A trip's arrival and its fixes are dealt and sorted by trip once, and all steps run over
    that order: fields as they stand after each fix, the last state of each instant, and the
    states that differ from the one before. Fixes of trips that never arrived are left out,
    and nothing follows a delete.
    """
    update = F.col("action") == "update"
    arrivals = dedupe(trips, ["trip_id", "ingest_ts", *FIELDS]).select(
        "trip_id", F.lit(0).alias("step"), F.col("ingest_ts").alias("ts"), F.lit(None).cast("long").alias("fix_id"), F.lit(False).alias("deleted"), *FIELDS)
    changes = fixes.select(
        "trip_id", F.lit(1).alias("step"), F.col("fix_ts").alias("ts"), "fix_id", (F.col("action") == "delete").alias("deleted"),
        *[F.when(update, F.col(c)).alias(c) for c in FIELDS])
    in_order = Window.partitionBy("trip_id").orderBy("step", "ts", "fix_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = arrivals.union(changes).select(
        "trip_id", "step", "ts", "fix_id",
        (F.first("step").over(so_far) == 0).alias("arrived"),
        F.greatest("ts", F.first("ts").over(so_far)).alias("valid_from"),
        F.struct(F.max("deleted").over(so_far).alias("deleted"), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in FIELDS]).alias("state"),
    ).where("arrived")
    last = states.withColumn("next", F.lead("valid_from").over(in_order)).where(~F.col("next").eqNullSafe(F.col("valid_from")))
    # After a delete only the flag counts: later updates start no version.
    gone = F.when(~F.col("state.deleted"), F.col("state"))
    new = last.withColumn("state", gone).withColumns({"before": F.lag("state").over(in_order), "first": F.lag("step").over(in_order).isNull()})
    new = new.where(F.col("first") | ~F.col("state").eqNullSafe(F.col("before")))
    periods = new.withColumn("valid_to", F.lead("valid_from").over(in_order)).where(F.col("state").isNotNull())
    return periods.select("trip_id", "valid_from", "valid_to", *[F.col(f"state.{c}").alias(c) for c in FIELDS])


def trip_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the history of all trips to a table, replacing an earlier one, and return its rows."""
    path = table_path or job_dir(spark, "trip_history")
    versions(read_table(spark, data_dir, "trip_points"), read_table(spark, data_dir, "trip_fixes")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _newest(field: str) -> str:
    given = f"f.action = 'update' AND f.{field} IS NOT NULL"
    return f"coalesce(arg_max(f.{field}, row(f.fix_ts, f.fix_id)) FILTER ({given}), any_value(d.{field})) AS {field}"


# The state at each instant is looked up afresh from all fixes until then.
TRIP_HISTORY_SQL = f"""WITH {DEDUPE_SQL},
instants AS (
  SELECT trip_id, ingest_ts AS instant FROM dedup
  UNION SELECT trip_id, greatest(fix_ts, ingest_ts) FROM trip_fixes JOIN dedup USING (trip_id)
),
states AS (
  SELECT i.trip_id, i.instant, coalesce(bool_or(f.action = 'delete'), false) AS deleted, {', '.join(_newest(c) for c in FIELDS)}
  FROM instants i JOIN dedup d ON d.trip_id = i.trip_id
  LEFT JOIN trip_fixes f ON f.trip_id = i.trip_id AND greatest(f.fix_ts, d.ingest_ts) <= i.instant
  GROUP BY i.trip_id, i.instant
),
changed AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY trip_id ORDER BY instant)
  QUALIFY lag(instant) OVER w IS NULL OR deleted <> lag(deleted) OVER w
       OR NOT deleted AND ({' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in FIELDS)})
),
periods AS (SELECT *, lead(instant) OVER (PARTITION BY trip_id ORDER BY instant) AS valid_to FROM changed)
SELECT trip_id, instant AS valid_from, valid_to, {', '.join(FIELDS)} FROM periods WHERE NOT deleted"""
