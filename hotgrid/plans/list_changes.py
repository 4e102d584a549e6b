"""How the published list of hot cells changed as trip lines arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.operators import cells as C
from hotgrid.operators import getis_ord as G
from hotgrid.operators.neighbours import AXES_3D, expand_to_neighbours
from hotgrid.plans.common_sql import VALID_PICKUPS, gi_star_sql
from hotgrid.plans.hot_cells import N, trips_of
from hotgrid.session import materialize

DAY_US = 86_400_000_000


def daily_lists(daily: DataFrame, days: DataFrame, k: int) -> DataFrame:
    """(i, x, y, z, list_rank): the k hottest cells after each of ``days`` (i, from 1 on), from each day's new pickups (i, x, y, z, cnt).

    Neighbourhoods grow by what each day adds, so the expansion to neighbours handles only
    cells with new pickups, not all cells again for each day.
    """
    in_order = Window.partitionBy(*AXES_3D).orderBy("i")
    running = daily.withColumn("own", F.sum("cnt").over(in_order))
    running = materialize(running.withColumn("new", (F.col("own") == F.col("cnt")).cast("long")))

    own, added = (F.col(c).cast("decimal(38,0)") for c in ("own", "cnt"))
    per_day = running.groupBy("i").agg(F.sum("cnt").alias("cnt"), F.sum(own * own - (own - added) * (own - added)).alias("sq"))
    so_far = Window.orderBy("i")  # one row per day, however many cells there are
    totals = days.join(per_day, "i", "left").select(
        "i", F.sum("cnt").over(so_far).cast("long").alias("total"), F.sum("sq").over(so_far).cast("decimal(38,0)").alias("sum_sq"))
    moments = C.moments_of_totals(totals, N, ("i",))

    grown = expand_to_neighbours(running.withColumn("change", F.struct("cnt", "new")), keys=("i",), value="change")
    steps = grown.groupBy("i", *AXES_3D).agg(
        F.sum("v.cnt").alias("l"), F.sum("v.new").alias("w"), F.max((F.col("ring") == 0).cast("int")).alias("occupied"))
    states = steps.select(
        *AXES_3D, "i", F.lead("i").over(in_order).alias("next"), *[F.sum(c).over(in_order).alias(c) for c in ("l", "w")],
        F.max("occupied").over(in_order).alias("occupied")).where("occupied = 1")
    until = F.coalesce(F.col("next") - 1, days.agg(F.max("i")).scalar())
    each_day = states.withColumn("until", until).select(*AXES_3D, "l", "w", F.explode(F.sequence("i", "until")).alias("i"))
    return G.top_cells_per_group(G.score_sums(each_day, moments, ("i",)), ("i",), k, rank_col="list_rank").select("i", *AXES_3D, "list_rank")


def hot_list_changes(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """(list_date, x, y, z, change, list_rank): cells that entered or left the list of the k hottest
    cells on each UTC date on which trip lines arrived."""
    arrived = F.date_from_unix_date(F.expr(f"floor(unix_micros(ingest_ts) / {DAY_US})").cast("int")).alias("list_date")
    trips = trips_of(spark, data_dir).select("pickup_point", "pickup_time", arrived)
    dates = trips.select("list_date").distinct()
    # Numbers the dates in one task: one row per calendar date.
    dates = materialize(dates.select("list_date", F.row_number().over(Window.orderBy("list_date")).alias("i")))
    daily = C.cell_counts(C.assign_cells(trips, keep=("list_date",)), keys=("list_date",))
    lists = materialize(daily_lists(daily.join(dates, "list_date").select("i", *AXES_3D, "cnt"), dates.select("i"), k))
    earlier = lists.withColumn("i", F.col("i") + 1)
    key = ["i", *AXES_3D]
    entered = lists.join(earlier, key, "left_anti").withColumn("change", F.lit("entered"))
    left = earlier.join(lists, key, "left_anti").withColumn("change", F.lit("left"))
    return entered.union(left).join(dates, "i").select("list_date", *AXES_3D, "change", "list_rank")


# Counts all pickups until each date afresh and compares all pairs of cells.
HOT_LIST_CHANGES_SQL = f"""WITH {VALID_PICKUPS},
dates AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM (SELECT DISTINCT CAST(timezone('UTC', ingest_ts) AS DATE) AS d FROM trip_points)),
counts AS (
  SELECT i, x, y, z, count(*) AS cnt FROM valid JOIN dates ON CAST(timezone('UTC', ingest_ts) AS DATE) <= d GROUP BY ALL
),
{gi_star_sql('counts', N, keys=('i',))},
lists AS (
  SELECT i, x, y, z, CAST(row_number() OVER (PARTITION BY i ORDER BY getis_ord DESC NULLS LAST, x, y, z) AS INTEGER) AS list_rank
  FROM scored QUALIFY list_rank <= 50
),
changes AS (
  SELECT *, 'entered' AS change FROM lists a WHERE NOT EXISTS (FROM lists b WHERE b.i = a.i - 1 AND (b.x, b.y, b.z) = (a.x, a.y, a.z))
  UNION ALL
  SELECT i + 1, x, y, z, list_rank, 'left' FROM lists a WHERE NOT EXISTS (FROM lists b WHERE b.i = a.i + 1 AND (b.x, b.y, b.z) = (a.x, a.y, a.z))
)
SELECT d AS list_date, x, y, z, change, list_rank FROM changes JOIN dates USING (i)"""
