"""When cabs were at work: shifts of each cab, and the busiest moments of each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.parsing import epoch_seconds_ntz, parse_time
from hotgrid.plans.cleaning import dedupe
from hotgrid.plans.common_sql import parse_time as parse_time_sql
from hotgrid.session import materialize
from hotgrid.sources.tables import read_table

LONGEST_BREAK_S = 4 * 3600
DAY_S = 86400


def trip_times(trips: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., start, stop) of each delivered trip once, in wall-clock seconds, if it doesn't end before it starts."""
    first = dedupe(trips, ["trip_id", "pickup_time", "dropoff_time", *keep])
    times = first.select(*keep, epoch_seconds_ntz(parse_time("pickup_time")).alias("start"), epoch_seconds_ntz(parse_time("dropoff_time")).alias("stop"))
    return times.where(F.col("stop") >= F.col("start"))


def _wall_clock(seconds: str) -> F.Column:
    return F.expr(f"timestamp_ntz '1970-01-01 00:00:00' + make_dt_interval({seconds} div {DAY_S}, 0, 0, {seconds} % {DAY_S})")


def merge_runs(trips: DataFrame, keys: list[str], longest_break: int) -> DataFrame:
    """Join (start, stop, trips, busy) ranges of each key that no longer break separates.

    A range starts a new run only if it begins later after the latest stop of all ranges
    before it. ``busy`` is the time inside at least one range.
    """
    in_order = Window.partitionBy(*keys).orderBy("start", "stop")
    before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = trips.withColumn("before", before)
    new = F.coalesce(F.col("start") - F.col("before") > longest_break, F.lit(True))
    ranges = ranges.withColumn("run", F.sum(new.cast("int")).over(in_order))
    more = F.greatest(F.col("stop") - F.greatest("start", "before"), F.lit(0))
    return ranges.groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("trips").alias("trips"), F.sum(more).alias("busy")).drop("run")


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working shifts of each cab: runs of its trips without more than four idle hours.

    Trips of a cab that start in the same second count together, then those of a date join to
    unbroken ranges. What is put in order per cab is thus bounded by time, not by its trips.
    """
    times = trip_times(read_table(spark, data_dir, "trip_points"), ("medallion",))
    starts = times.groupBy("medallion", "start").agg(F.max("stop").alias("stop"), F.count(F.lit(1)).alias("trips"))
    days = merge_runs(starts.withColumn("day", F.floor(F.col("start") / DAY_S)), ["medallion", "day"], 0)
    shifts = merge_runs(days.drop("day", "busy"), ["medallion"], LONGEST_BREAK_S)
    return shifts.select("medallion", _wall_clock("start").alias("shift_start"), _wall_clock("stop").alias("shift_end"), "trips", F.col("busy").alias("busy_s"))


def _carried(days: DataFrame) -> DataFrame:
    """Trips under way at the start of each day, from each day's change.

    Changes are summed by spans of 1,000 days first, so no task orders more than some
    thousands of rows.
    """
    days = days.withColumn("span", F.floor(F.col("day") / 1000))
    spans = days.groupBy("span").agg(F.sum("change").alias("of_span"))
    spans = spans.withColumn("before_span", F.sum("of_span").over(Window.partitionBy(F.lit(0)).orderBy("span")) - F.col("of_span"))
    within = F.sum("change").over(Window.partitionBy("span").orderBy("day")) - F.col("change")
    return days.withColumn("within", within).join(spans, "span").select("day", (F.col("within") + F.col("before_span")).alias("carried"))


def busiest_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once on each date with pickups, when first, and for how long.

    The count is a running total of starts and stops over the whole table. Each date is put
    in order by itself and starts from what the dates before it carry over.
    """
    times = trip_times(read_table(spark, data_dir, "trip_points"))
    events = times.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("pickup")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickup")))).alias("e")).select("e.*")
    seconds = events.groupBy("at").agg(F.sum("change").alias("change"), F.max("pickup").alias("pickup"))
    seconds = materialize(seconds.withColumn("day", F.floor(F.col("at") / DAY_S)))
    days = materialize(seconds.groupBy("day").agg(F.sum("change").alias("change"), F.max("pickup").alias("pickup")))
    midnights = days.where("pickup = 1").join(_carried(days), "day").select((F.col("day") * DAY_S).alias("at"), F.col("carried").alias("change"), "day")
    steps = seconds.join(days.where("pickup = 1").select("day"), "day", "left_semi").select("at", "change", "day").unionByName(midnights)
    in_order = Window.partitionBy("day").orderBy("at")
    steps = steps.groupBy("day", "at").agg(F.sum("change").alias("change"))
    steps = steps.select("day", "at", F.sum("change").over(in_order).alias("n"), F.lead("at", 1).over(in_order).alias("next"))
    lasting = F.coalesce("next", (F.col("day") + 1) * DAY_S) - F.col("at")
    peaks = steps.groupBy("day", "n").agg(F.min("at").alias("at"), F.sum(lasting).alias("seconds")).groupBy("day").agg(F.max(F.struct("n", "at", "seconds")).alias("top"))
    peaks = peaks.select("day", "top.*")
    return peaks.select(F.expr("date_from_unix_date(cast(day as int))").alias("pickup_date"), F.col("n").alias("peak"), _wall_clock("at").alias("peak_at"), F.col("seconds").alias("peak_s"))


_TIMES_SQL = f"""
first_arrivals AS (SELECT * FROM trip_points
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts, source_file, vendor_code, pickup_time, dropoff_time) = 1),
parsed AS (SELECT medallion, {parse_time_sql('pickup_time')} AS start, {parse_time_sql('dropoff_time')} AS stop FROM first_arrivals),
times AS (SELECT * FROM parsed WHERE stop >= start)"""

CAB_SHIFTS_SQL = f"""WITH {_TIMES_SQL},
marked AS (SELECT *, max(stop) OVER (PARTITION BY medallion ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM times),
runs AS (SELECT *, sum(CASE WHEN before IS NULL OR start - before > INTERVAL 4 HOUR THEN 1 ELSE 0 END)
         OVER (PARTITION BY medallion ORDER BY start, stop ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT medallion, min(start) AS shift_start, max(stop) AS shift_end, count(*) AS trips,
       CAST(sum(greatest(0, epoch(stop) - greatest(epoch(start), coalesce(epoch(before), epoch(start))))) AS BIGINT) AS busy_s
FROM runs GROUP BY medallion, run"""

BUSIEST_MOMENTS_SQL = f"""WITH {_TIMES_SQL},
dates AS (SELECT DISTINCT CAST(start AS DATE) AS d FROM times),
moments AS (SELECT DISTINCT d, t FROM (
  SELECT d, CAST(d AS TIMESTAMP) AS t FROM dates UNION ALL
  SELECT d, start FROM times JOIN dates ON d = CAST(start AS DATE) UNION ALL
  SELECT d, stop FROM times JOIN dates ON d = CAST(stop AS DATE))),
counted AS (SELECT d, t, (SELECT count(*) FROM times WHERE start <= m.t AND stop > m.t) AS n FROM moments m),
lasting AS (SELECT *, epoch(lead(t, 1, CAST(d + 1 AS TIMESTAMP)) OVER (PARTITION BY d ORDER BY t)) - epoch(t) AS s FROM counted),
top AS (SELECT *, max(n) OVER (PARTITION BY d) AS peak FROM lasting)
SELECT d AS pickup_date, peak, min(t) AS peak_at, CAST(sum(s) AS BIGINT) AS peak_s FROM top WHERE n = peak GROUP BY d, peak"""
