"""Learned models over pickups, trained with Spark MLlib on distributed DataFrames.

* pickup_kmeans - k-means (k-means|| initialisation) of valid pickup locations;
  centroids and the number of pickups assigned to each.
* cell_demand_forecast - next-day pickups per map cell from the counts of the
  previous days (lags 1, 2 and 7, and the week) and the weekday, by linear regression trained on
  all but the last ``holdout_days`` dates and reported on those dates.
* hot_cell_next_day_classifier - whether a map cell is a significant daily Gi* hot
  spot (two-dimensional, per date) tomorrow, from today's count and score, by
  logistic regression with the same time split.

Earlier days reach a date by shifting their own date, so every step is a keyed join or
aggregation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import cells as C
from hotgrid.operators import getis_ord as G
from hotgrid.plans.hot_cells import trips_of
from hotgrid.session import materialize

MAP_GRID_CELLS = 81 * 41  # two-dimensional study grid: 81 longitude x 41 latitude cells
HOT = 1.96


def pickup_kmeans(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Centroids and sizes of k clusters of valid pickup locations."""
    points = C.valid_points(trips_of(spark, data_dir), keep=())
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(features)
    sizes = model.transform(features).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centroid_lon double, centroid_lat double",
    )  # k rows: the fitted model's centres
    return centres.join(sizes, "cluster", "left").select(
        "cluster", "centroid_lon", "centroid_lat", F.coalesce("size", F.lit(0)).alias("size")
    )


def daily_map_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = C.with_cells(C.valid_pickups(trips_of(spark, data_dir), keep=()))
    return v.groupBy("x", "y", F.to_date("ts").alias("pickup_date")).agg(F.count(F.lit(1)).alias("cnt"))


def _week_before(counts: DataFrame, lags: tuple[int, ...]) -> DataFrame:
    """(x, y, pickup_date, cnt, week, lag_<d>...) for each date and cell with pickups in the week before it.

    Only earlier days decide which rows exist; cnt is 0 where the date itself has no pickups.
    """
    later = counts.select("x", "y", "pickup_date", "cnt", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("back"))
    known = later.groupBy("x", "y", F.date_add("pickup_date", F.col("back")).alias("pickup_date")).agg(
        F.sum("cnt").alias("week"), *[F.sum(F.when(F.col("back") == d, F.col("cnt")).otherwise(0)).alias(f"lag_{d}") for d in lags]
    )
    return known.join(counts, ["x", "y", "pickup_date"], "left").fillna(0, ["cnt"])


def _split_date(counts: DataFrame, holdout_days: int):
    return counts.agg(F.date_sub(F.max("pickup_date"), holdout_days - 1)).scalar()


def cell_demand_forecast(spark: SparkSession, data_dir: str, holdout_days: int = 7) -> DataFrame:
    """Predicted and actual pickups on the held-out last dates, per map cell with pickups in the week before.

    The first seven dates have no full week before them and aren't learned from.
    """
    counts = materialize(daily_map_counts(spark, data_dir))
    ends = counts.agg(F.date_add(F.min("pickup_date"), 7).alias("first"), F.max("pickup_date").alias("last"))
    in_range = F.col("pickup_date").between(ends.select("first").scalar(), ends.select("last").scalar())
    panel = _week_before(counts, (1, 2, 7)).where(in_range).withColumn("weekday", F.dayofweek("pickup_date").cast("double"))
    cols = ["lag_1", "lag_2", "lag_7", "week", "weekday"]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(
        panel.withColumns({c: F.col(c).cast("double") for c in cols}).withColumn("label", F.col("cnt").cast("double"))
    )
    split = _split_date(counts, holdout_days)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(
        data.where(F.col("pickup_date") < split)
    )
    held = model.transform(data.where(F.col("pickup_date") >= split))
    return held.select(
        "x", "y", "pickup_date", F.col("cnt").alias("actual"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"), F.col("lag_1").alias("previous_day"),
    )


def daily_map_scores(counts: DataFrame) -> DataFrame:
    """Two-dimensional Gi* of each occupied map cell within its pickup date."""
    s = G.cell_scores(counts, MAP_GRID_CELLS, axes=("x", "y"), keys=("pickup_date",))
    return s.select("pickup_date", "x", "y", "getis_ord")


def hot_cell_next_day_classifier(spark: SparkSession, data_dir: str, holdout_days: int = 7) -> DataFrame:
    """Held-out predictions of tomorrow's hot-spot status per map cell."""
    counts = daily_map_counts(spark, data_dir)
    scores = daily_map_scores(counts)
    today = counts.join(scores, ["pickup_date", "x", "y"], "left").fillna(0.0, ["getis_ord"])
    tomorrow = scores.select(
        "x", "y", F.date_sub("pickup_date", 1).alias("pickup_date"),
        (F.col("getis_ord") >= HOT).cast("double").alias("label"),
    )
    last_day = counts.agg(F.max("pickup_date")).scalar()
    rows = (
        today.where(F.col("pickup_date") < last_day)
        .join(tomorrow, ["x", "y", "pickup_date"], "left")
        .fillna(0.0, ["label"])
        .withColumn("cnt_d", F.log1p(F.col("cnt").cast("double")))
    )
    data = VectorAssembler(inputCols=["cnt_d", "getis_ord"], outputCol="features").transform(rows)
    split = _split_date(counts, holdout_days)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50).fit(
        data.where(F.col("pickup_date") < split)
    )
    held = model.transform(data.where(F.col("pickup_date") >= split))
    return held.select(
        "x", "y", "pickup_date", "cnt", "getis_ord", F.col("label").cast("int").alias("hot_tomorrow"),
        F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )
