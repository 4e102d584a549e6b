"""Readers for the trip, zone, fix and study-area tables, and result sinks.

Tables are read with declared schemas, never inferred. Parquet is the default
format; the same rows may also arrive as headerless delimited text (';' for trip
lines, a tab for zone lines), which the readers accept when a path does not end in
'.parquet'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_code", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("dropoff_time", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_point", T.StringType()),
        T.StructField("dropoff_point", T.StringType()),
        T.StructField("medallion", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("memo", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("rect_text", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("zone_set", T.StringType()),
    ]
)

FIX_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("fix_ts", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("pickup_point", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
    ]
)

STUDY_AREA_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("min_lon", T.DoubleType()),
        T.StructField("min_lat", T.DoubleType()),
        T.StructField("max_lon", T.DoubleType()),
        T.StructField("max_lat", T.DoubleType()),
        T.StructField("cell_deg", T.DoubleType()),
        T.StructField("first_day", T.IntegerType()),
        T.StructField("last_day", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS = {
    "trip_points": TRIP_SCHEMA,
    "zone_boxes": ZONE_SCHEMA,
    "trip_fixes": FIX_SCHEMA,
    "study_areas": STUDY_AREA_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named Parquet tables of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trip lines from a Parquet table or headerless ';'-separated text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TRIP_SCHEMA).parquet(path)
    return spark.read.schema(TRIP_SCHEMA).option("sep", ";").option("header", "false").option(
        "mode", "PERMISSIVE"
    ).csv(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zone lines from a Parquet table or headerless tab-separated text.

    Text is read line by line so that empty lines survive (as malformed zones);
    the rectangle is the first tab-separated field, kept verbatim.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(ZONE_SCHEMA).parquet(path)
    return spark.read.text(path).select(F.get(F.split("value", "\t"), 0).alias("rect_text"))


def write_single_csv(df: DataFrame, path: str, order: list, columns: list | None = None) -> None:
    """Write df as one headerless CSV file in the given order, replacing the folder.

    The result is moved to a single task by a shuffle (so upstream stages keep their
    parallelism) and sorted there; text holding commas is quoted. ``columns`` picks
    the written columns after sorting, so the order may use columns not written.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order)
    if columns is not None:
        ordered = ordered.select(*columns)
    (
        ordered
        .write.mode("overwrite")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a headerless result CSV written by ``write_single_csv``."""
    return spark.read.schema(schema).option("header", "false").csv(path)
