"""Warehouse and landing tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARKINGS = "parkings"
FACTS = "availability_snapshots"
WEATHER = "weather_snapshots"
FEED_RESPONSES = "feed_responses"
LAKE_OBJECTS = "lake_objects"
CENTRE_COORDINATES = "centre_coordinates"
GAZETTEER = "gazetteer"
SEARCH_REQUESTS = "search_requests"

ALL_TABLES = (PARKINGS, FACTS, WEATHER, FEED_RESPONSES, LAKE_OBJECTS, CENTRE_COORDINATES, GAZETTEER, SEARCH_REQUESTS)

FACT_COLUMNS = [
    "id", "parking_id", "snapshot_time", "free_spaces", "occupied_spaces", "total_spaces",
    "occupancy_rate", "is_open", "is_critical", "is_full", "status", "free_ev", "free_carpool",
    "free_pmr", "temperature_c", "humidity_pct", "wind_speed_kmh", "weather_desc",
]

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parking_id", T.StringType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("free_spaces", T.IntegerType()),
    T.StructField("occupied_spaces", T.IntegerType()),
    T.StructField("total_spaces", T.IntegerType()),
    T.StructField("occupancy_rate", T.DecimalType(5, 1)),
    T.StructField("is_open", T.BooleanType()),
    T.StructField("is_critical", T.BooleanType()),
    T.StructField("is_full", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("free_ev", T.IntegerType()),
    T.StructField("free_carpool", T.IntegerType()),
    T.StructField("free_pmr", T.IntegerType()),
    T.StructField("temperature_c", T.DecimalType(4, 1)),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("wind_speed_kmh", T.DecimalType(5, 1)),
    T.StructField("weather_desc", T.StringType()),
])

PARKINGS_SCHEMA = T.StructType([
    T.StructField("parking_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("total_spaces", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("last_seen", T.TimestampType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("temperature_c", T.DecimalType(4, 1)),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("wind_speed_kmh", T.DecimalType(5, 1)),
    T.StructField("wind_direction", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("scrape_error", T.BooleanType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
