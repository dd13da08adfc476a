"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring it) keeps column types
stable across files and lets the Parquet reader prune columns and push
filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_STATUS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp_utc", T.TimestampNTZType()),
])

STATUS_FEED = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp_utc", T.StringType()),
])

MENU_HOURS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("start_time_local", T.StringType()),
    T.StructField("end_time_local", T.StringType()),
])

STORE_TIMEZONE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("timezone_str", T.StringType()),
])

STUDENTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("course", T.StringType()),
    T.StructField("gpa", T.DoubleType()),
])

STUDENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("course", T.StringType()),
    T.StructField("gpa", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("population", T.LongType()),
])

CITY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("observation_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("weathercode", T.IntegerType()),
])

SCHEMAS = {
    "store_status": STORE_STATUS,
    "status_feed": STATUS_FEED,
    "menu_hours": MENU_HOURS,
    "store_timezone": STORE_TIMEZONE,
    "students": STUDENTS,
    "student_requests": STUDENT_REQUESTS,
    "cities": CITIES,
    "city_requests": CITY_REQUESTS,
    "weather_observations": WEATHER_OBSERVATIONS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables of ``root``, in the order given."""
    return [read_table(spark, root, n) for n in names]
