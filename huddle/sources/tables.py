"""Readers of the feed's tables and writers of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from huddle.session import pin_utc
from huddle.sources.plays import PLAY_SCHEMA

TEAM_SCHEMA = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("team_code", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

LEAGUE_SCHEMA = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("league_code", T.StringType()),
    T.StructField("league_name", T.StringType()),
    T.StructField("sport_key", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

ODDS_FEED_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("sport_key", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {"plays": PLAY_SCHEMA, "teams": TEAM_SCHEMA, "leagues": LEAGUE_SCHEMA,
           "odds_feed": ODDS_FEED_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the feed's tables with its declared schema (UTC session clock)."""
    pin_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; the path must not exist yet (runs never overwrite)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, for hand-off to spreadsheet users."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload a stored table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
