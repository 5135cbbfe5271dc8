"""Odds payloads saved as files, one JSON answer per request.

A file holds the body alone. Its name tells the rest: poll id, league id, poll time in microseconds since 1970 and HTTP
status, joined by underscores, as in ``17_4_1725184800000000_200.json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from huddle.session import pin_utc
from huddle.sources import odds
from huddle.sources.tables import ODDS_FEED_SCHEMA

NAME_PATTERN = r"^(\d+)_(\d+)_(\d+)_(\d+)\.json$"
STORED_SCHEMA = "poll_id bigint, league_id bigint, sport_key string, polled_at timestamp, http_status int, body string, status string"


def payload_name() -> Column:
    """The file name of a poll."""
    parts = F.concat_ws("_", "poll_id", "league_id", F.unix_micros("polled_at"), "http_status")
    return F.concat(parts, F.lit(".json"))


def _polls(files: DataFrame) -> DataFrame:
    """Each file as a poll with its status; a file with any other name is a failed request."""
    def part(i: int) -> Column:
        return F.regexp_extract(F.col("_metadata.file_name"), NAME_PATTERN, i).try_cast("bigint")

    polls = files.select(
        part(1).alias("poll_id"), part(2).alias("league_id"), F.lit(None).cast("string").alias("sport_key"),
        F.timestamp_micros(part(3)).alias("polled_at"), F.coalesce(part(4), F.lit(0)).cast("int").alias("http_status"),
        F.col("value").alias("body"))
    return polls.withColumn("status", odds.poll_status())


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """All files of a folder as polls with their ``status``."""
    pin_utc(spark)
    return _polls(spark.read.text(path, wholetext=True))


def start_payload_stream(spark: SparkSession, path: str, out: str, files_per_batch: int = 1000,
                         available_now: bool = True) -> StreamingQuery:
    """Store files as they arrive, each once, below ``out``; unusable ones go to partitions of their own."""
    pin_utc(spark)
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path, wholetext=True)
    writer = (_polls(files).writeStream.format("parquet").partitionBy("status").option("path", f"{out}/polls")
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_stored_polls(spark: SparkSession, out: str) -> DataFrame:
    """The polls that ``start_payload_stream`` has stored below ``out``."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{out}/polls")


def usable_quotes(polls: DataFrame) -> DataFrame:
    """One row per quoted outcome of the usable polls."""
    usable = polls.filter(F.col("status") == "ok").select(*ODDS_FEED_SCHEMA.fieldNames())
    return odds.odds_quotes(odds.game_elements(odds.valid_polls(usable)))


def quarantined(polls: DataFrame) -> DataFrame:
    """The polls of failed requests and of bodies that are no JSON array."""
    return polls.filter(F.col("status") != "ok")
