"""Alerts on price jumps, raised while odds polls land.

A late poll can fall between two earlier ones, so it may add an alert or take one back. Each micro-batch therefore
appends its quotes to a log and restates the alerts of the games it touched, from all their quotes so far.
Readers keep each game's latest statement; neither order, batch sizes nor replays change the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from huddle.sources import odds
from huddle.streaming.plays import latest_batch

JUMP = 0.05
GAME = ["league_id", "odds_game_id"]
QUOTE_SCHEMA = ("odds_game_id string, bookmaker string, poll_id bigint, polled_at timestamp, "
                "home_price double, league_id bigint")
ALERT_COLUMNS = ["league_id", "odds_game_id", "bookmaker", "poll_id", "polled_at", "previous_price", "home_price", "move"]


class AlertTables:
    """Folders of the stored quotes and alerts."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.quotes = f"{self.root}/quotes"
        self.alerts = f"{self.root}/alerts"
        self.checkpoint = f"{self.root}/_checkpoint"


def home_quotes(polls: DataFrame) -> DataFrame:
    """Every bookmaker's positive home price from the usable polls before kickoff."""
    prices = odds.book_prices(odds.game_elements(odds.valid_polls(polls)))
    return prices.filter("polled_at < commence_time and home_price > 0").select(
        "odds_game_id", "bookmaker", "poll_id", "polled_at", "home_price", "league_id")


def price_jumps(quotes: DataFrame, jump: float = JUMP) -> DataFrame:
    """Quotes whose implied home probability is more than ``jump`` away from the bookmaker's quote just before.

    Copies of a quote count once. A first quote is no jump.
    """
    before = F.lag("home_price").over(Window.partitionBy(*GAME, "bookmaker").orderBy("polled_at", "poll_id"))
    moved = (quotes.dropDuplicates([*GAME, "bookmaker", "poll_id"]).withColumn("previous_price", before)
             .withColumn("move", 1.0 / F.col("home_price") - 1.0 / F.col("previous_price")))
    return moved.filter(F.abs("move") > jump).select(*ALERT_COLUMNS)


def apply_alert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: AlertTables) -> None:
    """Store the batch's quotes and restate the alerts of its games."""
    quotes = home_quotes(batch).persist()
    quotes.hint("rebalance", F.col("league_id")).write.mode("append").partitionBy("league_id").parquet(tables.quotes)
    touched = quotes.select(*GAME).distinct()
    stored = spark.read.schema(QUOTE_SCHEMA).parquet(tables.quotes).join(touched, GAME, "left_semi")
    # A game without alerts keeps a row of its own, which replaces alerts that no longer hold.
    stated = price_jumps(stored).unionByName(touched, allowMissingColumns=True)
    stated.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(tables.alerts)
    quotes.unpersist()


def start_alert_stream(spark: SparkSession, polls: DataFrame, tables: AlertTables,
                       available_now: bool = True) -> StreamingQuery:
    """Raise alerts from a stream of odds polls; a restart resumes where the last run stopped."""
    writer = (polls.writeStream.foreachBatch(lambda df, batch_id: apply_alert_batch(spark, df, batch_id, tables))
              .option("checkpointLocation", tables.checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, tables: AlertTables) -> DataFrame:
    """The alerts that hold after all polls so far."""
    return latest_batch(spark.read.parquet(tables.alerts), *GAME).filter("bookmaker is not null").select(*ALERT_COLUMNS)
