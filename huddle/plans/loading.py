"""Landing, validating and storing play records; load sanity checks.

The stored play table is partitioned by ``league_id`` and ``season`` so that
readers prune whole leagues and seasons and a backfill rewrites only the
partitions it rebuilds.  Every run writes into its own new folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import run_dir
from huddle.sources.plays import (PLAY_COLUMNS, PLAY_KEY, PLAY_SCHEMA, current_plays, in_seasons,
                                  read_plays_exchange, split_valid, write_plays_exchange)
from huddle.sources.tables import read_stored, read_table, write_parquet

PLAY_PARTITIONS = ["league_id", "season"]
DEFAULT_BACKFILL_SEASONS = (2024, 2025)


def clustered_for_write(df: DataFrame) -> DataFrame:
    """Bring the rows of a league's season together before a partitioned write.

    Adaptive execution joins small partitions and splits large ones, so a small
    season becomes one file and a large one is written by many tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in PLAY_PARTITIONS])


def store_plays(df: DataFrame, path: str) -> None:
    write_parquet(clustered_for_write(df.select(*PLAY_COLUMNS)), path, PLAY_PARTITIONS)


def moved_games(plays: DataFrame) -> DataFrame:
    """Games whose plays landed under several leagues or seasons, as a correction may bring about, with the first of them."""
    places = plays.select("game_id", *PLAY_PARTITIONS).distinct()
    return (places.groupBy("game_id").agg(F.count(F.lit(1)).alias("_places"), F.min(F.struct(*PLAY_PARTITIONS)).alias("_place"))
            .filter("_places > 1").select(F.col("game_id").alias("_moved"), "_place"))


def latest_plays_by_season(plays: DataFrame, moved: DataFrame) -> DataFrame:
    """The current version of every play, lying together by league and season.

    All versions of a play must meet in one task. They do where plays are brought together by league, season
    and game, if those of ``moved`` games all go to one place. So the plays are shuffled once, both to find the
    current versions and to write them by league and season.
    """
    found = plays.select(*PLAY_COLUMNS).join(moved, F.col("game_id").eqNullSafe(F.col("_moved")), "left")
    place = [F.when(F.col("_place").isNull(), F.col(c)).otherwise(F.col("_place")[c]).alias(f"_{c}") for c in PLAY_PARTITIONS]
    placed = found.select(*PLAY_COLUMNS, *place)
    names = [f"_{c}" for c in PLAY_PARTITIONS]
    rest = [c for c in PLAY_COLUMNS if c not in PLAY_KEY]
    latest = (placed.repartitionByRange(*names, "game_id").groupBy(*names, *PLAY_KEY)
              .agg(F.max_by(F.struct(*rest), "ingested_at").alias("_v")))
    return latest.select(*PLAY_KEY, *[F.col("_v")[c].alias(c) for c in rest]).select(*PLAY_COLUMNS)


def store_current_plays(plays: DataFrame, path: str) -> None:
    """Store the latest landed version of every play by league and season."""
    moved = moved_games(plays).persist()
    moved.count()  # Spark then knows how few they are, and joins them without a shuffle
    write_parquet(latest_plays_by_season(plays, moved), path, PLAY_PARTITIONS)
    moved.unpersist()


def read_stored_plays(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored play table; partition columns get their declared types."""
    return read_stored(spark, path, PLAY_SCHEMA).select(*PLAY_COLUMNS)


def ingest_plays_into(spark: SparkSession, plays: DataFrame, out_dir: str) -> DataFrame:
    """Store distinct valid rows and quarantine invalid ones with a reason.

    A rerun after a stop writes a fresh, complete table instead of appending
    to a partial one, so no row is ever stored twice.
    """
    valid, invalid = split_valid(plays)
    write_parquet(invalid, f"{out_dir}/quarantine")
    write_parquet(valid, f"{out_dir}/plays", PLAY_PARTITIONS)  # already lies together by league and season
    return read_stored_plays(spark, f"{out_dir}/plays")


def ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed's play records with the declared schema."""
    return ingest_plays_into(spark, read_table(spark, data_dir, "plays"),
                             run_dir(spark, "ingest_plays"))


def upsert_plays(spark: SparkSession, stored_path: str | None, landed: DataFrame,
                 out_path: str) -> DataFrame:
    """Write the merge of a stored version and a landed batch as a new version; of each play the latest landing wins.

    The merge is idempotent and order-free: applying batches in any order,
    any number of times, gives the same table.
    """
    stored = (read_stored_plays(spark, stored_path) if stored_path
              else spark.createDataFrame([], PLAY_SCHEMA))
    store_current_plays(stored.select(*PLAY_COLUMNS).unionByName(landed.select(*PLAY_COLUMNS)), out_path)
    return read_stored_plays(spark, out_path)


def current_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed play records into a new stored play table."""
    out = run_dir(spark, "current_plays")
    return upsert_plays(spark, None, read_table(spark, data_dir, "plays"), f"{out}/plays")


def plays_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the current plays over as CSV and return them as read back."""
    path = f"{run_dir(spark, 'plays_csv')}/plays"
    write_plays_exchange(current_plays(read_table(spark, data_dir, "plays")), path)
    return read_plays_exchange(spark, path)


def backfill_into(spark: SparkSession, plays: DataFrame, table_path: str,
                  seasons: Iterable[int]) -> DataFrame:
    """Rebuild the chosen seasons of a stored table; other seasons stay as they are.

    Dynamic partition overwrite replaces exactly the ``(league_id, season)`` partitions the written
    rows fall into. A stored partition without any rebuilt play gets an empty file in its place, so that
    its old rows go as well.
    """
    chosen = sorted({int(s) for s in seasons})
    stored = in_seasons(read_stored_plays(spark, table_path), chosen).select(*PLAY_PARTITIONS).distinct()
    rebuilt = in_seasons(current_plays(plays), chosen).select(*PLAY_COLUMNS)
    gone = stored.join(rebuilt, PLAY_PARTITIONS, "left_anti").collect()  # a row per league and season at most
    clustered_for_write(rebuilt).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*PLAY_PARTITIONS).parquet(table_path)
    for part in gone:
        folder = "/".join(f"{c}={part[c]}" for c in PLAY_PARTITIONS)
        rebuilt.drop(*PLAY_PARTITIONS).limit(0).write.mode("overwrite").parquet(f"{table_path}/{folder}")
    return in_seasons(read_stored_plays(spark, table_path), chosen)


def backfill_seasons(spark: SparkSession, data_dir: str,
                     seasons: Iterable[int] = DEFAULT_BACKFILL_SEASONS) -> DataFrame:
    """Store the current plays, then rebuild the chosen seasons only."""
    plays = read_table(spark, data_dir, "plays")
    table = f"{run_dir(spark, 'backfill_seasons')}/plays"
    store_current_plays(plays, table)
    return backfill_into(spark, plays, table, seasons)


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current plays per season, all leagues and season types."""
    plays = current_plays(read_table(spark, data_dir, "plays"),
                          ["game_id", "play_id", "season", "ingested_at"])
    return plays.groupBy("season").agg(F.count(F.lit(1)).alias("plays"))


def play_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league: repeats, corrections, missing fields and inconsistent scores.

    Three partial aggregations, each shrinking the data before its shuffle:
    landings per play version, versions per play (carrying the current
    version's fields), then plays per game.
    """
    plays = read_table(spark, data_dir, "plays")
    fields = ["posteam", "epa", "game_seconds_remaining", "home_score", "away_score"]
    versions = (plays.groupBy("league_id", "game_id", "play_id", "ingested_at")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first(F.struct(*fields)).alias("v")))
    per_play = (versions.groupBy("league_id", "game_id", "play_id")
                .agg(F.sum("copies").alias("rows"),
                     F.count(F.lit(1)).alias("versions"),
                     F.max_by("v", "ingested_at").alias("v")))
    cur = per_play.select("league_id", "game_id", "rows", "versions",
                          *[F.col("v")[c].alias(c) for c in fields])
    per_game = (cur.groupBy("league_id", "game_id")
                .agg(F.sum("rows").alias("rows"),
                     F.sum(F.col("rows") - F.col("versions")).alias("repeated_rows"),
                     F.sum((F.col("versions") > 1).cast("long")).alias("corrected_plays"),
                     F.count(F.lit(1)).alias("plays"),
                     F.sum(F.col("posteam").isNull().cast("long")).alias("null_posteam"),
                     F.sum(F.col("epa").isNull().cast("long")).alias("null_epa"),
                     F.sum(F.col("game_seconds_remaining").isNull().cast("long"))
                     .alias("null_clock"),
                     F.min("home_score").alias("h_min"), F.max("home_score").alias("h_max"),
                     F.min("away_score").alias("a_min"), F.max("away_score").alias("a_max")))
    inconsistent = (F.col("h_min").isNull() | F.col("a_min").isNull()
                    | (F.col("h_min") != F.col("h_max")) | (F.col("a_min") != F.col("a_max")))
    return (per_game.groupBy("league_id")
            .agg(F.sum("rows").alias("rows"), F.sum("repeated_rows").alias("repeated_rows"),
                 F.sum("corrected_plays").alias("corrected_plays"),
                 F.sum("plays").alias("plays"), F.sum("null_posteam").alias("null_posteam"),
                 F.sum("null_epa").alias("null_epa"), F.sum("null_clock").alias("null_clock"),
                 F.count(F.lit(1)).alias("games"),
                 F.sum(inconsistent.cast("long")).alias("inconsistent_score_games")))


LATE_AFTER_DAYS = 3


def late_arrivals(spark: SparkSession, data_dir: str,
                  late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Games whose rows kept landing at least ``late_after_days`` after game day."""
    plays = read_table(spark, data_dir, "plays").select(
        "league_id", "game_id", "play_id", "game_date", "ingested_at")
    distinct = plays.dropDuplicates(["game_id", "play_id", "ingested_at"])
    cutoff = F.to_timestamp(F.date_add(F.col("game_date"), late_after_days))
    late = (F.col("ingested_at") >= cutoff).cast("long")
    per_game = (distinct.groupBy("league_id", "game_id")
                .agg(F.min("game_date").alias("game_date"), F.sum(late).alias("late_rows"),
                     F.min("ingested_at").alias("first_landing"),
                     F.max("ingested_at").alias("last_landing")))
    return per_game.filter(F.col("late_rows") > 0)
