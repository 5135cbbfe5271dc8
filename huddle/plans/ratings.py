"""Elo back-tests, calibration, grid search, rankings and schedule strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators import elo, margins, metrics, victories
from huddle.plans.games import elo_history, game_summary
from huddle.session import run_dir
from huddle.sources.tables import write_parquet

GRID_K = (10, 15, 20, 25, 30, 40)
GRID_HOME_ADV = (0, 25, 50, 65, 80, 100)


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = elo_history(spark, data_dir)
    return hist.select("league_id", "season", "game_id",
                       elo.elo_probability().alias("p"), F.col("home_win").alias("y"))


def elo_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and exact AUC of the pre-game Elo forecast per league and season."""
    return metrics.loss_and_auc_by(_forecasts(spark, data_dir), ["league_id", "season"])


def elo_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Elo ratings moved further by clear wins, and score them as ``elo_backtest`` does."""
    path = f"{run_dir(spark, 'elo_margin_ratings')}/ratings"
    games = game_summary(spark, data_dir)
    write_parquet(elo.elo_history(games, by_margin=True), path)
    hist = spark.read.parquet(path)
    rows = hist.select("league_id", "season", "game_id", elo.elo_probability().alias("p"),
                       F.col("home_win").alias("y"))
    return metrics.loss_and_auc_by(rows, ["league_id", "season"])


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the Elo forecast per league from 200 fixed thresholds."""
    return metrics.binned_auc_by(_forecasts(spark, data_dir), ["league_id"])


def elo_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus observed home-win rate in ten bins, all leagues."""
    return metrics.calibration_bins(_forecasts(spark, data_dir))


def elo_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss for every (k, home advantage) of the grid; the best is flagged.

    The grid runs in one ordered pass per league; per-league sums are then
    added up.  The final ranking is over the 36 grid rows only.
    """
    per_league = elo.elo_grid_losses(game_summary(spark, data_dir), GRID_K, GRID_HOME_ADV)
    grid = (per_league.groupBy("k", "home_adv")
            .agg(F.sum("games").alias("games"), F.sum("loss_sum").alias("loss_sum"))
            .withColumn("log_loss", F.col("loss_sum") / F.col("games")))
    order = Window.orderBy(F.col("log_loss").asc(), F.col("k").asc(), F.col("home_adv").asc())
    return grid.select("k", "home_adv", "games", "log_loss",
                       (F.row_number().over(order) == 1).alias("best"))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's strength in points per season, adjusted for its opponents and for home advantage."""
    return margins.adjusted_ratings(game_summary(spark, data_dir))


def victory_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's score per season from whom it beat; wins over winning teams count most."""
    return victories.victory_scores(game_summary(spark, data_dir))


def power_rankings(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top teams of each league by current Elo (ties by team code)."""
    ratings = elo.current_elo(elo_history(spark, data_dir))
    w = Window.partitionBy("league_id").orderBy(F.col("elo").desc(), F.col("team").asc())
    ranked = ratings.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("league_id", "rank", "team", "elo", "games")


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pre-game Elo of each team's opponents, and its own, per season."""
    rows = elo.team_elo_rows(elo_history(spark, data_dir))
    return (rows.groupBy("league_id", "season", "team")
            .agg(F.count(F.lit(1)).alias("games"), F.avg("opp_elo_pre").alias("opp_elo"),
                 F.avg("elo_pre").alias("own_elo")))
