"""Serving jobs: the upcoming slate, team snapshots, matchup inputs, predictions
and the weekly report."""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.odds import american_odds, edge, edge_class, implied_probability, percent_text
from huddle.operators import elo, features, replay, serving
from huddle.operators.model import mlp_probability
from huddle.plans.games import elo_history
from huddle.plans.market import elements
from huddle.plans.training import feature_table, fit_and_save, store_feature_table
from huddle.session import run_dir
from huddle.sources import odds
from huddle.sources.plays import current_plays
from huddle.sources.tables import read_table, write_parquet

SLATE_AFTER_DAYS = 2

SLATE_COLUMNS = ["league_id", "odds_game_id", "commence_time", "home_team", "away_team",
                 "home_team_abbr", "away_team_abbr", "home_decimal_odds", "away_decimal_odds",
                 "polled_at"]


def last_played(plays: DataFrame, already_current: bool = False) -> DataFrame:
    """Each league's latest ``game_date`` over current plays (all season types).

    Pass ``already_current`` for a stored current play table, which then
    needs no second de-duplication, only a partial max per league.
    """
    cur = plays if already_current else current_plays(
        plays, ["game_id", "play_id", "league_id", "game_date", "ingested_at"])
    return cur.groupBy("league_id").agg(F.max("game_date").alias("_last"))


def slate_from(flat: DataFrame, last: DataFrame, teams: DataFrame) -> DataFrame:
    """Games kicking off at least ``SLATE_AFTER_DAYS`` after the league's last
    played date (``last``: ``league_id, _last``), each from its freshest poll,
    with team codes."""
    cutoff = F.to_timestamp(F.date_add(F.col("_last"), SLATE_AFTER_DAYS))
    upcoming = flat.join(last, "league_id").filter(F.col("commence_time") >= cutoff).drop("_last")
    latest = odds.latest_by(upcoming, ["league_id", "odds_game_id"])
    return odds.resolve_teams(latest, teams).select(*SLATE_COLUMNS)


def upcoming_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games still to be played with their freshest prices and team codes."""
    flat = odds.flatten_odds(elements(spark, data_dir))
    return slate_from(flat, last_played(read_table(spark, data_dir, "plays")),
                      read_table(spark, data_dir, "teams"))


def team_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest serving state of every team."""
    feats = store_feature_table(spark, data_dir, run_dir(spark, "team_snapshot"))
    return serving.team_snapshot(feats)


def _matchups(spark: SparkSession, data_dir: str, feats: DataFrame,
              current: DataFrame | None = None) -> DataFrame:
    if current is None:
        slate = upcoming_slate(spark, data_dir)
    else:
        slate = slate_from(odds.flatten_odds(elements(spark, data_dir)),
                           last_played(current, already_current=True),
                           read_table(spark, data_dir, "teams"))
    return serving.matchup_inputs(slate, serving.team_snapshot(feats))


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model inputs of every upcoming game."""
    feats = store_feature_table(spark, data_dir, run_dir(spark, "matchup_features"))
    return _matchups(spark, data_dir, feats).select(
        "league_id", "odds_game_id", "features", "home_has_history", "away_has_history")


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far inputs at prediction time are from trained ones, replayed over all played games."""
    return serving.serving_skew(feature_table(spark, data_dir))


PREDICTION_COLUMNS = ["league_id", "odds_game_id", "commence_time", "home_team", "away_team",
                      "home_team_abbr", "away_team_abbr", "home_decimal_odds",
                      "away_decimal_odds", "home_win_prob", "away_win_prob",
                      "home_implied_prob", "away_implied_prob", "home_edge", "away_edge"]


def score_matchups(matchups: DataFrame, scaler: DataFrame,
                   model: MultilayerPerceptronClassificationModel) -> DataFrame:
    """Win probabilities from stored scaler statistics and model, with the
    market's implied probabilities and the edges."""
    means, sds = features.scaler_values(scaler)
    scaled = matchups.withColumn("scaled", features.scale(F.col("features"), means, sds))
    scored = mlp_probability(model, scaled)
    return scored.select(
        *SLATE_COLUMNS[:-1], "home_win_prob",
        (1.0 - F.col("home_win_prob")).alias("away_win_prob"),
        implied_probability("home_decimal_odds").alias("home_implied_prob"),
        implied_probability("away_decimal_odds").alias("away_implied_prob"),
    ).withColumn("home_edge", edge("home_win_prob", "home_implied_prob")) \
        .withColumn("away_edge", edge("away_win_prob", "away_implied_prob")) \
        .select(*PREDICTION_COLUMNS)


def predict_from_artifacts(spark: SparkSession, data_dir: str, artifacts: str,
                           out_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Load the stored scaler and model, score the slate, write the predictions.

    ``current`` is an optional stored current play table for the slate cut-off.
    """
    feats = spark.read.schema(features.FEATURE_TABLE_SCHEMA).parquet(f"{artifacts}/features")
    scaler = spark.read.parquet(f"{artifacts}/scaler")
    model = MultilayerPerceptronClassificationModel.load(f"{artifacts}/model")
    predictions = score_matchups(_matchups(spark, data_dir, feats, current), scaler, model)
    write_parquet(predictions, f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions").select(*PREDICTION_COLUMNS)


def predict_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole serving job: train and store the model, then score the slate with it."""
    prep, _ = fit_and_save(spark, data_dir, "predict_matchups")
    return predict_from_artifacts(spark, data_dir, prep.out_dir, prep.out_dir)


REPORT_COLUMNS = ["league_id", "odds_game_id", "home_team", "away_team", "home_us_odds",
                  "away_us_odds", "home_win_prob", "away_win_prob", "home_edge", "away_edge",
                  "home_edge_class", "away_edge_class"]


def report_from(predictions: DataFrame) -> DataFrame:
    """Teams, US odds, one-decimal percentages and edge classes."""
    return predictions.select(
        "league_id", "odds_game_id", "home_team", "away_team",
        american_odds("home_decimal_odds").alias("home_us_odds"),
        american_odds("away_decimal_odds").alias("away_us_odds"),
        percent_text("home_win_prob").alias("home_win_prob"),
        percent_text("away_win_prob").alias("away_win_prob"),
        percent_text("home_edge").alias("home_edge"),
        percent_text("away_edge").alias("away_edge"),
        edge_class("home_edge").alias("home_edge_class"),
        edge_class("away_edge").alias("away_edge_class"))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report table, written next to the predictions."""
    predictions = predict_matchups(spark, data_dir)
    out = run_dir(spark, "prediction_report")
    write_parquet(report_from(predictions), f"{out}/report")
    return spark.read.parquet(f"{out}/report").select(*REPORT_COLUMNS)


def winners_from(predictions: DataFrame) -> DataFrame:
    p = F.col("home_win_prob")
    return predictions.select(
        "league_id", "odds_game_id",
        F.when(p > 0.5, F.col("home_team")).when(p < 0.5, F.col("away_team")).alias("winner"),
        F.greatest(p, 1.0 - p).alias("confidence"))


def predicted_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favoured side of each upcoming game and the model's confidence."""
    return winners_from(predict_matchups(spark, data_dir))


def elo_slate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge of the current Elo forecast over the market for each upcoming game."""
    ratings = elo.current_elo(elo_history(spark, data_dir))
    slate = upcoming_slate(spark, data_dir)
    home = ratings.select("league_id", F.col("team").alias("home_team_abbr"),
                          F.col("elo").alias("_h"))
    away = ratings.select("league_id", F.col("team").alias("away_team_abbr"),
                          F.col("elo").alias("_a"))
    j = (slate.join(home, ["league_id", "home_team_abbr"], "left")
         .join(away, ["league_id", "away_team_abbr"], "left")
         .withColumn("_h", F.coalesce("_h", F.lit(elo.DEFAULT_BASE)))
         .withColumn("_a", F.coalesce("_a", F.lit(elo.DEFAULT_BASE))))
    p = elo.elo_probability("_h", "_a")
    return j.select(
        "league_id", "odds_game_id", p.alias("home_elo_prob"),
        (1.0 - p).alias("away_elo_prob"),
        edge(p, implied_probability("home_decimal_odds")).alias("home_edge"),
        edge(1.0 - p, implied_probability("away_decimal_odds")).alias("away_edge"))


def replayed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Elo edges that each odds poll would have shown, from only the results that had landed by then.

    Unlike ``elo_slate_edges``, which knows every result, this tells what a bet could have relied on.
    """
    flat = odds.flatten_odds(elements(spark, data_dir)).where("commence_time > polled_at")
    asked = odds.resolve_teams(flat, read_table(spark, data_dir, "teams")).checkpoint()
    plays = read_table(spark, data_dir, "plays").select(
        "game_id", "play_id", "league_id", "season", "season_type", "game_date", "home_team", "away_team",
        "home_score", "away_score", "game_seconds_remaining", "ingested_at")
    changes = replay.result_changes(replay.known_from(plays, asked))
    p = elo.elo_probability("home_elo", "away_elo")
    return asked.join(replay.ratings_at_polls(changes, asked), ["poll_id", "odds_game_id"]).select(
        "poll_id", "league_id", "odds_game_id", "polled_at", "home_elo", "away_elo",
        edge(p, implied_probability("home_decimal_odds")).alias("home_edge"),
        edge(1.0 - p, implied_probability("away_decimal_odds")).alias("away_edge"))
