"""Keeps the scored slate current as odds and plays land.

New odds change the slate's prices, new plays the teams' form.  Either way the
slate is scored anew with the stored model, from snapshots of the teams.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import features, games, serving
from huddle.plans.serving import score_matchups, slate_from
from huddle.plans.training import feature_table_of
from huddle.sources.plays import regular_season
from huddle.streaming.plays import read_play_log


@dataclass
class SlateModel:
    """A stored model with its scaling and feature table, and the team dictionary."""
    model: MultilayerPerceptronClassificationModel
    scaler: DataFrame
    trained_on: DataFrame
    teams: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, artifacts: str, teams: DataFrame) -> SlateModel:
        return cls(MultilayerPerceptronClassificationModel.load(f"{artifacts}/model"),
                   spark.read.parquet(f"{artifacts}/scaler"),
                   spark.read.schema(features.FEATURE_TABLE_SCHEMA).parquet(f"{artifacts}/features"), teams)

    def score(self, prices: DataFrame, last: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Win probabilities of the games that follow each league's ``last`` played date, from the teams' ``snapshot``."""
        slate = slate_from(prices, last, self.teams)
        return score_matchups(serving.matchup_inputs(slate, snapshot), self.scaler, self.model)


def after_odds(slate: SlateModel, last: DataFrame) -> Callable[[SparkSession, DataFrame], DataFrame]:
    """A scorer for the odds stream: new prices, the form that the model was trained on.

    Odds change neither the played dates nor the form, so both are stored once instead of derived in every batch.
    """
    last = last.checkpoint(eager=True)
    snapshot = serving.team_snapshot(slate.trained_on).checkpoint(eager=True)
    return lambda spark, prices: slate.score(prices, last, snapshot)


def played_games(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each league's last played date, and the rollup of regular-season games, from one pass over current plays."""
    rollup = games.game_rollup(plays, by=["season_type"], more=[F.max("game_date").alias("_last")]).checkpoint(eager=True)
    return rollup.groupBy("league_id").agg(F.max("_last").alias("_last")), regular_season(rollup)


def after_plays(slate: SlateModel, plays_path: str, prices_path: str,
                out_path: str) -> Callable[[SparkSession, int], None]:
    """A step for the play stream: rebuild the form from the stored plays and append the scored slate."""
    def rescore(spark: SparkSession, batch_id: int) -> None:
        last, rollup = played_games(read_play_log(spark, plays_path, games.GAME_PLAY_COLUMNS))
        scored = slate.score(spark.read.parquet(prices_path), last, serving.team_snapshot(feature_table_of(rollup)))
        scored.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)
    return rescore


def latest_predictions(spark: SparkSession, path: str) -> DataFrame:
    """What the latest batch appended, each row once."""
    log = spark.read.parquet(path)
    last = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, "batch_id", "left_semi").drop("batch_id").distinct()
