"""Jobs from the landed play table to game, form and rating tables.

Every job takes ``(spark, data_dir)``: the folder holding the feed's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import elo, form, games
from huddle.sources.plays import current_plays, regular_season
from huddle.sources.tables import read_table


def reg_current_plays(spark: SparkSession, data_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """Current versions of the regular-season plays (only the needed columns)."""
    plays = read_table(spark, data_dir, "plays")
    return regular_season(current_plays(plays, columns or games.GAME_PLAY_COLUMNS))


def play_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regular-season possession play flagged as real play, turnover, success."""
    return games.play_flags(reg_current_plays(spark, data_dir))


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive statistics of each team in each regular-season game."""
    return games.team_game_stats(reg_current_plays(spark, data_dir))


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games with teams, date, final score and label."""
    return games.game_summary(reg_current_plays(spark, data_dir))


def game_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games with both sides' statistics.

    The rollup per game and team is stored, so the plays are read and shuffled once.
    """
    rollup = games.game_rollup(reg_current_plays(spark, data_dir)).checkpoint(eager=True)
    return games.game_table(games.summary_from_rollup(rollup), games.stats_from_rollup(rollup))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per regular-season game with that side's statistics."""
    return games.team_games(game_table(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean form over each team's three previous games."""
    return form.rolling_form(team_games(spark, data_dir))


def ewma_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged EWMA form in spans 3 and 7."""
    return form.ewma_form(team_games(spark, data_dir))


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest before each team game."""
    summary = game_summary(spark, data_dir)
    long = summary.selectExpr(
        "league_id", "game_id", "game_date",
        "inline(array(named_struct('team', home_team), named_struct('team', away_team)))")
    return form.rest_table(long)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling means, EWMAs and rest days of every team going into every game."""
    return form.team_form(team_games(spark, data_dir))


def elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regular-season game with pre- and post-game ratings."""
    return elo.elo_history(game_summary(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-game Elo ratings of both teams for every regular-season game."""
    return elo.elo_ratings(elo_history(spark, data_dir))


def current_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rating after all its regular-season games."""
    return elo.current_elo(elo_history(spark, data_dir))
