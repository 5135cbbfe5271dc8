"""Game-level tables built from current regular-season plays.

* ``team_game_stats`` -- offence of each team in each game
* ``game_summary``    -- one row per game with teams, date, score and label
* ``game_table``      -- the summary with both sides' statistics side by side
* ``team_games``      -- the long form: two rows per game, one per side

All of them are aggregations with map-side partial aggregation: a game's
roughly 170 plays shrink to one row per game (and team) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.plays import is_play, success, turnover

# Columns of the play table the game-level jobs read.
GAME_PLAY_COLUMNS = ["game_id", "play_id", "league_id", "season", "season_type", "game_date",
                     "home_team", "away_team", "posteam", "play_type", "yards_gained", "epa",
                     "pass_attempt", "rush_attempt", "interception", "fumble_lost",
                     "game_seconds_remaining", "home_score", "away_score", "ingested_at"]

# Those that the game summary alone needs.
SUMMARY_PLAY_COLUMNS = ["game_id", "play_id", "league_id", "season", "season_type", "game_date", "home_team",
                        "away_team", "game_seconds_remaining", "home_score", "away_score", "ingested_at"]

STAT_COLUMNS = ["plays", "turnovers", "pass_attempts", "rush_attempts",
                "epa_per_play", "yards_per_play", "success_rate"]

SUMMARY_COLUMNS = ["league_id", "game_id", "season", "game_date", "home_team", "away_team",
                   "home_score", "away_score", "home_margin", "home_win"]


def play_flags(reg_plays: DataFrame) -> DataFrame:
    """Possession plays with the three per-play flags."""
    return (reg_plays.filter(F.col("posteam").isNotNull())
            .select("game_id", "play_id", "league_id", "posteam",
                    is_play().alias("is_play"), turnover().alias("turnover"),
                    success().alias("success")))


def _clock_order(value: str) -> Column:
    """Sort key: clock ascending with NULL clocks last, ties broken by value."""
    clock = F.col("game_seconds_remaining")
    return F.struct(clock.isNull().cast("int").alias("n"), clock.alias("c"),
                    F.col(value).alias("v"))


def _first_key(value: str) -> Column:
    return F.min(F.when(F.col(value).isNotNull(), _clock_order(value)))


def _last_key(value: str) -> Column:
    return F.max(F.when(F.col(value).isNotNull(), _clock_order(value)))


SUMMARY_FIRST = ["season", "game_date", "home_team", "away_team"]
SUMMARY_LAST = ["home_score", "away_score"]


def summary_keys() -> list[Column]:
    """Aggregates from which ``summary_from_rollup`` takes a game's teams, date and scores."""
    return [*[_first_key(c).alias(f"_first_{c}") for c in SUMMARY_FIRST],
            *[_last_key(c).alias(f"_last_{c}") for c in SUMMARY_LAST]]


def game_rollup(reg_plays: DataFrame, by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """One pass over the plays: a row per ``(league_id, game_id, posteam)``.

    ``by`` adds grouping columns and ``more`` aggregates, for readers that need other facts of the same plays.

    Each row carries the team's offensive statistics and, for the game
    summary, the clock-ordered first and last keys of its rows (rows without
    a possession team form their own group).  Both the statistics and the
    summary derive from this table, and current plays already lie
    together by game, so no further shuffle is needed.
    """
    return (reg_plays.groupBy("league_id", "game_id", "posteam", *by)
            .agg(F.sum(is_play().cast("long")).alias("plays"),
                 F.sum(turnover().cast("long")).alias("turnovers"),
                 F.coalesce(F.sum(F.col("pass_attempt").cast("long")), F.lit(0).cast("long"))
                 .alias("pass_attempts"),
                 F.coalesce(F.sum(F.col("rush_attempt").cast("long")), F.lit(0).cast("long"))
                 .alias("rush_attempts"),
                 F.avg("epa").alias("epa_per_play"),
                 F.avg("yards_gained").alias("yards_per_play"),
                 F.avg(success().cast("double")).alias("success_rate"),
                 *summary_keys(), *more))


def stats_from_rollup(rollup: DataFrame) -> DataFrame:
    """Offensive statistics per ``(league_id, game_id, team)``."""
    return rollup.filter(F.col("posteam").isNotNull()).select(
        "league_id", "game_id", F.col("posteam").alias("team"), *STAT_COLUMNS)


def summary_from_rollup(rollup: DataFrame, *more: str) -> DataFrame:
    """One row per game: first non-NULL teams, season and date in clock
    order, last non-NULL scores, margin and label.

    With ``more`` grouping columns there is one row per game and their values.
    """
    games = (rollup.groupBy("league_id", "game_id", *more)
             .agg(*[F.min(f"_first_{c}")["v"].alias(c) for c in SUMMARY_FIRST],
                  *[F.max(f"_last_{c}")["v"].alias(c) for c in SUMMARY_LAST]))
    return with_outcome(games).select(*SUMMARY_COLUMNS, *more)


def team_game_stats(reg_plays: DataFrame) -> DataFrame:
    """Offensive statistics per ``(league_id, game_id, team)``.

    Means cover every possession row (``no_play`` included) and skip NULLs;
    sums of all-NULL attempts are 0.
    """
    return stats_from_rollup(game_rollup(reg_plays))


def with_outcome(games: DataFrame) -> DataFrame:
    """Add ``home_margin`` and the label ``home_win`` (a tie or no score is 0)."""
    margin = F.col("home_score") - F.col("away_score")
    return (games.withColumn("home_margin", margin)
            .withColumn("home_win", F.when(margin > 0, 1).otherwise(0)))


def game_summary(reg_plays: DataFrame) -> DataFrame:
    """One row per regular-season game (every game with a current play), from ``SUMMARY_PLAY_COLUMNS``."""
    return summary_from_rollup(reg_plays.groupBy("league_id", "game_id").agg(*summary_keys()))


def _side(stats: DataFrame, side: str) -> DataFrame:
    return stats.select("game_id", F.col("team").alias(f"{side}_team"),
                        *[F.col(c).alias(f"{side}_{c}") for c in STAT_COLUMNS])


def game_table(summary: DataFrame, stats: DataFrame) -> DataFrame:
    """The game summary with home and away statistics; a side without
    possession rows keeps NULL statistics and the game is kept."""
    wide = (summary.join(_side(stats, "home"), ["game_id", "home_team"], "left")
            .join(_side(stats, "away"), ["game_id", "away_team"], "left"))
    return wide.select(*SUMMARY_COLUMNS,
                       *[f"home_{c}" for c in STAT_COLUMNS],
                       *[f"away_{c}" for c in STAT_COLUMNS])


def team_games(table: DataFrame, values: tuple[str, ...] = ("epa_per_play", "success_rate",
                                                              "turnovers")) -> DataFrame:
    """Two rows per game, one per side, with that side's values.

    A single ``inline`` over a two-element array unpivots in one scan, with
    no union and no second read of the game table.
    """
    def side(name: str) -> Column:
        return F.struct(F.col(f"{name}_team").alias("team"), F.lit(name).alias("side"),
                        *[F.col(f"{name}_{v}").alias(v) for v in values])

    return table.select("league_id", "game_id", "game_date",
                        F.inline(F.array(side("home"), side("away")))) \
        .select("league_id", "game_id", "team", "side", "game_date", *values)
