"""Who started as passer in each game, and how well they had passed for the team before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.games import summary_from_rollup, summary_keys, team_games

TEAM_GAME = ["league_id", "game_id", "team", "game_date"]


def passing_rollup(reg_plays: DataFrame) -> DataFrame:
    """One pass over the plays: a row per game, team in possession and passer.

    ``reg_plays`` carry the name in ``passer``. Other plays, and passes that name nobody, share the
    team's row without a passer, which only tells that the game took place.
    """
    thrown = F.when(F.col("posteam").isNotNull() & (F.col("pass_attempt") == 1), F.col("passer"))
    return (reg_plays.withColumn("passer", thrown).groupBy("league_id", "game_id", "posteam", "passer")
            .agg(F.count(F.lit(1)).alias("attempts"), F.sum("epa").alias("epa"), F.count("epa").alias("valued"),
                 F.min("play_id").alias("first_play"), *summary_keys()))


def starting_passer_form(rollup: DataFrame) -> DataFrame:
    """One row per team game: the starter, whether that was a change, and their earlier passing for the team.

    The starter threw the team's first pass that names anyone. A change is told against the last
    known starter of the team's earlier games. Earlier passes count whether they started or not.
    """
    sides = team_games(summary_from_rollup(rollup), ()).select(*TEAM_GAME)
    thrown = rollup.where("passer is not null").select(
        "league_id", "game_id", F.col("posteam").alias("team"), "passer", "attempts", "epa", "valued", "first_play")
    rows = sides.join(thrown, ["league_id", "game_id", "team"], "left")

    games = Window.partitionBy("league_id", "team").orderBy("game_date", "game_id")
    own = Window.partitionBy("league_id", "team", "passer").orderBy("game_date", "game_id")
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    before = F.struct("passer", F.coalesce(F.sum("attempts").over(earlier), F.lit(0)).alias("attempts"),
                      F.try_divide(F.sum("epa").over(earlier), F.sum("valued").over(earlier)).alias("epa"))
    starts = (rows.withColumn("before", before).groupBy(*TEAM_GAME)
              .agg(F.min_by("before", "first_play").alias("s")).withColumn("starter", F.col("s")["passer"]))
    last_known = F.last("starter", ignorenulls=True).over(games.rowsBetween(Window.unboundedPreceding, -1))
    return starts.select(*TEAM_GAME, "starter", (F.col("starter") != last_known).alias("new_starter"),
                         F.col("s")["attempts"].alias("prior_attempts"), F.col("s")["epa"].alias("prior_epa_per_attempt"))
