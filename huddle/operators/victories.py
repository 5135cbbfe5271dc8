"""Team scores from results alone: a team passes its score on to those who beat it.

Each team of a league's season hands out its whole score, in equal parts to the winners of its lost
games; a team without a loss gives every team an equal part. Scores are what remains the same when
``KEPT`` of each score comes from others and the rest is dealt out equally: PageRank on the graph of
who beat whom. A step is one join of narrow rows, a row per pair of teams, for all seasons at once.
Its joins are shuffled: broadcasts would send all scores through the driver in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON = ["league_id", "season"]
KEPT = 0.85
TOLERANCE = 1e-11
STEPS_AT_ONCE = 4  # between two checkpoints
MOST_ROUNDS = 100


def victory_scores(summary: DataFrame) -> DataFrame:
    """``wins``, ``losses`` and ``score`` of every team that played; a season's scores add up to 1.

    Ties and games without a score decide nothing.
    """
    margin = F.col("home_score") - F.col("away_score")
    home, away = F.col("home_team"), F.col("away_team")
    games = summary.select(*SEASON, home, away, F.when(margin > 0, home).when(margin < 0, away).alias("winner"),
                           F.when(margin > 0, away).when(margin < 0, home).alias("loser")).checkpoint(eager=True)
    beaten = games.filter("winner is not null and loser is not null").groupBy(*SEASON, "loser", "winner").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    season = Window.partitionBy(*SEASON)
    size = F.count(F.lit(1)).over(season)
    appearances = games.select(*SEASON, F.explode(F.array("home_team", "away_team")).alias("team"), "winner", "loser")
    state = (appearances.filter("team is not null").groupBy(*SEASON, "team")
             .agg(F.count_if(F.col("winner") == F.col("team")).alias("wins"), F.count_if(F.col("loser") == F.col("team")).alias("losses"))
             .withColumn("score", 1.0 / size).checkpoint(eager=True))

    def step(state: DataFrame) -> DataFrame:
        part = state.select(*SEASON, F.col("team").alias("loser"), (F.col("score") / F.nullif("losses", F.lit(0))).alias("part"))
        received = (beaten.join(part.hint("shuffle_hash"), [*SEASON, "loser"]).groupBy(*SEASON, F.col("winner").alias("team"))
                    .agg(F.sum(F.col("n") * F.col("part")).alias("received")))
        shared = F.sum(F.when(F.col("losses") == 0, F.col("score")).otherwise(0.0)).over(season)
        score = (1 - KEPT) / size + KEPT * (F.coalesce("received", F.lit(0.0)) + shared / size)
        return (state.join(received.hint("shuffle_hash"), [*SEASON, "team"], "left").withColumn("new", score)
                .select(*SEASON, "team", "wins", "losses", F.col("new").alias("score"), F.abs(F.col("new") - F.col("score")).alias("moved")))

    for _ in range(MOST_ROUNDS):
        for _ in range(STEPS_AT_ONCE):
            state = step(state)
        state = state.checkpoint(eager=True)
        moved = state.agg(F.max("moved")).first()[0]
        if moved is None or moved < TOLERANCE:
            return state.drop("moved")
    raise RuntimeError(f"scores still move after {MOST_ROUNDS * STEPS_AT_ONCE} steps")
