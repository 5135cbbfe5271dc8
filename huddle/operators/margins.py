"""Team ratings from score margins, adjusted for opponents: sparse least squares over all leagues at once.

In a league's season, a game's home margin is taken as home advantage plus the difference of the two
teams' ratings. Ratings ``r`` and home advantage ``v`` make the squared errors over all games, plus
``r^2`` once per team, least. For given ratings the best ``v`` is known, so only the ratings are
sought: by conjugate gradients, whose steps need one join of teams with their opponents each. The table
of who met whom is built once; a step works on a row per team, for all league seasons side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEASON = ["league_id", "season"]
TOLERANCE = 1e-9
MOST_STEPS = 500


def _meetings(summary: DataFrame) -> DataFrame:
    """Per team and opponent of a season: games ``n``, home minus away games ``h`` and the team's total margin ``m``.

    ``at_home`` is the margin of its home games alone.
    """
    def side(team: str, opponent: str, sign: int) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), F.lit(sign).alias("h"),
                        (sign * F.col("home_margin")).cast("double").alias("m"))

    games = summary.filter(F.col("home_margin").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    sides = games.select(*SEASON, F.inline(F.array(side("home_team", "away_team", 1), side("away_team", "home_team", -1))))
    return sides.groupBy(*SEASON, "team", "opponent").agg(
        F.count(F.lit(1)).alias("n"), F.sum("h").alias("h"), F.sum("m").alias("m"),
        F.sum(F.when(F.col("h") > 0, F.col("m")).otherwise(0.0)).alias("at_home"))


def adjusted_ratings(summary: DataFrame) -> DataFrame:
    """``rating`` and ``games`` of every team with a scored game, and the season's ``home_advantage``, in points."""
    meetings = _meetings(summary).checkpoint(eager=True)
    season = Window.partitionBy(*SEASON)
    total = F.sum("games").over(season) / 2

    def over_season(value: Column) -> Column:
        return F.sum(value).over(season)

    # The solution x, the residual r and the search direction p, each with one value per team.
    r, p, around = F.col("r"), F.col("p"), F.col("around")
    weight = F.col("games") + 1.0
    state = (meetings.groupBy(*SEASON, "team")
             .agg(F.sum("n").alias("games"), F.sum("h").alias("h"), F.sum("m").alias("m"), F.sum("at_home").alias("at_home"))
             .withColumn("mean_margin", over_season(F.col("at_home")) / total)
             .withColumn("r", F.col("m") - F.col("h") * F.col("mean_margin"))
             .select(*SEASON, "team", "games", "h", "mean_margin", F.lit(0.0).alias("x"), "r", (r / weight).alias("p"))
             .checkpoint(eager=True))
    for _ in range(MOST_STEPS):
        theirs = state.select(*SEASON, F.col("team").alias("opponent"), "p")
        met = meetings.join(theirs, [*SEASON, "opponent"]).groupBy(*SEASON, "team").agg(F.sum(F.col("n") * p).alias("around"))
        image = weight * p - around - F.col("h") * over_season(F.col("h") * p) / total
        before = over_season(r * r / weight)
        state = (state.join(met, [*SEASON, "team"])
                 .withColumns({"image": image, "before": before})
                 .withColumn("step", F.coalesce(F.try_divide("before", over_season(p * F.col("image"))), F.lit(0.0)))
                 .withColumns({"x": F.col("x") + F.col("step") * p, "r": r - F.col("step") * F.col("image"), "moved": F.abs(F.col("step") * p)})
                 .withColumn("p", r / weight + p * F.coalesce(F.try_divide(over_season(r * r / weight), F.col("before")), F.lit(0.0)))
                 .select(*SEASON, "team", "games", "h", "mean_margin", "x", "r", "p", "moved")
                 .checkpoint(eager=True))
        moved = state.agg(F.max("moved")).first()[0]
        state = state.drop("moved")
        if moved is None or moved < TOLERANCE:
            break
    else:
        raise RuntimeError(f"ratings still move after {MOST_STEPS} steps")
    advantage = F.col("mean_margin") - over_season(F.col("h") * F.col("x")) / total
    return state.select(*SEASON, "team", "games", F.col("x").alias("rating"), advantage.alias("home_advantage"))
