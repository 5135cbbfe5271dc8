"""League and team reports over regular-season games and plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.functions.plays import is_play, passer, success
from huddle.operators import drives, games, passers
from huddle.plans.games import reg_current_plays
from huddle.sources.plays import current_plays, regular_season
from huddle.sources.tables import read_table


def _summary_and_plays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    reg = reg_current_plays(spark, data_dir)
    return games.game_summary(reg), reg


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, home wins, ties, home-win rate, mean margin and points per league season."""
    summary, _ = _summary_and_plays(spark, data_dir)
    margin = F.col("home_score") - F.col("away_score")
    out = (summary.groupBy("league_id", "season")
           .agg(F.count(F.lit(1)).alias("games"),
                F.sum((margin > 0).cast("long")).alias("home_wins"),
                F.sum((margin == 0).cast("long")).alias("ties"),
                F.avg(margin).alias("mean_margin"),
                F.avg(F.col("home_score") + F.col("away_score")).alias("mean_points")))
    return out.select("league_id", "season", "games",
                      F.coalesce(F.col("home_wins"), F.lit(0).cast("long")).alias("home_wins"),
                      F.coalesce(F.col("ties"), F.lit(0).cast("long")).alias("ties"),
                      (F.coalesce(F.col("home_wins"), F.lit(0)) / F.col("games"))
                      .alias("home_win_rate"),
                      "mean_margin", "mean_points")


def _team_results(summary: DataFrame) -> DataFrame:
    """Two rows per game: team, opponent, own and opponent score."""
    def side(me: str, other: str) -> Column:
        return F.struct(F.col(f"{me}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
                        F.col(f"{me}_score").alias("pf"), F.col(f"{other}_score").alias("pa"))
    return summary.select("league_id", "season", "game_id", "game_date",
                          F.inline(F.array(side("home", "away"), side("away", "home"))))


def _count(cond: Column) -> Column:
    return F.coalesce(F.sum(cond.cast("long")), F.lit(0).cast("long"))


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings (wins, losses, ties, points) and offensive efficiency per team season."""
    summary, reg = _summary_and_plays(spark, data_dir)
    standings = (_team_results(summary).groupBy("league_id", "season", "team")
                 .agg(F.count(F.lit(1)).alias("games"),
                      _count(F.col("pf") > F.col("pa")).alias("wins"),
                      _count(F.col("pf") < F.col("pa")).alias("losses"),
                      _count(F.col("pf") == F.col("pa")).alias("ties"),
                      F.coalesce(F.sum(F.col("pf").cast("long")), F.lit(0).cast("long"))
                      .alias("points_for"),
                      F.coalesce(F.sum(F.col("pa").cast("long")), F.lit(0).cast("long"))
                      .alias("points_against")))
    offence = (reg.filter(F.col("posteam").isNotNull())
               .groupBy("league_id", "season", F.col("posteam").alias("team"))
               .agg(F.avg("epa").alias("epa_per_play"),
                    F.avg(success().cast("double")).alias("success_rate"),
                    F.sum(is_play().cast("long")).alias("plays")))
    out = standings.join(offence, ["league_id", "season", "team"], "left")
    return out.select("league_id", "season", "team", "games", "wins", "losses", "ties",
                      "points_for", "points_against", "epa_per_play", "success_rate",
                      F.coalesce(F.col("plays"), F.lit(0).cast("long")).alias("plays"))


def passer_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, interceptions, yards and EPA per attempt of every passer, team and season.

    Names are taken from the descriptions before the plays are shuffled, so the
    long texts stay behind.  Attempts without a name are a row of their own.
    """
    plays = read_table(spark, data_dir, "plays").withColumn("passer", passer())
    carried = ["league_id", "season", "season_type", "posteam", "pass_attempt", "interception",
               "yards_gained", "epa", "passer"]
    reg = regular_season(current_plays(plays, carried))
    passes = reg.filter(F.col("posteam").isNotNull() & (F.col("pass_attempt") == 1))
    return (passes.groupBy("league_id", "season", F.col("posteam").alias("team"), "passer")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.coalesce("interception", F.lit(0)).cast("long")).alias("interceptions"),
                 F.avg("yards_gained").alias("yards_per_attempt"),
                 F.avg("epa").alias("epa_per_attempt")))


def starting_passer_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who started as passer in each team's game, whether that was a change, and their earlier passing for the team."""
    plays = read_table(spark, data_dir, "plays").withColumn("passer", passer())
    reg = regular_season(current_plays(plays, [*games.GAME_PLAY_COLUMNS, "passer"]))
    return passers.starting_passer_form(passers.passing_rollup(reg).checkpoint())


def top_offenses(spark: SparkSession, data_dir: str, top: int = 5,
                 min_plays: int = 100) -> DataFrame:
    """The most efficient offenses of each league season by EPA per play."""
    reg = reg_current_plays(spark, data_dir)
    teams = (reg.filter(F.col("posteam").isNotNull() & F.col("epa").isNotNull())
             .groupBy("league_id", "season", F.col("posteam").alias("team"))
             .agg(F.avg("epa").alias("epa_per_play"), F.count(F.lit(1)).alias("plays"))
             .filter(F.col("plays") >= min_plays))
    w = Window.partitionBy("league_id", "season").orderBy(F.col("epa_per_play").desc(),
                                                          F.col("team").asc())
    ranked = teams.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("league_id", "season", "rank", "team",
                                                      "epa_per_play", "plays")


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current result streak and longest winning streak of every team.

    Streaks are islands of equal results in each team's game order: the
    island key is the game index minus the running count of that result.
    """
    summary, _ = _summary_and_plays(spark, data_dir)
    rows = _team_results(summary).withColumn(
        "result", F.when(F.col("pf") > F.col("pa"), "W").when(F.col("pf") < F.col("pa"), "L")
        .when(F.col("pf") == F.col("pa"), "T"))
    w = Window.partitionBy("league_id", "team").orderBy("game_date", "game_id")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "league_id", "team", "game_date", "game_id", "result",
        F.row_number().over(w).alias("idx"),
        F.sum((F.col("result") == "W").cast("int")).over(running).alias("wins_so_far"))
    runs = rows.filter(F.col("result") == "W").groupBy(
        "league_id", "team", (F.col("idx") - F.col("wins_so_far")).alias("island")) \
        .agg(F.count(F.lit(1)).alias("length"))
    longest = runs.groupBy("league_id", "team").agg(F.max("length").alias("longest_win"))
    order = F.struct("game_date", "game_id")
    latest = rows.groupBy("league_id", "team").agg(
        F.max_by("result", order).alias("current_type"),
        F.max_by("idx", order).alias("n"))
    # The current streak: games after the last game with a different result.
    with_latest = rows.join(latest, ["league_id", "team"])
    differs = (F.col("result").isNull() | (F.col("result") != F.col("current_type")))
    breaks = with_latest.groupBy("league_id", "team", "current_type", "n").agg(
        F.max(F.when(differs, F.col("idx"))).alias("last_other"))
    current = breaks.select(
        "league_id", "team", "current_type",
        F.when(F.col("current_type").isNull(), F.lit(0))
        .otherwise(F.col("n") - F.coalesce(F.col("last_other"), F.lit(0))).cast("int")
        .alias("current_length"))
    return current.join(longest, ["league_id", "team"], "left").select(
        "league_id", "team", "current_type", "current_length",
        F.coalesce(F.col("longest_win"), F.lit(0)).cast("int").alias("longest_win"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record of every pair of teams that met (team_a < team_b)."""
    summary, _ = _summary_and_plays(spark, data_dir)
    a_home = F.col("home_team") < F.col("away_team")
    pairs = summary.select(
        "league_id", "game_date",
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        F.when(a_home, F.col("home_score")).otherwise(F.col("away_score")).alias("a_score"),
        F.when(a_home, F.col("away_score")).otherwise(F.col("home_score")).alias("b_score"))
    return (pairs.groupBy("league_id", "team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("games"),
                 _count(F.col("a_score") > F.col("b_score")).alias("a_wins"),
                 _count(F.col("a_score") < F.col("b_score")).alias("b_wins"),
                 _count(F.col("a_score") == F.col("b_score")).alias("ties"),
                 F.coalesce(F.sum(F.col("a_score").cast("long")), F.lit(0).cast("long"))
                 .alias("a_points"),
                 F.coalesce(F.sum(F.col("b_score").cast("long")), F.lit(0).cast("long"))
                 .alias("b_points"),
                 F.max("game_date").alias("last_met")))


QUANTILE_ACCURACY = 10_000


def epa_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th EPA percentiles per team season.

    ``percentile_approx`` keeps a mergeable sketch per group, so the skewed
    open federation is summarised on the map side; accuracy 10,000 bounds the
    rank error to a hundredth of a percent of the group size.
    """
    reg = reg_current_plays(spark, data_dir)
    q = F.percentile_approx("epa", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = (reg.filter(F.col("posteam").isNotNull() & F.col("epa").isNotNull())
           .groupBy("league_id", "season", F.col("posteam").alias("team"))
           .agg(F.count(F.lit(1)).alias("plays"), q.alias("q")))
    return out.select("league_id", "season", "team", "plays", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def distinct_teams_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct games and clubs per league season (HyperLogLog++)."""
    plays = read_table(spark, data_dir, "plays").select(
        "league_id", "season", "game_id", F.explode(F.array("home_team", "away_team"))
        .alias("team"))
    return (plays.groupBy("league_id", "season")
            .agg(F.approx_count_distinct("game_id", rsd).alias("games_approx"),
                 F.approx_count_distinct("team", rsd).alias("teams_approx")))


def drive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How drives end from each down and field position of the regular season, over all leagues."""
    columns = ["game_id", "play_id", "season_type", "posteam", "play_type", "down", "yardline_100", "qtr", "ingested_at"]
    return drives.outcome_chances(drives.followers(reg_current_plays(spark, data_dir, columns)))
