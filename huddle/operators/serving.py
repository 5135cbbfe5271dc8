"""Serving state: each team's latest form and the inputs of upcoming games.

The history lookup of a team (its games as home *or* away) is an unpivot of
the feature table, so the disjunctive lookup becomes an equi-join on the
team; one snapshot row per team is then joined to every upcoming game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.features import FEATURES, features_array

SNAPSHOT_MEANS = {"rolling_epa": "epa", "rolling_success": "success",
                  "rolling_turnovers": "turnovers", "ewma_epa_3": "ewma_epa_3",
                  "ewma_epa_7": "ewma_epa_7"}
DEFAULT_ELO = 1500.0
DEFAULT_REST = 7
RECENT_GAMES = 3


def team_history(features: DataFrame) -> DataFrame:
    """Two rows per game of the feature table, one per team, with that side's values."""
    cols = list(SNAPSHOT_MEANS) + ["elo_pre", "days_rest"]

    def side(name: str) -> Column:
        return F.struct(F.col(f"{name}_team").alias("team"),
                        *[F.col(f"{name}_{c}").alias(c) for c in cols])
    return features.select("league_id", "game_id", "game_date",
                           F.inline(F.array(side("home"), side("away"))))


def latest_elo(elo: Column) -> Column:
    """A team's latest Elo; NULL and 0 become the default."""
    return F.coalesce(F.nullif(elo, F.lit(0.0)), F.lit(DEFAULT_ELO))


def latest_rest(rest: Column) -> Column:
    """A team's latest days of rest; NULL and 0 become the default."""
    return F.coalesce(F.nullif(rest, F.lit(0)), F.lit(DEFAULT_REST)).cast("int")


def team_snapshot(features: DataFrame, n: int = RECENT_GAMES) -> DataFrame:
    """Latest serving state of every team with history.

    Means cover the team's latest ``n`` games (NULL if all NULL); Elo and rest
    come from its latest game, where NULL or 0 becomes the default.  Every
    value is pre-game, so the team's latest result never enters its own
    snapshot.  ``row_number`` over the team window is bounded by ``n`` and
    runs as a per-team top-k.
    """
    hist = team_history(features)
    w = Window.partitionBy("league_id", "team").orderBy(F.col("game_date").desc(),
                                                        F.col("game_id").desc())
    ranked = hist.withColumn("_rn", F.row_number().over(w))
    recent = F.col("_rn") <= n
    latest = F.col("_rn") == 1
    out = ranked.groupBy("league_id", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.max("game_date").alias("last_game_date"),
        *[F.avg(F.when(recent, F.col(c))).alias(name) for c, name in SNAPSHOT_MEANS.items()],
        F.max(F.when(latest, F.col("elo_pre"))).alias("_elo"),
        F.max(F.when(latest, F.col("days_rest"))).alias("_rest"))
    return out.select(
        "league_id", "team", "games", "last_game_date", *SNAPSHOT_MEANS.values(),
        latest_elo(F.col("_elo")).alias("elo"), latest_rest(F.col("_rest")).alias("rest"))


def _side_state(snapshot: DataFrame, side: str) -> DataFrame:
    return snapshot.select(
        "league_id", F.col("team").alias(f"{side}_team_abbr"),
        F.lit(True).alias(f"{side}_has_history"),
        *[F.col(c).alias(f"{side}_{c}") for c in list(SNAPSHOT_MEANS.values()) + ["elo", "rest"]])


def matchup_inputs(slate: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The seven model inputs of each slate game from both teams' snapshots.

    A team without history (or without a code) counts as 0 form, 1500 Elo and
    7 days of rest; remaining NULLs become 0 after subtracting.
    """
    j = (slate.join(_side_state(snapshot, "home"), ["league_id", "home_team_abbr"], "left")
         .join(_side_state(snapshot, "away"), ["league_id", "away_team_abbr"], "left"))
    return j.withColumn("features", served_inputs()) \
        .withColumn("home_has_history", F.coalesce(F.col("home_has_history"), F.lit(False))) \
        .withColumn("away_has_history", F.coalesce(F.col("away_has_history"), F.lit(False)))


def served_inputs() -> Column:
    """The model inputs from columns ``home_*`` and ``away_*`` that hold both teams' snapshots."""
    def val(side: str, c: str, default) -> Column:
        return F.when(F.col(f"{side}_has_history").isNull(), F.lit(default)) \
            .otherwise(F.col(f"{side}_{c}"))

    def zero(x: Column) -> Column:
        return F.coalesce(x.cast("double"), F.lit(0.0))

    diffs = {
        "epa_diff": val("home", "epa", 0.0) - val("away", "epa", 0.0),
        "success_diff": val("home", "success", 0.0) - val("away", "success", 0.0),
        "turnover_diff": val("away", "turnovers", 0.0) - val("home", "turnovers", 0.0),
        "elo_diff": val("home", "elo", DEFAULT_ELO) - val("away", "elo", DEFAULT_ELO),
        "epa_diff_ewm_3": (F.coalesce(val("home", "ewma_epa_3", 0.0), F.lit(0.0))
                           - F.coalesce(val("away", "ewma_epa_3", 0.0), F.lit(0.0))),
        "epa_diff_ewm_7": (F.coalesce(val("home", "ewma_epa_7", 0.0), F.lit(0.0))
                           - F.coalesce(val("away", "ewma_epa_7", 0.0), F.lit(0.0))),
        "rest_diff": val("home", "rest", DEFAULT_REST) - val("away", "rest", DEFAULT_REST),
    }
    return F.array(*[zero(diffs[c]) for c in FEATURES])


def serving_skew(features: DataFrame, n: int = RECENT_GAMES) -> DataFrame:
    """How far each served input would have been from the trained one, over all games.

    Every game is served as if it were still to come: from snapshots that hold
    only its teams' earlier games.  One row per input.
    """
    trained = features.withColumn("trained", features_array())

    def side(name: str) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(f"{name}_team").alias("team"),
                        *[F.col(f"{name}_{c}").alias(c) for c in [*SNAPSHOT_MEANS, "elo_pre", "days_rest"]])

    history = trained.select("league_id", "game_id", "game_date", "trained",
                             F.inline(F.array(side("home"), side("away"))))
    earlier = Window.partitionBy("league_id", "team").orderBy("game_date", "game_id")
    recent = earlier.rowsBetween(-n, -1)
    state = F.struct(
        F.lag(F.lit(True)).over(earlier).alias("has_history"),
        *[F.avg(c).over(recent).alias(name) for c, name in SNAPSHOT_MEANS.items()],
        latest_elo(F.lag("elo_pre").over(earlier)).alias("elo"),
        latest_rest(F.lag("days_rest").over(earlier)).alias("rest"))
    states = history.select("league_id", "game_id", "trained", "side", state.alias("state"))
    games = states.groupBy("league_id", "game_id").agg(
        F.first("trained").alias("trained"),
        *[F.max(F.when(F.col("side") == s, F.col("state"))).alias(s) for s in ("home", "away")])
    served = games.select("trained", *[F.col(s)[c].alias(f"{s}_{c}") for s in ("home", "away")
                                       for c in ["has_history", *SNAPSHOT_MEANS.values(), "elo", "rest"]])
    diffs = served.select(F.transform(F.arrays_zip(served_inputs().alias("served"), "trained"),
                                      lambda x: F.abs(x["served"] - x["trained"])).alias("d"))
    totals = diffs.agg(F.count(F.lit(1)).alias("games"),
                       *[f(F.col("d")[i]).alias(f"{name}{i}") for i in range(len(FEATURES))
                         for name, f in (("mean", F.avg), ("max", F.max))])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("games"), F.col(f"mean{i}").alias("mean_abs_diff"),
                 F.col(f"max{i}").alias("max_abs_diff")) for i, c in enumerate(FEATURES)])))
