"""Elo ratings, updated game by game within each league.

Each update couples two teams, so no window or per-team group can express the
recurrence: a league is an ordered fold.  Leagues are independent, so they run
in parallel: the narrow game rows are hash-partitioned by league, sorted
inside each partition by ``(league_id, game_date, game_id)`` and folded by
``mapInPandas``.  The fold streams Arrow batches in that order and keeps only
the current rating of each team in memory, never the league's games, so a
huge league costs time in one task but not memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.session import ship_package

DEFAULT_K = 20.0
DEFAULT_BASE = 1500.0
DEFAULT_HOME_ADV = 65.0

ELO_GAME_COLUMNS = ["league_id", "game_id", "season", "game_date", "home_team", "away_team",
                    "home_win"]

ELO_HISTORY_SCHEMA = ("league_id bigint, game_id string, season int, game_date date, "
                      "home_team string, away_team string, home_win int, "
                      "home_elo_pre double, away_elo_pre double, "
                      "home_elo_post double, away_elo_post double")


def expected_home(home: float, away: float, home_adv: float) -> float:
    """Home win expectation; the home advantage enters only here."""
    return 1.0 / (1.0 + 10.0 ** ((away - (home + home_adv)) / 400.0))


FOLD_SCHEMA = ("league_id bigint, kind int, game_id string, season int, game_date date, "
               "home_team string, away_team string, home_win int, rating double, pull double")


def _fold_input(games: DataFrame, start: DataFrame | None = None,
                by_margin: bool = False) -> DataFrame:
    """Game rows (kind 1), preceded per league by starting ratings (kind 0).

    ``pull`` scales how far a game moves the ratings: 1, or with ``by_margin``
    the logarithm of the margin plus one, which is 0 for a tie or no score.
    """
    ship_package(games.sparkSession)
    pull = F.lit(1.0)
    if by_margin:
        pull = F.log1p(F.abs(F.coalesce(F.col("home_margin"), F.lit(0))).cast("double"))
    rows = games.select("league_id", F.lit(1).alias("kind"), "game_id", "season", "game_date",
                        "home_team", "away_team", "home_win",
                        F.lit(None).cast("double").alias("rating"), pull.alias("pull"))
    if start is not None:
        rows = rows.unionByName(start.select(
            "league_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("game_id"),
            F.lit(None).cast("int").alias("season"), F.lit(None).cast("date").alias("game_date"),
            F.col("team").alias("home_team"), F.lit(None).cast("string").alias("away_team"),
            F.lit(None).cast("int").alias("home_win"), F.col("rating"),
            F.lit(1.0).alias("pull")))
    return rows


def _league_ordered(rows: DataFrame) -> DataFrame:
    return (rows.repartition("league_id")
            .sortWithinPartitions("league_id", "kind", "game_date", "game_id"))


def _elo_fold(k: float, base: float, home_adv: float):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, float] = {}
        league = None
        for pdf in batches:
            n = len(pdf)
            leagues = pdf["league_id"].to_numpy()
            kinds = pdf["kind"].to_numpy()
            homes = pdf["home_team"].to_numpy()
            aways = pdf["away_team"].to_numpy()
            results = pdf["home_win"].fillna(0).to_numpy(dtype=float)
            starts = pdf["rating"].to_numpy(dtype=float)
            pulls = pdf["pull"].to_numpy(dtype=float)
            pre_h = np.empty(n)
            pre_a = np.empty(n)
            post_h = np.empty(n)
            post_a = np.empty(n)
            for i in range(n):
                if leagues[i] != league:
                    league = leagues[i]
                    ratings = {}
                if kinds[i] == 0:
                    ratings[homes[i]] = starts[i]
                    continue
                h = ratings.get(homes[i], base)
                a = ratings.get(aways[i], base)
                delta = k * pulls[i] * (results[i] - expected_home(h, a, home_adv))
                ratings[homes[i]] = h + delta
                ratings[aways[i]] = a - delta
                pre_h[i], pre_a[i] = h, a
                post_h[i], post_a[i] = h + delta, a - delta
            keep = kinds == 1
            out = pdf.loc[keep, ["league_id", "game_id", "season", "game_date", "home_team",
                                 "away_team", "home_win"]]
            yield out.assign(home_elo_pre=pre_h[keep], away_elo_pre=pre_a[keep],
                             home_elo_post=post_h[keep], away_elo_post=post_a[keep])
    return fold


def elo_history(games: DataFrame, k: float = DEFAULT_K, base: float = DEFAULT_BASE,
                home_adv: float = DEFAULT_HOME_ADV, start: DataFrame | None = None,
                by_margin: bool = False) -> DataFrame:
    """Every game with both teams' ratings before and after it.

    ``games`` needs the game summary columns (a tie or missing score is a
    home loss through ``home_win``).  Within a league the ratings always sum
    to ``base`` times the number of teams seen.  The margin is ignored unless
    ``by_margin`` scales each change by the logarithm of the margin plus one.
    ``start`` optionally gives ``(league_id, team, rating)`` to resume a
    league from stored ratings instead of from ``base``.
    """
    rows = _league_ordered(_fold_input(games, start, by_margin))
    return rows.mapInPandas(_elo_fold(k, base, home_adv), ELO_HISTORY_SCHEMA)


def elo_ratings(history: DataFrame) -> DataFrame:
    """Pre-game ratings of both teams for every game."""
    return history.select("league_id", "game_id", "home_elo_pre", "away_elo_pre")


def team_elo_rows(history: DataFrame) -> DataFrame:
    """The history as two rows per game: team, opponent and both ratings."""
    def side(me: str, other: str):
        return F.struct(F.col(f"{me}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
                        F.col(f"{me}_elo_pre").alias("elo_pre"),
                        F.col(f"{other}_elo_pre").alias("opp_elo_pre"),
                        F.col(f"{me}_elo_post").alias("elo_post"))
    return history.select("league_id", "game_id", "season", "game_date",
                          F.inline(F.array(side("home", "away"), side("away", "home"))))


def current_elo(history: DataFrame) -> DataFrame:
    """Each team's rating after its last game, with games played."""
    rows = team_elo_rows(history)
    order = F.struct("game_date", "game_id")
    return (rows.groupBy("league_id", "team")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.max_by("elo_post", order).alias("elo"),
                 F.max("game_date").alias("last_game_date")))


def elo_probability(home_col: str = "home_elo_pre", away_col: str = "away_elo_pre",
                    home_adv: float = DEFAULT_HOME_ADV):
    """Column expression of the home win expectation."""
    return 1.0 / (1.0 + F.pow(F.lit(10.0),
                              (F.col(away_col) - (F.col(home_col) + F.lit(home_adv))) / 400.0))


PARAMETER_SEARCH_SCHEMA = "league_id bigint, k int, home_adv int, games bigint, loss_sum double"


def _grid_fold(ks: np.ndarray, hs: np.ndarray, base: float, eps: float):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = len(ks)
        ratings: dict[str, np.ndarray] = {}
        league = None
        totals: dict[int, list] = {}
        for pdf in batches:
            leagues = pdf["league_id"].to_numpy()
            homes = pdf["home_team"].to_numpy()
            aways = pdf["away_team"].to_numpy()
            results = pdf["home_win"].fillna(0).to_numpy(dtype=float)
            for i in range(len(pdf)):
                if leagues[i] != league:
                    league = leagues[i]
                    ratings = {}
                    totals.setdefault(int(league), [0, np.zeros(width)])
                h = ratings.get(homes[i])
                if h is None:
                    h = np.full(width, base)
                a = ratings.get(aways[i])
                if a is None:
                    a = np.full(width, base)
                e = 1.0 / (1.0 + 10.0 ** ((a - (h + hs)) / 400.0))
                y = results[i]
                p = np.clip(e, eps, 1.0 - eps)
                acc = totals[int(league)]
                acc[0] += 1
                acc[1] += -(y * np.log(p) + (1.0 - y) * np.log(1.0 - p))
                delta = ks * (y - e)
                ratings[homes[i]] = h + delta
                ratings[aways[i]] = a - delta
        rows = []
        for lg, (count, losses) in totals.items():
            for j in range(width):
                rows.append((lg, int(ks[j]), int(hs[j]), count, float(losses[j])))
        yield pd.DataFrame(rows, columns=["league_id", "k", "home_adv", "games", "loss_sum"])
    return fold


def elo_grid_losses(games: DataFrame, ks: Sequence[int], home_advs: Sequence[int],
                    base: float = DEFAULT_BASE, eps: float = 1e-7) -> DataFrame:
    """Summed log loss of the Elo forecast for every (k, home advantage).

    All grid points run in the same ordered pass: each team's state is a
    vector with one rating per grid point, so the games are read and sorted
    once however large the grid.  One row per league and grid point.
    """
    grid = [(k, h) for k in ks for h in home_advs]
    kv = np.array([g[0] for g in grid], dtype=float)
    hv = np.array([g[1] for g in grid], dtype=float)
    return _league_ordered(_fold_input(games)).mapInPandas(_grid_fold(kv, hv, base, eps),
                                              PARAMETER_SEARCH_SCHEMA)
