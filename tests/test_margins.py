"""Opponent-adjusted ratings against a dense solution of the same least squares."""

from __future__ import annotations

import numpy as np
import pytest

from huddle.operators.margins import adjusted_ratings
from huddle.plans import games, ratings

SCHEMA = "league_id long, season int, home_team string, away_team string, home_margin int"


def dense(rows):
    """Rating per (league, season, team), and home advantage per (league, season)."""
    out = {}
    for key in {r[:2] for r in rows}:
        mine = [r for r in rows if r[:2] == key and r[4] is not None]
        teams = sorted({t for r in mine for t in r[2:4]})
        a = np.zeros((len(mine) + len(teams), len(teams) + 1))
        b = np.zeros(len(a))
        for i, (_, _, home, away, margin) in enumerate(mine):
            a[i, teams.index(home)] += 1
            a[i, teams.index(away)] -= 1
            a[i, -1], b[i] = 1, margin
        a[len(mine):, :-1] = np.eye(len(teams))
        x = np.linalg.lstsq(a, b, rcond=None)[0]
        out |= {(*key, t): (x[i], x[-1]) for i, t in enumerate(teams)}
    return out


def test_three_teams_by_hand(spark):
    # A ties count as margin 0; the last game has no score.
    rows = [(1, 2024, "A", "B", 7), (1, 2024, "B", "C", 0), (1, 2024, "C", "A", -3), (1, 2024, "C", "D", None)]
    found = {r.team: r for r in adjusted_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {t: round(r.rating, 6) for t, r in found.items()} == {"A": 2.5, "B": -1.75, "C": -0.75}
    assert {round(r.home_advantage, 6) for r in found.values()} == {1.333333}
    assert {r.games for r in found.values()} == {2}
    assert adjusted_ratings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_seasons_at_once(spark, sf01):
    rows = [tuple(r) for r in games.game_summary(spark, sf01).select("league_id", "season", "home_team", "away_team", "home_margin").collect()]
    expected = dense(rows)
    found = ratings.opponent_adjusted_ratings(spark, sf01).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r.rating, r.home_advantage) == pytest.approx(expected[r.league_id, r.season, r.team], abs=1e-6)
