"""Victory scores, drive ends and calibrated forecasts against hand-made cases and plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from huddle.operators import drives, model, victories
from huddle.plans import analytics, games, ratings, training
from huddle.sources.plays import current_plays
from huddle.sources.tables import read_table
from tests.builders import plays_frame

SCHEMA = "league_id long, season int, home_team string, away_team string, home_score int, away_score int"


def plain_scores(rows):
    teams = sorted({t for r in rows for t in r[2:4]})
    lost = defaultdict(list)
    for _, _, home, away, a, b in rows:
        if a is not None and b is not None and a != b:
            winner, loser = (home, away) if a > b else (away, home)
            lost[loser].append(winner)
    score = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(400):
        new = dict.fromkeys(teams, 0.15 / len(teams))
        for team in teams:
            for winner in lost[team] or teams:
                new[winner] += 0.85 * score[team] / len(lost[team] or teams)
        score = new
    return score


def test_victory_scores_are_not_sent_through_the_driver(spark, monkeypatch):
    games = spark.createDataFrame([(1, 2024, "A", "B", 3, 0), (1, 2024, "B", "A", 7, 3)], SCHEMA)
    plans, checkpoint = [], type(games).checkpoint

    def noted(df, eager=True):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, eager)

    monkeypatch.setattr(type(games), "checkpoint", noted)
    assert victories.victory_scores(games).count() == 2
    steps = [p for p in plans if "Join" in p]
    assert steps and all("ShuffledHashJoin" in p and "BroadcastHashJoin" not in p and "SortMergeJoin" not in p for p in steps)


def test_victory_scores(spark, sf01):
    rows = [(1, 2024, "A", "B", 3, 0), (1, 2024, "C", "A", 1, 9), (1, 2024, "B", "C", 7, 6), (1, 2024, "B", "C", 7, 7), (1, 2024, "B", "C", None, 7)]
    found = {r.team: r for r in victories.victory_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {t: round(r.score, 6) for t, r in found.items()} == {"A": 0.520869, "B": 0.281551, "C": 0.19758}
    assert [(found[t].wins, found[t].losses) for t in "ABC"] == [(2, 0), (1, 1), (0, 2)]
    assert victories.victory_scores(spark.createDataFrame([], SCHEMA)).count() == 0
    by_season = defaultdict(list)
    for r in games.game_summary(spark, sf01).collect():
        by_season[r.league_id, r.season].append((r.league_id, r.season, r.home_team, r.away_team, r.home_score, r.away_score))
    expected = {(*key, team): s for key, rows in by_season.items() for team, s in plain_scores(rows).items()}
    found = {(r.league_id, r.season, r.team): r.score for r in ratings.victory_scores(spark, sf01).collect()}
    assert found == pytest.approx(expected, abs=1e-9)


def test_drive_ends_by_hand(spark):
    # X (first down, zone 5) always leads to Y (second down, zone 4); Y to X, a touchdown and a punt equally often.
    x, y = dict(down=1, yardline_100=55, play_type="run"), dict(down=2, yardline_100=44, play_type="pass")
    drive = [x, y, x, y, dict(play_type="extra_point"), x, dict(y, play_type="punt")]
    plays = [dict(game_id="g", play_id=i, posteam="A", **p) for i, p in enumerate(drive)]
    plays.append(dict(game_id="h", play_id=1, posteam=None, **x))
    found = {(r.down, r.zone): r for r in drives.outcome_chances(drives.followers(plays_frame(spark, plays))).collect()}
    assert {k: r.plays for k, r in found.items()} == {(1, 5): 3, (2, 4): 3}
    for r in found.values():
        assert (r.touchdown_prob, r.field_goal_prob, r.punt_prob, r.other_prob) == pytest.approx((0.5, 0, 0.5, 0))
    assert drives.outcome_chances(drives.followers(plays_frame(spark, []))).count() == 0


def test_drive_ends_of_all_plays(spark, sf01):
    by_game, steps = defaultdict(list), defaultdict(Counter)
    for r in current_plays(read_table(spark, sf01, "plays")).collect():
        extra = r.play_type == "extra_point"
        if r.season_type == "REG" and r.posteam is not None and (extra or (r.down is not None and r.yardline_100 is not None)):
            by_game[r.game_id].append((r.play_id, "touchdown" if extra else (r.down, r.yardline_100 // 10), r.play_type, r.posteam, r.qtr > 2))
    for rows in by_game.values():
        rows.sort(key=lambda p: p[0])
        for (_, state, kind, *side), following in zip(rows, [*rows[1:], None]):
            if state != "touchdown":
                same = following is not None and side == list(following[3:])
                steps[state][kind if kind in ("punt", "field_goal") else following[1] if same else "other"] += 1
    chance = {s: np.zeros(4) for s in steps} | {e: np.eye(4)[i] for i, e in enumerate(drives.ENDS)}
    for _ in range(300):
        chance |= {s: sum(n * chance[f] for f, n in after.items()) / after.total() for s, after in steps.items()}
    found = analytics.drive_outcomes(spark, sf01).collect()
    assert {(r.down, r.zone): r.plays for r in found} == {s: after.total() for s, after in steps.items()}
    for r in found:
        assert tuple(r)[3:] == pytest.approx(tuple(chance[r.down, r.zone]), abs=1e-9)


def test_calibration(spark, sf01):
    rows = spark.createDataFrame([(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)], "p double, y int")
    asked = spark.createDataFrame([(x,) for x in (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)], "p double")
    found = model.calibrated(model.fit_calibration(rows, "p", "y"), asked, "p").orderBy("p").collect()
    assert [r.calibrated_prob for r in found] == pytest.approx([0, 0, 0.25, 0.5, 0.75, 1])
    rows = sorted(training.calibrated_forecasts(spark, sf01).collect(), key=lambda r: r.raw_prob)
    assert {r.split for r in rows} == {"validation", "test"}
    assert all(a.calibrated_prob <= b.calibrated_prob + 1e-12 for a, b in zip(rows, rows[1:]))
    known = [r for r in rows if r.split == "validation"]
    assert np.mean([r.calibrated_prob for r in known]) == pytest.approx(np.mean([r.home_win for r in known]))
