"""Replayed prediction runs and starting passers against hand-made cases and plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from huddle.functions.plays import passer
from huddle.operators import passers, replay
from huddle.operators.elo import expected_home
from huddle.plans import analytics, games, market, serving
from huddle.sources import odds
from huddle.sources.plays import current_plays
from huddle.sources.tables import read_table
from tests.builders import plays_frame

ASKED = "poll_id long, league_id long, polled_at timestamp, odds_game_id string, home_team_abbr string, away_team_abbr string"


def day(number, hour=0):
    return dt.datetime(2024, 9, 1, hour) + dt.timedelta(days=number)


def plain_ratings(plays, polled_at):
    """Ratings after all games known at a moment, from the latest known version of each play."""
    latest = {}
    for r in plays:
        key = r.game_id, r.play_id
        if r.ingested_at <= polled_at and (key not in latest or latest[key].ingested_at < r.ingested_at):
            latest[key] = r
    by_game = defaultdict(list)
    for r in latest.values():
        if r.season_type == "REG":
            by_game[r.game_id].append(r)
    known = []
    for game, rows in by_game.items():
        def ordered(column, rows=rows):
            clock = [(r.game_seconds_remaining is None, r.game_seconds_remaining or 0, r[column]) for r in rows if r[column] is not None]
            return [c[2] for c in sorted(clock)] or [None]
        home, away = ordered("home_score")[-1], ordered("away_score")[-1]
        won = home is not None and away is not None and home > away
        known.append((ordered("game_date")[0], game, ordered("home_team")[0], ordered("away_team")[0], won))
    ratings = defaultdict(lambda: 1500.0)
    for _, _, home, away, won in sorted(known):
        change = 20 * (won - expected_home(ratings[home], ratings[away], 65))
        ratings[home] += change
        ratings[away] -= change
    return ratings


def compare(plays, asked):
    rows = asked.collect()
    found = {(r.poll_id, r.odds_game_id): (r.home_elo, r.away_elo)
             for r in replay.ratings_at_polls(replay.result_changes(replay.known_from(plays, asked)), asked).collect()}
    assert len(found) == len(rows)
    by_league = defaultdict(list)
    for r in plays.collect():
        by_league[r.league_id].append(r)
    ratings = {(league, at): plain_ratings(by_league[league], at) for league, at in {(r.league_id, r.polled_at) for r in rows}}
    for r in rows:
        known = ratings[r.league_id, r.polled_at]
        assert found[r.poll_id, r.odds_game_id] == pytest.approx((known[r.home_team_abbr], known[r.away_team_abbr]), abs=1e-9)
    return found


def test_results_count_from_their_landing_on(spark):
    def game(name, at, home, away, score, landed, play=1, **more):
        return dict(game_id=name, play_id=play, game_date=day(at).date(), home_team=home, away_team=away, home_score=score,
                    away_score=10, game_seconds_remaining=100 - play, ingested_at=landed, **more)

    plays = plays_frame(spark, [
        game("g1", 0, "A", "B", 20, day(1)),
        game("g1", 0, "A", "B", 20, day(1)),  # delivered twice
        game("g2", 2, "B", "C", 20, day(30)),  # lands after later games
        game("g3", 9, "C", "A", 20, day(10)),
        game("g3", 9, "C", "A", 3, day(12, 5)),  # the score is corrected
        game("g4", 16, "A", "C", 20, day(17)),
        game("g4", 16, "A", "C", 20, day(24), season_type="POST"),  # was no regular game
        game("g5", 3, "B", "A", 20, day(40)),  # no poll knows it
        game("h1", 0, "A", "B", 3, day(1), league_id=2)])
    times = [day(0), day(1), day(8), day(11), day(12, 4), day(12, 5), day(18), day(25), day(31), day(31, 1)]
    polls = [(i, league, at, name, *teams) for i, (league, at) in enumerate((n, t) for n in (1, 2, 3) for t in times)
             for name, teams in (("x", ("B", "A")), ("y", ("C", None)))]
    found = compare(plays, spark.createDataFrame(polls, ASKED))
    assert found[0, "x"] == (1500, 1500)
    assert found[1, "x"] == pytest.approx((1491.849325, 1508.150675), abs=1e-6)
    assert found[8, "x"] == found[9, "x"] != found[7, "x"]
    assert replay.known_from(plays.limit(0), spark.createDataFrame(polls, ASKED)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_poll_of_the_feed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    flat = odds.flatten_odds(market.elements(spark, data_dir)).where("commence_time > polled_at")
    asked = odds.resolve_teams(flat, read_table(spark, data_dir, "teams")).checkpoint()
    found = compare(read_table(spark, data_dir, "plays").drop("desc"), asked)
    edges = {(r.poll_id, r.odds_game_id): tuple(r)[4:] for r in serving.replayed_edges(spark, data_dir).collect()}
    assert edges.keys() == found.keys() and found
    for r in asked.collect():
        home, away = found[r.poll_id, r.odds_game_id]
        chance = expected_home(home, away, 65)
        expected = [p - 1 / price if price and price > 0 else None
                    for p, price in ((chance, r.home_decimal_odds), (1 - chance, r.away_decimal_odds))]
        assert edges[r.poll_id, r.odds_game_id] == pytest.approx((home, away, *expected), abs=1e-9)


def test_starting_passers_by_hand(spark):
    def throw(game, at, play, name, epa=None, **more):
        text = f"(05:10) {name} pass short left." if name else "Thrown away."
        return dict(game_id=game, play_id=play, game_date=day(at).date(), home_team="A", away_team="B", posteam="A",
                    pass_attempt=1, epa=epa, desc=text, **more)

    plays = plays_frame(spark, [
        throw("g1", 0, 1, None, 9.0), throw("g1", 0, 2, "P.Old", 1.0), throw("g1", 0, 3, "Q.New", 4.0), throw("g1", 0, 4, "P.Old"),
        throw("g2", 7, 1, None), dict(throw("g2", 7, 2, "P.Old"), pass_attempt=0),
        throw("g3", 14, 1, "Q.New", 7.0), throw("g3", 14, 5, "P.Old", 3.0),
        throw("g4", 21, 3, "P.Old")]).withColumn("passer", passer())
    found = {(r.game_id, r.team): tuple(r)[4:] for r in passers.starting_passer_form(passers.passing_rollup(plays)).collect()}
    assert {k[0]: v for k, v in found.items() if k[1] == "A"} == {
        "g1": ("P.Old", None, 0, None), "g2": (None, None, None, None), "g3": ("Q.New", True, 1, 4.0), "g4": ("P.Old", True, 3, 2.0)}
    assert all(v == (None,) * 4 for k, v in found.items() if k[1] == "B") and len(found) == 8
    assert passers.starting_passer_form(passers.passing_rollup(plays.limit(0))).count() == 0


def test_starting_passers_of_all_games(spark, sf01):
    thrown = defaultdict(list)
    for r in current_plays(read_table(spark, sf01, "plays")).withColumn("passer", passer()).collect():
        if r.season_type == "REG" and r.pass_attempt == 1 and r.passer is not None:
            thrown[r.game_id, r.posteam].append((r.play_id, r.passer, r.epa))
    found = {(r.game_id, r.team): tuple(r)[4:] for r in analytics.starting_passer_form(spark, sf01).collect()}
    expected, before, last = {}, defaultdict(list), {}
    for r in sorted(games.team_games(spark, sf01).collect(), key=lambda r: (r.game_date, r.game_id)):
        team, passes = (r.league_id, r.team), sorted(thrown[r.game_id, r.team], key=lambda p: p[0])
        row = (None,) * 4
        if passes:
            name = passes[0][1]
            epa = [e for e in before[team, name] if e is not None]
            row = (name, name != last[team] if team in last else None, len(before[team, name]), pytest.approx(sum(epa) / len(epa)) if epa else None)
            last[team] = name
        expected[r.game_id, r.team] = row
        for _, name, epa in passes:
            before[team, name].append(epa)
    assert found == expected
