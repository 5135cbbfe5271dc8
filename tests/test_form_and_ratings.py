"""Season form, defensive form and margin ratings on cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from huddle.functions.plays import passer
from huddle.operators import elo, form, games, serving
from huddle.plans.training import feature_table_from
from huddle.sources.plays import current_plays
from tests.builders import plays_frame, season_of_plays

DAY = dt.date(2023, 9, 1)


def test_season_form_restarts_and_rest_days_do_not(spark):
    values = [(2023, 0, 1.0), (2023, 7, 3.0), (2024, 370, 5.0), (2024, 377, 7.0)]
    rows = [(1, f"g{i}", "A", season, DAY + dt.timedelta(days=day), v, v, v)
            for i, (season, day, v) in enumerate(values)]
    table = spark.createDataFrame(rows, "league_id long, game_id string, team string, season int, "
                                        "game_date date, epa_per_play double, "
                                        "success_rate double, turnovers double")
    found = form.team_form(table, by=(*form.TEAM, "season")).orderBy("game_id").collect()
    assert [r.rolling_epa for r in found] == [None, 1.0, None, 5.0]
    assert [r.ewma_epa_3 for r in found] == [None, 1.0, None, 5.0]
    assert [r.days_since_last for r in found] == [7, 7, 363, 7]


def test_defence_is_measured_by_its_opponents(spark):
    allowed = [0.1, None, 0.3, 0.5]
    rows = [(1, f"g{i}", DAY + dt.timedelta(days=7 * i), "A", f"B{i}", *[9.0] * 4, *[v] * 4)
            for i, v in enumerate(allowed)]
    sides = ", ".join(f"{side}_{v} double" for side in ("home", "away") for v in form.ALLOWED)
    table = spark.createDataFrame(rows, "league_id long, game_id string, game_date date, "
                                        f"home_team string, away_team string, {sides}")
    found = form.defensive_form(table).where("team = 'A'").orderBy("game_id").collect()
    assert [r.rolling_epa_allowed for r in found] == [None, 0.1, 0.1, pytest.approx(0.2)]
    assert [r.rolling_takeaways for r in found] == [None, 0.1, 0.1, pytest.approx(0.2)]


def test_margin_moves_ratings_and_a_tie_does_not(spark):
    rows = [(1, "g1", 2024, DAY, "A", "B", 7, 1), (1, "g2", 2024, DAY + dt.timedelta(days=1), "B", "C", 0, 0),
            (1, "g3", 2024, DAY + dt.timedelta(days=2), "C", "A", -3, 0)]
    table = spark.createDataFrame(rows, "league_id long, game_id string, season int, game_date date, "
                                        "home_team string, away_team string, home_margin int, home_win int")
    found = elo.elo_history(table, by_margin=True).orderBy("game_id").collect()
    expected = [(1500, 1500), (1483.051147, 1500), (1500, 1516.948853)]
    assert [(r.home_elo_pre, r.away_elo_pre) for r in found] == [pytest.approx(e, abs=1e-6) for e in expected]


def test_plays_are_shuffled_once(spark):
    plays = current_plays(season_of_plays(spark))
    plan = games.team_game_stats(plays)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_ewma_state_carries_over_between_batches():
    values = [1.0, 2.0, None, 4.0, 8.0, 3.0, None]
    first = [True, False, False, False, False, True, False]
    whole, end = form.ewma_before(values, first, 3, (None, 0))
    assert whole == [None, 1.0, 1.5, 1.5, pytest.approx(3.166667), None, 3.0]
    for cut in range(len(values)):
        head, state = form.ewma_before(values[:cut], first[:cut], 3, (None, 0))
        tail, last = form.ewma_before(values[cut:], first[cut:], 3, state)
        assert head + tail == whole and last == end


def test_passer_is_read_from_the_description(spark):
    cases = {  # made-up play descriptions
        "(05:10) (Shotgun) 12-A.Poe pass short left to 7-B.Lee for 9 yards.": "12-A.Poe",
        "12-A.Poe pass to 7-B.Lee, then pass back": "12-A.Poe",
        "(05:10)  pass incomplete": None,
        "12-A.Poe Pass short": None,
        "": None,
    }
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(cases)], "i int, desc string")
    found = rows.select("i", passer().alias("passer")).orderBy("i").collect()
    assert [r.passer for r in found] == list(cases.values())


def test_served_inputs_lack_only_the_latest_game(spark):
    def game(name, day):
        return [dict(game_id=name, play_id=i, game_date=DAY + dt.timedelta(days=day), home_team="A", away_team="B",
                     posteam=team, play_type="run", epa=epa, home_score=20, away_score=10)
                for i, (team, epa) in enumerate((("A", 0.5), ("B", -0.5)))]

    one = serving.serving_skew(feature_table_from(plays_frame(spark, game("g1", 0)))).collect()
    assert len(one) == 7 and {(r.games, r.mean_abs_diff, r.max_abs_diff) for r in one} == {(1, 0.0, 0.0)}
    two = serving.serving_skew(feature_table_from(plays_frame(spark, game("g1", 0) + game("g2", 7))))
    found = {r.feature: r for r in two.collect()}
    assert found["elo_diff"].max_abs_diff == pytest.approx(16.30135, abs=1e-5)
    assert found["epa_diff"].max_abs_diff == pytest.approx(1.0)
    assert found["rest_diff"].max_abs_diff == 0.0
