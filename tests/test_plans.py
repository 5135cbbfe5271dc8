"""Plan shape: no nested-loop or cartesian joins and no row-at-a-time Python UDFs."""

from __future__ import annotations

import pytest

from huddle.plans import analytics, games, loading, market, ratings, serving

JOBS = {
    "team_game_stats": games.team_game_stats,
    "game_table": games.game_table,
    "team_form": games.team_form,
    "elo_ratings": games.elo_ratings,
    "play_quality_checks": loading.play_quality_checks,
    "late_arrivals": loading.late_arrivals,
    "closing_lines": market.closing_lines,
    "odds_game_link": market.odds_game_link,
    "market_accuracy": market.market_accuracy,
    "elo_backtest": ratings.elo_backtest,
    "head_to_head": analytics.head_to_head,
    "win_streaks": analytics.win_streaks,
    "upcoming_slate": serving.upcoming_slate,
}

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_quadratic_join_or_row_udf(spark, sf01, name):
    plan = JOBS[name](spark, sf01)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_current_plays_keep_only_needed_columns(spark, sf01):
    plan = games.team_game_stats(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "desc" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_poll_status_filter_reaches_the_scan(spark, sf01):
    plan = market.closing_lines(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(http_status,200)" in plan
