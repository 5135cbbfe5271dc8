"""Every query with reference SQL matches DuckDB running that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

import huddle.plans as plans_pkg
from huddle.plans import analytics, games, loading, market, ratings, serving, training
from tests.compare import assert_same_rows, duckdb_result

QUERIES = {
    "season_counts": loading.season_counts,
    "current_plays": loading.current_plays_job,
    "backfill_seasons": loading.backfill_seasons,
    "ingest_plays": loading.ingest_plays,
    "play_quality_checks": loading.play_quality_checks,
    "late_arrivals": loading.late_arrivals,
    "play_flags": games.play_flags,
    "team_game_stats": games.team_game_stats,
    "game_summary": games.game_summary,
    "game_table": games.game_table,
    "team_games": games.team_games,
    "rolling_form": games.rolling_form,
    "rest_days": games.rest_days,
    "league_season_summary": analytics.league_season_summary,
    "team_season_stats": analytics.team_season_stats,
    "top_offenses": analytics.top_offenses,
    "head_to_head": analytics.head_to_head,
    "odds_poll_validation": market.odds_poll_validation,
    "flatten_odds": market.flatten_odds,
    "implied_probability": market.implied_probability,
    "odds_quotes": market.odds_quotes,
    "resolve_teams": market.resolve_teams,
    "upcoming_slate": serving.upcoming_slate,
    "closing_lines": market.closing_lines,
    "best_prices": market.best_prices,
    "bookmaker_margin": market.bookmaker_margin,
    "consensus_probability": market.consensus_probability,
    "odds_movement": market.odds_movement,
    "odds_game_link": market.odds_game_link,
    "percent_format": market.percent_format,
    "american_odds": market.american_odds,
    "win_streaks": analytics.win_streaks,
    "ewma_form": games.ewma_form,
    "team_form": training.team_form_table,
    "elo_ratings": games.elo_ratings,
    "current_elo": games.current_elo,
    "game_features": training.game_features,
    "feature_matrix": training.feature_matrix,
    "time_split": training.time_split,
    "standardize_features": training.standardize_features,
    "elo_backtest": ratings.elo_backtest,
    "elo_calibration": ratings.elo_calibration,
    "schedule_strength": ratings.schedule_strength,
    "power_rankings": ratings.power_rankings,
    "team_snapshot": serving.team_snapshot,
    "matchup_features": serving.matchup_features,
    "elo_slate_edges": serving.elo_slate_edges,
    "market_accuracy": market.market_accuracy,
    "elo_edge_backtest": market.elo_edge_backtest,
    "roc_auc_binned": ratings.roc_auc_binned,
    "elo_parameter_search": ratings.elo_parameter_search,
}

SQL_DIR = Path(plans_pkg.__file__).parent


def test_every_sql_file_has_a_query():
    names = {p.stem for p in SQL_DIR.glob("*.sql")}
    assert names <= set(QUERIES), names - set(QUERIES)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    if not Path(data_dir).exists():
        pytest.skip(f"no {folder} tables")
    expected = duckdb_result(data_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
