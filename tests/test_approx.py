"""Approximate and model-driven queries checked against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from huddle.plans import analytics, ratings, serving, training
from tests.compare import duckdb_result

CURRENT_REG = """
SELECT * FROM plays
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
   AND season_type = 'REG'
"""


def test_epa_quantiles_within_one_percent_of_exact_rank(spark, sf01):
    plays = duckdb_result(sf01, CURRENT_REG)
    plays = plays[plays["posteam"].notna() & plays["epa"].notna()]
    got = analytics.epa_quantiles_approx(spark, sf01).toPandas()
    groups = dict(tuple(plays.groupby(["league_id", "season", "posteam"])))
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        values = np.sort(groups[(r.league_id, r.season, r.team)]["epa"].to_numpy())
        n = len(values)
        assert r.plays == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(values, v, rtol=0, atol=1e-6))[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n), (q, n)


def test_distinct_counts_within_five_percent(spark, sf01):
    plays = duckdb_result(sf01, "SELECT * FROM plays")
    exact = plays.groupby(["league_id", "season"]).agg(
        games=("game_id", "nunique"),
        teams=("home_team", lambda s: len(set(s) | set(plays.loc[s.index, "away_team"]))))
    got = analytics.distinct_teams_approx(spark, sf01).toPandas().set_index(["league_id", "season"])
    assert set(got.index) == set(exact.index)
    for key, r in exact.iterrows():
        assert abs(got.loc[key, "games_approx"] - r["games"]) <= 0.05 * r["games"]
        assert abs(got.loc[key, "teams_approx"] - r["teams"]) <= 0.05 * r["teams"]


def _exact_auc(p: np.ndarray, y: np.ndarray) -> float | None:
    pos, neg = p[y == 1], p[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = sum(float((pp > neg).sum()) + 0.5 * float((pp == neg).sum()) for pp in pos)
    return wins / (len(pos) * len(neg))


def test_binned_auc_close_to_exact(spark, sf01):
    hist = ratings._forecasts(spark, sf01).toPandas()
    got = ratings.roc_auc_binned(spark, sf01).toPandas().set_index("league_id")
    for league, g in hist.groupby("league_id"):
        exact = _exact_auc(g["p"].to_numpy(), g["y"].to_numpy())
        approx = got.loc[league, "auc_approx"]
        assert got.loc[league, "games"] == len(g)
        if exact is None:
            assert pd.isna(approx)
        else:
            assert abs(approx - exact) <= 0.01


def test_exact_auc_matches_brute_force(spark, sf01):
    hist = ratings._forecasts(spark, sf01).toPandas()
    got = ratings.elo_backtest(spark, sf01).toPandas().set_index(["league_id", "season"])
    for key, g in hist.groupby(["league_id", "season"]):
        exact = _exact_auc(g["p"].to_numpy(), g["y"].to_numpy())
        if exact is None:
            assert pd.isna(got.loc[key, "auc"])
        else:
            assert abs(got.loc[key, "auc"] - exact) < 1e-6


def test_empty_slate_writes_an_empty_predictions_table(spark, sf01):
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel
    prep, _ = training.fit_and_save(spark, sf01, "empty_slate_test")
    model = MultilayerPerceptronClassificationModel.load(f"{prep.out_dir}/model")
    slate = serving.upcoming_slate(spark, sf01).limit(0)
    snapshot = spark.createDataFrame([], "league_id bigint, team string, games bigint, "
                                         "last_game_date date, epa double, success double, "
                                         "turnovers double, ewma_epa_3 double, "
                                         "ewma_epa_7 double, elo double, rest int")
    from huddle.operators import serving as serving_ops
    scored = serving.score_matchups(serving_ops.matchup_inputs(slate, snapshot), prep.scaler, model)
    out = f"{prep.out_dir}/empty_predictions"
    scored.write.parquet(out)
    back = spark.read.parquet(out)
    assert back.count() == 0 and back.columns == serving.PREDICTION_COLUMNS


def test_walk_forward_quality_at_larger_scale(spark, data_root):
    rows = training.walk_forward_eval(spark, f"{data_root}/sf0.1").collect()
    assert rows and all(r["n_train"] > 0 and r["n_test"] > 0 for r in rows)
    assert np.mean([r["test_auc"] for r in rows]) >= 0.55
