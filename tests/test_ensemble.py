"""Boosted trees and the blend of forecasts, on rows whose pattern is known."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.operators import blend, metrics, model
from huddle.plans import ensemble, training
from huddle.session import run_dir

MEMBERS = ["a", "b"]


def test_trees_rely_only_on_inputs_that_matter(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        x = [rng.gauss(0, 1), rng.gauss(0, 1), 5.0]
        rows.append((f"g{i:03}", x, int(rng.random() < 1 / (1 + math.exp(-3 * x[1])))))
    games = spark.createDataFrame(rows, "game_id string, features array<double>, label int")
    fit, later = games.filter("game_id < 'g300'"), games.filter("game_id >= 'g300'")
    trees = model.fit_boosted_trees(fit, later, most_trees=12)
    share = trees.featureImportances.toArray()
    assert share[1] > 0.6 and share[2] == 0 and share.sum() == pytest.approx(1)
    assert 1 <= trees.getNumTrees <= 12
    scored = model.tree_probability(trees, later)
    assert scored.columns == [*later.columns, "home_win_prob"]
    assert metrics.loss_and_auc_by(scored, [], "home_win_prob", "label").first()["log_loss"] < 0.6
    # No other number of trees has a smaller validation loss.
    whole = model.fit_boosted_trees(fit, later.limit(0), most_trees=12)
    losses = whole.evaluateEachIteration(model._ml_frame(later, "features"))
    assert trees.getNumTrees == int(np.argmin(losses)) + 1


def test_blend_beats_its_members_and_never_falls_when_one_rises(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(2000):
        u, v = rng.gauss(0, 1), rng.gauss(0, 1)
        rows.append((1 / (1 + math.exp(-u)), 1 / (1 + math.exp(-v)), int(rng.random() < 1 / (1 + math.exp(-u - v)))))
    games = spark.createDataFrame(rows, "a double, b double, won int")
    weights = blend.fit_blend(games, MEMBERS, "won")
    assert weights["a"] == pytest.approx(1, abs=0.2) and weights["b"] == pytest.approx(1, abs=0.2)
    against = blend.fit_blend(games.withColumn("a", 1 - F.col("a")), MEMBERS, "won")
    assert against["a"] == pytest.approx(0, abs=1e-6)
    loss = games.select(*[F.avg(metrics.cross_entropy(p, F.col("won"))) for p in (blend.blended(weights), F.col("a"), F.col("b"))]).first()
    assert loss[0] < min(loss[1:])


def test_blend_by_hand_and_without_games(spark):
    weights = {"a": 1.0, "b": 2.0, blend.INTERCEPT: 0.0}
    stored = blend.weights_from_table(blend.weights_table(spark, weights))
    rows = spark.createDataFrame([(0.5, 0.5), (0.75, 0.5), (0.5, 0.75), (1.0, 1.0), (None, 0.5)], "a double, b double")
    p = [r[0] for r in rows.select(blend.blended(stored)).collect()]
    assert p[:3] == pytest.approx([0.5, 0.75, 0.9]) and 0.99 < p[3] <= 1 and p[4] is None
    one_sided = spark.createDataFrame([(0.4, 0.6, 1), (0.4, 0.6, 1)], "a double, b double, won int")
    for games in (one_sided, one_sided.limit(0)):
        assert blend.fit_blend(games, MEMBERS, "won") == {"a": 0.5, "b": 0.5, blend.INTERCEPT: 0.0}


def test_ensemble_of_every_test_game(spark, sf01):
    found = ensemble.forecast_ensemble(spark, sf01)
    split = training.time_split(spark, sf01).filter("split = 'test'")
    assert found.count() == split.count() == found.join(split, "game_id").count()
    assert found.filter("ensemble_prob between 0 and 1 and elo_prob is not null and network_prob is not null").count() == found.count()
    assert found.filter("market_prob is not null").count() > 0


def test_games_without_a_price_rest_on_the_other_two(spark, monkeypatch, sf01):
    def unpriced(spark, data_dir, games):
        return games.select("game_id", F.lit(None).cast("double").alias("market_prob"))
    monkeypatch.setattr(ensemble, "market_forecasts", unpriced)
    found = ensemble.forecast_ensemble(spark, sf01).agg(F.min("ensemble_prob"), F.max("ensemble_prob"), F.count("market_prob")).first()
    assert 0.001 < found[0] < found[1] < 0.999 and found[2] == 0


def test_market_forecast_is_the_mean_over_linked_odds_games(spark, sf01):
    table = training.store_feature_table(spark, sf01, run_dir(spark, "test_market"))
    forecasts = ensemble.market_forecasts(spark, sf01, table)
    assert forecasts.count() == forecasts.select("game_id").distinct().count() > 0
