"""Models: seeded repeatability, learning, persistence and quality at scale."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.operators import metrics, model, relu_net
from huddle.plans import training
from huddle.session import run_dir


def test_relu_scores_all_validation_games_when_fit_games_are_sampled(spark):
    # Made-up inputs, with more games than training may hold.
    x = np.random.default_rng(1).normal(size=(500, 7))
    y = (x[:, 0] > 0).astype(int)
    rows = [(f"g{i}", x[i].tolist(), int(y[i]), "fit" if i < 200 else "validation") for i in range(500)]
    table = spark.createDataFrame(rows, "game_id string, scaled array<double>, label int, role string")
    fitted = model.train_relu(spark, table, epochs=1, most_rows=100)
    p = np.clip(relu_net.forward(fitted.theta, x[200:]), relu_net.LOSS_EPS, 1 - relu_net.LOSS_EPS)
    loss = -np.mean(np.where(y[200:] == 1, np.log(p), np.log(1 - p)))
    assert fitted.history.first()["val_loss"] == pytest.approx(loss, rel=1e-9)


def test_relu_history_repeats_with_a_seed_and_learns(spark, sf01):
    first = training.fit_relu_model(spark, sf01, epochs=8, seed=5).orderBy("epoch").collect()
    again = training.fit_relu_model(spark, sf01, epochs=8, seed=5).orderBy("epoch").collect()
    assert first == again
    assert [r["epoch"] for r in first] == list(range(1, 9))
    assert first[-1]["loss"] < first[0]["loss"]
    for r in first:
        assert all(math.isfinite(r[c]) for c in ("loss", "val_loss"))
        assert 0.0 <= r["auc"] <= 1.0 and 0.0 <= r["val_auc"] <= 1.0


def test_sharded_training_averages_to_a_working_model(spark, sf01):
    hist = training.fit_relu_model_sharded(spark, sf01, shards=3, epochs=4) \
        .orderBy("epoch").collect()
    assert [r["epoch"] for r in hist] == [1, 2, 3, 4]
    assert all(math.isfinite(r["loss"]) and 0 <= r["auc"] <= 1 for r in hist)
    assert hist[-1]["loss"] < hist[0]["loss"] + 1e-9


def test_model_reloads_identically(spark, sf01):
    rows = training.model_roundtrip(spark, sf01).collect()
    assert rows and all(r["same"] for r in rows)


def test_win_model_quality_at_larger_scale(spark, data_root):
    r = training.train_win_model(spark, f"{data_root}/sf0.1").first()
    assert r["n_fit"] + r["n_validation"] + r["n_test"] > 1000
    assert r["test_auc"] >= 0.58 and r["test_loss"] < 0.69


def test_stored_relu_network_forecasts_as_before_it_was_saved(spark, sf01):
    out = run_dir(spark, "test_relu")
    prep = training.prepared(spark, sf01, out)
    fitted = training.relu_fit(spark, prep, epochs=6)
    test = prep.rows.filter(F.col("split") == "test")
    found = {r["game_id"]: r["home_win_prob"] for r in training.relu_forecasts(spark, test, out).collect()}
    rows = test.collect()
    assert set(found) == {r["game_id"] for r in rows}
    before = relu_net.forward(fitted.theta, np.array([r["scaled"] for r in rows]))
    assert np.allclose([found[r["game_id"]] for r in rows], before, atol=1e-9)
    losses = {r["epoch"]: r["val_loss"] for r in fitted.history.collect()}
    assert fitted.best_loss == min(losses.values()) == losses[fitted.best_epoch]
    validation = prep.rows.filter(F.col("split") == "validation").collect()
    p = np.clip(relu_net.forward(fitted.best_theta, np.array([r["scaled"] for r in validation])), 1e-7, 1 - 1e-7)
    y = np.array([r["label"] for r in validation])
    assert math.isclose(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)), fitted.best_loss, rel_tol=1e-9)


def test_auc_equals_the_count_of_pairs(spark):
    drawn = np.random.default_rng(1)
    p, y, g = np.round(drawn.random(600), 2), drawn.integers(0, 2, 600), np.minimum(drawn.integers(0, 6, 600), 2)
    rows = spark.createDataFrame([(int(c), float(a), int(b)) for a, b, c in zip(p, y, g)], "g int, p double, y int")

    def brute(which):
        gaps = p[which & (y == 1)][:, None] - p[which & (y == 0)][None]
        return np.mean((gaps > 0) + 0.5 * (gaps == 0))

    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that groups span partitions
    try:
        assert math.isclose(metrics.auc_by(rows, []).first()["auc"], brute(g >= 0))
        found = {r["g"]: r["auc"] for r in metrics.auc_by(rows, ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert found == {k: pytest.approx(brute(g == k)) for k in range(3)}
    assert metrics.auc_by(rows.filter("y = 1"), []).first()["auc"] is None
    assert metrics.loss_and_auc_by(rows.limit(0), []).count() == 0
