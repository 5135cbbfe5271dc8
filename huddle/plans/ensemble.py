"""Forecasts beyond the network: boosted trees, and a blend of Elo, network and market."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import blend, elo, features, metrics, model
from huddle.plans.market import book_prices, closing_prices, consensus, link_games, odds_games
from huddle.plans.training import fit_model, prepare, prepared, require_same_forecasts, store_feature_table
from huddle.session import run_dir
from huddle.sources.tables import write_parquet


def boosted_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the network's inputs; each input's share in their gain, and the test quality.

    The trees are saved; the reloaded ones must give the same test forecasts.
    """
    prep = prepared(spark, data_dir, run_dir(spark, "boosted_tree_model"))
    parts = {name: prep.rows.filter(F.col("split") == name) for name in ("fit", "validation", "test")}
    fitted = model.fit_boosted_trees(parts["fit"], parts["validation"])
    fitted.save(f"{prep.out_dir}/trees")
    scored = model.tree_probability(fitted, parts["test"]).checkpoint(eager=True)
    reloaded = GBTClassificationModel.load(f"{prep.out_dir}/trees")
    require_same_forecasts(scored, model.tree_probability(reloaded, parts["test"]))
    shares = [(name, float(share)) for name, share in zip(features.FEATURES, fitted.featureImportances.toArray())]
    quality = metrics.loss_and_auc_by(scored, [], "home_win_prob", "label").select(
        F.lit(fitted.getNumTrees).cast("int").alias("trees"), F.col("games").alias("n_test"),
        F.col("log_loss").alias("test_loss"), F.col("auc").alias("test_auc"))
    return spark.createDataFrame(shares, "feature string, importance double").join(quality, how="cross")


MEMBERS = ("elo_prob", "network_prob", "market_prob")


def market_forecasts(spark: SparkSession, data_dir: str, games: DataFrame) -> DataFrame:
    """The closing consensus per game of ``games``; the mean where several odds games are linked to one."""
    closing = consensus(closing_prices(book_prices(spark, data_dir)))
    return (link_games(odds_games(spark, data_dir), games).join(closing, ["league_id", "odds_game_id"])
            .groupBy("game_id").agg(F.avg("consensus_home_prob").alias("market_prob")))


def member_forecasts(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Validation and test games with the forecasts of Elo, the network and the market, stored below ``out``."""
    table = store_feature_table(spark, data_dir, out)
    prep = prepare(spark, table, out)
    network = fit_model(prep)
    network.save(f"{out}/model")
    later = model.mlp_probability(network, prep.rows.filter(F.col("split") != "fit"), name="network_prob")
    ratings = table.select("game_id", elo.elo_probability().alias("elo_prob"))
    rows = (later.select("game_id", "split", F.col("label").cast("int").alias("home_win"), "network_prob")
            .join(ratings, "game_id").join(market_forecasts(spark, data_dir, table), "game_id", "left"))
    write_parquet(rows.select("game_id", "split", "home_win", *MEMBERS), f"{out}/members")
    return spark.read.parquet(f"{out}/members")


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the forecasts of Elo, the network and the market for every test game.

    The weights are learned on the validation games. Games without a market price have a blend of their own
    of the other two. Weights, members and the test loss and AUC of each forecast are stored.
    """
    out = run_dir(spark, "forecast_ensemble")
    rows = member_forecasts(spark, data_dir, out)
    for name, members in {"priced": MEMBERS, "unpriced": MEMBERS[:2]}.items():
        weights = blend.fit_blend(rows.filter(F.col("split") == "validation"), members, "home_win")
        write_parquet(blend.weights_table(spark, weights), f"{out}/{name}_weights")
    priced, unpriced = (blend.blended(blend.weights_from_table(spark.read.parquet(f"{out}/{name}_weights")))
                        for name in ("priced", "unpriced"))
    test = (rows.filter(F.col("split") == "test").drop("split")
            .withColumn("ensemble_prob", F.coalesce(priced, unpriced)).checkpoint(eager=True))
    each = test.select("home_win", F.explode(F.create_map(*[
        c for name in (*MEMBERS, "ensemble_prob") for c in (F.lit(name), F.col(name))])).alias("forecast", "p"))
    write_parquet(metrics.loss_and_auc_by(each.dropna(), ["forecast"], "p", "home_win"), f"{out}/test_quality")
    return test
