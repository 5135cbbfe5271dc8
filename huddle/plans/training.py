"""Training jobs: feature table, time split, scaling, model fit and evaluation.

The feature table is written once per run and read back with its declared
schema; every later step reads that table, so the play-level work runs once
and the lineage of the training steps starts at a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.odds import implied_probability
from huddle.operators import elo, features, form, games, metrics, model
from huddle.plans.games import game_table, reg_current_plays
from huddle.plans.market import linked_closing_prices
from huddle.session import run_dir
from huddle.sources.plays import current_plays, read_plays_csv, regular_season
from huddle.sources.tables import read_stored, write_parquet


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table as a lazy plan (not stored)."""
    return feature_table_from(reg_current_plays(spark, data_dir))


def feature_table_from(reg: DataFrame) -> DataFrame:
    """The feature table from current regular-season plays.

    The per-game rollup is the only step that reads plays; it is
    checkpointed to the shared folder, so the summary, the statistics, the
    form windows and the Elo fold all start from that small stored table and
    a lost executor never sends the job back to the plays.
    """
    return feature_table_of(games.game_rollup(reg).checkpoint(eager=True))


def feature_table_of(rollup: DataFrame) -> DataFrame:
    """The feature table from the per-game rollup of the plays."""
    summary = games.summary_from_rollup(rollup)
    table = games.game_table(summary, games.stats_from_rollup(rollup))
    team_form = form.team_form(games.team_games(table))
    ratings = elo.elo_ratings(elo.elo_history(summary))
    return features.game_features(summary, team_form, ratings)


def store_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the feature table and reload it with the declared schema."""
    path = f"{out_dir}/features"
    write_parquet(feature_table(spark, data_dir), path)
    return read_stored(spark, path, features.FEATURE_TABLE_SCHEMA)


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the training feature table."""
    return store_feature_table(spark, data_dir, run_dir(spark, "game_features"))


def team_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the team form table."""
    table = game_table(spark, data_dir)
    path = f"{run_dir(spark, 'team_form')}/team_form"
    write_parquet(form.team_form(games.team_games(table)), path)
    return spark.read.parquet(path).select(*form.TEAM_FORM_COLUMNS)


def team_form_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store team form whose means restart each season, to compare with ``team_form``."""
    table = game_table(spark, data_dir)
    seasons = table.select("game_id", "season")
    rows = games.team_games(table).join(seasons, "game_id")
    path = f"{run_dir(spark, 'team_form_by_season')}/team_form"
    write_parquet(form.team_form(rows, by=(*form.TEAM, "season")), path)
    return spark.read.parquet(path)


def defensive_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each team's defence allowed over its three games before each regular-season game."""
    return form.defensive_form(game_table(spark, data_dir))


def reload_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table, then read it back with the declared schema."""
    stored = game_features(spark, data_dir)
    return stored.select("game_id", "game_date", "home_win")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven model inputs (NULL as 0) and the label per game."""
    return features.feature_matrix(game_features(spark, data_dir))


def features_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The feature matrix from downloaded season files (header CSV with missing values as ``NA``).

    The feature table is stored, as for plays that landed in the feed.
    """
    plays = current_plays(read_plays_csv(spark, path), games.GAME_PLAY_COLUMNS)
    stored = f"{run_dir(spark, 'features_from_csv')}/features"
    write_parquet(feature_table_from(regular_season(plays)), stored)
    return features.feature_matrix(read_stored(spark, stored, features.FEATURE_TABLE_SCHEMA))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit / validation / test assignment by time."""
    return features.time_split(game_features(spark, data_dir))


@dataclass
class Prepared:
    """The scaled, split matrix of one run and its frozen scaler."""
    rows: DataFrame          # game_id, game_date, season, split, features, scaled, label
    scaler: DataFrame        # feature, position, mean, sd
    means: list[float]
    sds: list[float]
    out_dir: str


def prepare(spark: SparkSession, feats: DataFrame, out_dir: str,
            columns: Sequence[str] = features.FEATURES) -> Prepared:
    """Split by time, fit the scaler on the training games, scale every game.

    The scaler statistics are stored as a table for serving.  The scaled rows
    are checkpointed: model fitting reads them many times.
    """
    split = features.time_split(feats)
    matrix = (feats.select("game_id", "game_date", "season",
                           features.features_array(columns).alias("features"),
                           F.col("home_win").alias("label"))
              .join(split.select("game_id", "split"), "game_id"))
    scaler = features.fit_scaler(spark, matrix.filter(F.col("split") != "test"), columns)
    write_parquet(scaler, f"{out_dir}/scaler")
    means, sds = features.scaler_values(scaler)
    rows = matrix.withColumn("scaled", features.scale(F.col("features"), means, sds))
    rows = rows.checkpoint(eager=True)
    return Prepared(rows, scaler, means, sds, out_dir)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored inputs with training-only statistics; the statistics are stored."""
    out = run_dir(spark, "standardize_features")
    prep = prepare(spark, store_feature_table(spark, data_dir, out), out)
    return prep.rows.select("game_id", "split", "scaled")


def fit_model(prep: Prepared) -> MultilayerPerceptronClassificationModel:
    fit_rows = prep.rows.filter(F.col("split") == "fit")
    val_rows = prep.rows.filter(F.col("split") == "validation")
    fitted, _ = model.fit_mlp(fit_rows, val_rows)
    return fitted


def _scored_test(fitted, prep: Prepared) -> DataFrame:
    test = prep.rows.filter(F.col("split") == "test")
    return model.mlp_probability(fitted, test)


def fit_and_save(spark: SparkSession, data_dir: str, job: str):
    out = run_dir(spark, job)
    prep = prepare(spark, store_feature_table(spark, data_dir, out), out)
    fitted = fit_model(prep)
    fitted.save(f"{out}/model")
    return prep, fitted


def fit_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the feed-forward classifier on the fit games; score the test games."""
    prep, fitted = fit_and_save(spark, data_dir, "fit_win_model")
    scored = _scored_test(fitted, prep)
    return scored.select("game_id", F.col("label").alias("home_win"), "home_win_prob",
                         (1.0 - F.col("home_win_prob")).alias("away_win_prob"))


def require_same_forecasts(before: DataFrame, after: DataFrame) -> None:
    """Fail if a reloaded model forecasts any game differently than before it was saved."""
    check = before.select("game_id", "home_win_prob").join(
        after.select("game_id", F.col("home_win_prob").alias("p2")), "game_id")
    mismatches = check.filter(F.abs(F.col("home_win_prob") - F.col("p2")) > 1e-12).count()
    if mismatches:
        raise RuntimeError(f"reloaded model differs on {mismatches} test games")


def train_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job, ending with split sizes and test loss and AUC.

    The saved model is reloaded and must reproduce the test probabilities.
    """
    prep, fitted = fit_and_save(spark, data_dir, "train_win_model")
    reloaded = MultilayerPerceptronClassificationModel.load(f"{prep.out_dir}/model")
    before = _scored_test(fitted, prep).select("game_id", "label", "home_win_prob")
    require_same_forecasts(before, _scored_test(reloaded, prep))
    counts = prep.rows.groupBy().agg(
        F.sum((F.col("split") == "fit").cast("long")).alias("n_fit"),
        F.sum((F.col("split") == "validation").cast("long")).alias("n_validation"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"))
    quality = metrics.loss_and_auc_by(before.withColumnRenamed("label", "y")
                                      .withColumnRenamed("home_win_prob", "p"), [])
    joined = counts.withColumn("_k", F.lit(1)).join(quality.withColumn("_k", F.lit(1)), "_k")
    return joined.select("n_fit", "n_validation", "n_test",
                         F.col("log_loss").alias("test_loss"), F.col("auc").alias("test_auc"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test games before saving and after reloading the scaler, the model and the games in a new session."""
    prep, fitted = fit_and_save(spark, data_dir, "model_roundtrip")
    before = _scored_test(fitted, prep).select("game_id", F.col("home_win_prob").alias("p_before"))
    write_parquet(prep.rows.filter(F.col("split") == "test").select("game_id", "features"), f"{prep.out_dir}/test_games")
    fresh = spark.newSession()
    means, sds = features.scaler_values(fresh.read.parquet(f"{prep.out_dir}/scaler"))
    reader = MultilayerPerceptronClassificationModel.read().session(fresh)
    test = fresh.read.parquet(f"{prep.out_dir}/test_games").withColumn("scaled", features.scale(F.col("features"), means, sds))
    scored = model.mlp_probability(reader.load(f"{prep.out_dir}/model"), test)
    write_parquet(scored.select("game_id", F.col("home_win_prob").alias("p_after")), f"{prep.out_dir}/rescored")
    after = spark.read.parquet(f"{prep.out_dir}/rescored")
    return before.join(after, "game_id").withColumn(
        "same", F.abs(F.col("p_before") - F.col("p_after")) <= 1e-12)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin calibration of the trained model's test forecasts."""
    prep, fitted = fit_and_save(spark, data_dir, "model_calibration")
    scored = _scored_test(fitted, prep)
    return metrics.calibration_bins(scored.withColumnRenamed("home_win_prob", "p")
                                    .withColumnRenamed("label", "y"))


def calibrated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test games with the network's forecast and its correction to observed win rates.

    The correction is the non-decreasing function that fits the validation games best; it runs straight
    between their forecasts and stays constant beyond them. It is saved beside the model.
    """
    prep, fitted = fit_and_save(spark, data_dir, "calibrated_forecasts")
    games_ = prep.rows.filter(F.col("split") != "fit")
    scored = model.mlp_probability(fitted, games_, name="raw_prob").select(
        "game_id", "split", F.col("label").alias("home_win"), "raw_prob").checkpoint(eager=True)
    path = f"{prep.out_dir}/calibration"
    model.fit_calibration(scored.filter(F.col("split") == "validation"), "raw_prob", "home_win").save(path)
    return model.calibrated(IsotonicRegressionModel.load(path), scored, "raw_prob")


def prepared(spark: SparkSession, data_dir: str, out: str) -> Prepared:
    """Store the feature table below ``out``, split and scaled."""
    return prepare(spark, store_feature_table(spark, data_dir, out), out)


def relu_fit(spark: SparkSession, prep: Prepared, **settings) -> model.ReluFit:
    """Train the ReLU/Adam network, storing its history and last weights beside the scaler."""
    rows = prep.rows.filter(F.col("split") != "test").withColumnRenamed("split", "role")
    fitted = model.train_relu(spark, rows, inputs=len(prep.means), **settings)
    write_parquet(fitted.history, f"{prep.out_dir}/relu_history")
    write_parquet(model.weights_table(spark, fitted.theta), f"{prep.out_dir}/relu_weights")
    return fitted


def relu_forecasts(spark: SparkSession, rows: DataFrame, out: str,
                   weights: str = "relu_weights") -> DataFrame:
    """Forecast games (``game_id``, ``features``, ``label``) with the network and scaling stored below ``out``."""
    means, sds = features.scaler_values(spark.read.parquet(f"{out}/scaler"))
    score = model.relu_scorer(model.weights_from_table(spark.read.parquet(f"{out}/{weights}")))
    p = score(features.scale(F.col("features"), means, sds))
    return rows.select("game_id", F.col("label").cast("int").alias("home_win"), p.alias("home_win_prob"))


def fit_relu_model(spark: SparkSession, data_dir: str, epochs: int = 50, batch: int = 16,
                   seed: int = model.DEFAULT_SEED, shards: int = model.SHARDS) -> DataFrame:
    """Train the ReLU/Adam network; per-epoch loss and AUC; weights stored."""
    out = run_dir(spark, "fit_relu_model")
    prep = prepared(spark, data_dir, out)
    return relu_fit(spark, prep, epochs=epochs, batch=batch, seed=seed, shards=shards).history


def relu_test_forecasts(spark: SparkSession, data_dir: str, epochs: int = 50) -> DataFrame:
    """Forecast every test game with the stored ReLU network; test loss and AUC are stored beside it."""
    out = run_dir(spark, "relu_test_forecasts")
    prep = prepared(spark, data_dir, out)
    relu_fit(spark, prep, epochs=epochs)
    scored = relu_forecasts(spark, prep.rows.filter(F.col("split") == "test"), out).checkpoint(eager=True)
    write_parquet(metrics.loss_and_auc_by(scored, [], "home_win_prob", "home_win"), f"{out}/test_quality")
    return scored.withColumn("away_win_prob", 1.0 - F.col("home_win_prob"))


def best_relu_quality(spark: SparkSession, prep: Prepared, epochs: int = 50) -> DataFrame:
    """Train and keep the network of the epoch with the least validation loss; score all test games.

    One row with the epoch, its validation loss and the test loss and AUC.
    """
    fitted = relu_fit(spark, prep, epochs=epochs)
    write_parquet(model.weights_table(spark, fitted.best_theta), f"{prep.out_dir}/best_weights")
    test = prep.rows.filter(F.col("split") == "test")
    scored = relu_forecasts(spark, test, prep.out_dir, "best_weights").checkpoint(eager=True)
    quality = metrics.loss_and_auc_by(scored, [], "home_win_prob", "home_win")
    return quality.select(F.lit(fitted.best_epoch).cast("int").alias("best_epoch"),
                          F.lit(fitted.best_loss).alias("val_loss"), F.col("games").alias("n_test"),
                          F.col("log_loss").alias("test_loss"), F.col("auc").alias("test_auc"))


def relu_early_stopping(spark: SparkSession, data_dir: str, epochs: int = 50) -> DataFrame:
    """Keep the ReLU network of the epoch with the least validation loss; its test loss and AUC."""
    return best_relu_quality(spark, prepared(spark, data_dir, run_dir(spark, "relu_early_stopping")), epochs)


def full_input_model(spark: SparkSession, data_dir: str, epochs: int = 50) -> DataFrame:
    """Whether defence and betting odds improve the win model: one row per set of inputs."""
    out = run_dir(spark, "full_input_model")
    rollup = games.game_rollup(reg_current_plays(spark, data_dir)).checkpoint(eager=True)
    summary = games.summary_from_rollup(rollup)
    defence = form.defensive_form(games.game_table(summary, games.stats_from_rollup(rollup)))
    wide = features.with_defence(feature_table_of(rollup), defence)
    prices = linked_closing_prices(spark, data_dir, summary).select(
        "game_id", implied_probability("home_decimal_odds").alias("home_implied_prob"),
        implied_probability("away_decimal_odds").alias("away_implied_prob"))
    implied = F.col("home_implied_prob") - F.col("away_implied_prob")
    write_parquet(wide.join(prices, "game_id", "left").withColumn("implied_diff", implied), f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    results = None
    for name, columns in {"base": features.FEATURES,
                          "full": [*features.FEATURES, *features.DEFENCE_DIFFS, "implied_diff"]}.items():
        prep = prepare(spark, stored, f"{out}/{name}", columns)
        priced = (prep.rows.filter(F.col("split") == "test")
                  .join(stored.filter(F.col("implied_diff").isNotNull()), "game_id", "left_semi").count())
        row = best_relu_quality(spark, prep, epochs).select(
            F.lit(name).alias("input_set"), F.lit(len(columns)).alias("inputs"), "n_test",
            F.lit(priced).cast("long").alias("priced_test"), "test_loss", "test_auc")
        results = row if results is None else results.unionByName(row)
    return results


def fit_relu_model_sharded(spark: SparkSession, data_dir: str, shards: int = 4,
                           epochs: int = 50) -> DataFrame:
    """Train the ReLU/Adam network over a chosen number of row shards, with per-epoch averaging.

    With the default number, the rows are those of ``fit_relu_model``.
    """
    return fit_relu_model(spark, data_dir, epochs=epochs, shards=shards)


def walk_forward_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all earlier seasons and test on the next, season by season.

    Scaling and the model are refitted per tested season from earlier seasons
    only; the latest fifth of those earlier games (by time) monitors the fit.
    """
    out = run_dir(spark, "walk_forward_eval")
    feats = store_feature_table(spark, data_dir, out)
    ranked = features.global_rank(
        feats.select("game_id", "game_date", "season",
                     features.features_array().alias("features"),
                     F.col("home_win").alias("label")),
        ["game_date", "game_id"]).checkpoint(eager=True)
    seasons = [r["season"] for r in ranked.select("season").distinct().orderBy("season").collect()]
    results = []
    for s in seasons[2:]:
        train = ranked.filter(F.col("season") < s)
        test = ranked.filter(F.col("season") == s)
        n_train = train.count()
        places = features.global_rank(train.select("rank"), ["rank"], "place")
        cut = places.filter(F.col("place") == int(n_train * 0.8) + 1).first()
        cut_rank = cut["rank"] if cut is not None else None
        scaler = features.fit_scaler(spark, train)
        means, sds = features.scaler_values(scaler)
        scale = features.scale(F.col("features"), means, sds)
        train = train.withColumn("scaled", scale)
        fit_rows = train if cut_rank is None else train.filter(F.col("rank") < cut_rank)
        val_rows = None if cut_rank is None else train.filter(F.col("rank") >= cut_rank)
        fitted, _ = model.fit_mlp(fit_rows, val_rows)
        scored = model.mlp_probability(fitted, test.withColumn("scaled", scale))
        q = metrics.loss_and_auc_by(scored.withColumnRenamed("home_win_prob", "p")
                                    .withColumnRenamed("label", "y"), []).first()
        results.append((int(s), int(n_train), int(q["games"]), float(q["log_loss"]),
                        None if q["auc"] is None else float(q["auc"])))
    return spark.createDataFrame(results, "season int, n_train bigint, n_test bigint, "
                                          "test_loss double, test_auc double")
