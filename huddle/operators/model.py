"""Win-probability models on the scaled seven-input matrix.

* ``fit_mlp`` -- Spark ML's feed-forward classifier (layers 7-64-32-2,
  sigmoid hidden units, L-BFGS) trained across the cluster.  The number of
  L-BFGS iterations is chosen on the validation games, never the test games.
* ``train_relu`` -- the ReLU/Adam recipe of ``huddle.operators.relu_net``,
  trained data-parallel over hash shards of the fit games.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import relu_net
from huddle.operators.metrics import cross_entropy
from huddle.session import ship_package

MLP_LAYERS = [7, 64, 32, 2]
MLP_ITERATIONS = (2, 3, 5, 8, 12, 20)
DEFAULT_SEED = 2024


def _ml_frame(df: DataFrame, features: str = "scaled") -> DataFrame:
    return df.withColumn("features_vec", array_to_vector(F.col(features))) \
        .withColumn("label_d", F.col("label").cast("double"))


def mlp_estimator(max_iter: int, seed: int = DEFAULT_SEED,
                  layers: Sequence[int] = MLP_LAYERS) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=max_iter, seed=seed, solver="l-bfgs",
        featuresCol="features_vec", labelCol="label_d", probabilityCol="prob_vec",
        predictionCol="pred", rawPredictionCol="raw_vec")


def mlp_probability(model: MultilayerPerceptronClassificationModel, df: DataFrame,
                    features: str = "scaled", name: str = "home_win_prob") -> DataFrame:
    """Add the model's home-win probability; helper columns are dropped."""
    scored = model.transform(_ml_frame(df.withColumn("label", F.lit(0)), features)
                             if "label" not in df.columns else _ml_frame(df, features))
    out = scored.withColumn(name, vector_to_array(F.col("prob_vec"))[1])
    return out.drop("features_vec", "label_d", "prob_vec", "pred", "raw_vec") \
        .select(*df.columns, name)


def fit_mlp(fit_rows: DataFrame, validation_rows: DataFrame, seed: int = DEFAULT_SEED,
            iterations: Sequence[int] = MLP_ITERATIONS
            ) -> tuple[MultilayerPerceptronClassificationModel, int]:
    """Fit on the fit games; keep the iteration count with the least
    validation cross-entropy (early stopping by monitoring).

    One fit runs through all counts: each step resumes from the weights of the one before."""
    train = _ml_frame(fit_rows).cache()
    best = model = None
    for done, n in zip((0, *iterations), iterations):
        step = mlp_estimator(n - done, seed)
        model = (step if model is None else step.setInitialWeights(model.weights)).fit(train)
        if validation_rows is None:
            best = (float("nan"), model, n)
            continue
        val = mlp_probability(model, validation_rows)
        loss = val.agg(F.avg(cross_entropy(F.col("home_win_prob"), F.col("label")))).first()[0]
        loss = float("inf") if loss is None else float(loss)
        if best is None or loss < best[0]:
            best = (loss, model, n)
    train.unpersist()
    return best[1], best[2]


MOST_TREES = 60


def fit_boosted_trees(fit_rows: DataFrame, validation_rows: DataFrame, most_trees: int = MOST_TREES,
                      seed: int = DEFAULT_SEED) -> GBTClassificationModel:
    """Boosted trees on the unscaled inputs, as many as give the least validation loss.

    Each tree corrects those before it, so a second fit of the chosen number repeats the first trees.
    """
    train = _ml_frame(fit_rows, "features").cache()
    trees = GBTClassifier(maxIter=most_trees, maxDepth=3, stepSize=0.1, minInstancesPerNode=5, seed=seed,
                          featuresCol="features_vec", labelCol="label_d", predictionCol="pred")
    trees = trees.setProbabilityCol("prob_vec").setRawPredictionCol("raw_vec")
    fitted = trees.fit(train)
    if validation_rows.first() is not None:
        losses = fitted.evaluateEachIteration(_ml_frame(validation_rows, "features"))
        fitted = trees.setMaxIter(int(np.argmin(losses)) + 1).fit(train)
    train.unpersist()
    return fitted


def tree_probability(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the trees' home-win probability."""
    return mlp_probability(trees, rows, "features")


def fit_calibration(rows: DataFrame, forecast: str, outcome: str) -> IsotonicRegressionModel:
    """The non-decreasing function of ``forecast`` with the least squared error to ``outcome``."""
    cols = rows.select(F.col(forecast).alias("forecast"), F.col(outcome).cast("double").alias("outcome"))
    return IsotonicRegression(featuresCol="forecast", labelCol="outcome").fit(cols)


def calibrated(calibration: IsotonicRegressionModel, rows: DataFrame, forecast: str,
               name: str = "calibrated_prob") -> DataFrame:
    """``rows`` with the corrected ``forecast`` as column ``name``."""
    return calibration.setFeaturesCol(forecast).setPredictionCol(name).transform(rows)


# ---------------------------------------------------------------- ReLU network

HISTORY_SCHEMA = "epoch int, loss double, auc double, val_loss double, val_auc double"
SHARDS = 4
MOST_ROWS = 4_000_000


def _arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if len(pdf) == 0:
        return np.zeros((0, 0)), np.zeros(0)
    pdf = pdf.sort_values("game_id", kind="mergesort")
    x = np.array(pdf["scaled"].tolist(), dtype=float).reshape(len(pdf), -1)
    y = pdf["label"].to_numpy(dtype=float)
    return x, y


SHARD_RESULT_SCHEMA = ("shard int, rows long, theta array<double>, m array<double>, "
                       "v array<double>, t long, fit_loss_sum double, fit_rows long, "
                       "val_loss_sum double, val_rows long, fit_hist array<double>, "
                       "val_hist array<double>")


def _shard_epoch(theta: np.ndarray, m: np.ndarray, v: np.ndarray, t: int, epoch: int,
                 batch: int, seed: int, train: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        shard = int(pdf["shard"].iloc[0])
        fit = pdf[pdf["role"] == "fit"]
        val = pdf[pdf["role"] == "validation"]
        x, y = _arrays(fit)
        xv, yv = _arrays(val)
        p = relu_net.forward(theta, x) if len(y) else np.zeros(0)
        pv = relu_net.forward(theta, xv) if len(yv) else np.zeros(0)
        q = np.clip(p, relu_net.LOSS_EPS, 1 - relu_net.LOSS_EPS)
        qv = np.clip(pv, relu_net.LOSS_EPS, 1 - relu_net.LOSS_EPS)
        fit_sum = float(np.sum(-(y * np.log(q) + (1 - y) * np.log(1 - q))))
        val_sum = float(np.sum(-(yv * np.log(qv) + (1 - yv) * np.log(1 - qv))))
        th, mm, vv, tt = theta, m, v, t
        if train and len(y):
            rng = np.random.default_rng([seed, epoch, shard])
            th, mm, vv, tt = relu_net.adam_epoch(theta.copy(), m.copy(), v.copy(), t, x, y,
                                                 batch, rng)
        return pd.DataFrame([{
            "shard": shard, "rows": len(y), "theta": th.tolist(), "m": mm.tolist(),
            "v": vv.tolist(), "t": tt, "fit_loss_sum": fit_sum, "fit_rows": len(y),
            "val_loss_sum": val_sum, "val_rows": len(yv),
            "fit_hist": relu_net.score_histogram(p, y).ravel().tolist(),
            "val_hist": relu_net.score_histogram(pv, yv).ravel().tolist()}])
    return run


class ReluFit(NamedTuple):
    """A trained network: its per-epoch history, its last weights and the best epoch's."""
    history: DataFrame
    theta: np.ndarray
    best_epoch: int
    best_theta: np.ndarray
    best_loss: float


def train_relu(spark: SparkSession, rows: DataFrame, epochs: int = 50, batch: int = 16,
               seed: int = DEFAULT_SEED, shards: int = SHARDS,
               most_rows: int = MOST_ROWS, inputs: int = relu_net.INPUTS) -> ReluFit:
    """Train the ReLU network.  The best epoch has the least validation loss, the
    earliest of equal ones; without validation games it is the last epoch.

    ``rows`` holds ``game_id``, ``scaled`` (``inputs`` values), ``label`` and
    ``role`` ('fit' or 'validation').  Every epoch is one Spark job over ``shards`` groups of
    games, which return their parameters for a row-weighted average; AUCs come
    from summed 200-bucket score histograms.  The number of shards does not
    depend on the fit rows.  ``most_rows`` bounds the rows that training holds in
    memory: of more fit games, an even share chosen by game is used.  Validation
    games are all scored, in further groups of about ``most_rows / shards``.
    """
    ship_package(spark)
    data = rows.select("game_id", "scaled", "label", "role")
    counts = {r["role"]: r["count"] for r in data.groupBy("role").count().collect()}
    share = int(min(1.0, most_rows / max(counts.get("fit", 0), 1)) * (1 << 20))
    is_fit = F.col("role") == "fit"
    data = data.filter(~is_fit | (F.pmod(F.xxhash64("game_id", F.lit("share")), F.lit(1 << 20)) < share))
    groups = max(1, -(-counts.get("validation", 0) * shards // most_rows))
    game = F.xxhash64("game_id")
    sharded = data.withColumn("shard", F.when(is_fit, F.pmod(game, F.lit(shards)))
                              .otherwise(shards + F.pmod(game, F.lit(groups))).cast("int"))
    sharded = sharded.checkpoint(eager=True)
    theta = relu_net.init_params(seed, inputs)
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    t = 0
    history = []
    best = None
    for epoch in range(1, epochs + 2):
        train = epoch <= epochs
        res = (sharded.groupBy("shard")
               .applyInPandas(_shard_epoch(theta, m, v, t, epoch, batch, seed, train),
                              SHARD_RESULT_SCHEMA).collect())
        if epoch > 1:
            fit_rows = sum(r["fit_rows"] for r in res)
            val_rows = sum(r["val_rows"] for r in res)
            fh = np.sum([np.array(r["fit_hist"]).reshape(2, -1) for r in res], axis=0)
            vh = np.sum([np.array(r["val_hist"]).reshape(2, -1) for r in res], axis=0)
            history.append((epoch - 1,
                            sum(r["fit_loss_sum"] for r in res) / max(fit_rows, 1),
                            relu_net.histogram_auc(fh),
                            sum(r["val_loss_sum"] for r in res) / val_rows if val_rows
                            else float("nan"),
                            relu_net.histogram_auc(vh)))
            val_loss = history[-1][3]
            if val_rows and (best is None or val_loss < best[2]):
                best = (epoch - 1, theta, val_loss)
        if train:
            weights = np.array([r["rows"] for r in res], dtype=float)
            if weights.sum() > 0:
                w = weights / weights.sum()
                theta = np.sum([wi * np.array(r["theta"]) for wi, r in zip(w, res)], axis=0)
                m = np.sum([wi * np.array(r["m"]) for wi, r in zip(w, res)], axis=0)
                v = np.sum([wi * np.array(r["v"]) for wi, r in zip(w, res)], axis=0)
                t = max(int(r["t"]) for r in res)
    return ReluFit(spark.createDataFrame(history, HISTORY_SCHEMA), theta,
                   *(best or (epochs, theta, float("nan"))))


def relu_scorer(theta: np.ndarray):
    """A vectorized (Arrow batch) scorer of ``scaled`` arrays for fixed weights."""
    weights = np.asarray(theta, dtype=float)

    @F.pandas_udf("double")
    def score(scaled: pd.Series) -> pd.Series:
        x = np.array(scaled.tolist(), dtype=float).reshape(len(scaled), -1)
        return pd.Series(relu_net.forward(weights, x))
    return score


def weights_table(spark: SparkSession, theta: np.ndarray) -> DataFrame:
    """The flat weight vector as a table of ``(position, value)``."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(theta)],
                                 "position int, value double")


def weights_from_table(table: DataFrame) -> np.ndarray:
    return np.array([r["value"] for r in sorted(table.collect(), key=lambda r: r["position"])])

