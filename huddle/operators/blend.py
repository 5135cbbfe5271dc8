"""Blends several forecasts of the same outcome into one.

A blend is a weighted sum of its members' log-odds, turned back into a probability. No weight is
negative, so the blend never falls when a member rises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.metrics import clipped

WEIGHT_SCHEMA = "member string, weight double"
INTERCEPT = "intercept"
PRIOR = 2.0


def log_odds(p: Column) -> Column:
    q = clipped(p)
    return F.when(p.isNotNull(), F.log(q / (1.0 - q)))  # clipping alone would turn null into a number


def fit_blend(rows: DataFrame, members: Sequence[str], outcome: str, prior: float = PRIOR) -> dict[str, float]:
    """The weight of each member, and the intercept, that fit ``outcome`` best on ``rows`` where all members are known.

    ``prior`` holds the weights back like a normal prior of that precision, so few games move them little. Without outcomes of both kinds there is nothing to learn from, and all members weigh the same.
    """
    known = rows.dropna(subset=[*members, outcome]).select(
        array_to_vector(F.array(*[log_odds(F.col(m)) for m in members])).alias("features"),
        F.col(outcome).cast("double").alias("label")).cache()
    outcomes = [r["count"] for r in known.groupBy("label").count().collect()]
    if len(outcomes) < 2:
        weights = {m: 1.0 / len(members) for m in members} | {INTERCEPT: 0.0}
    else:
        fitted = LogisticRegression(
            regParam=prior / sum(outcomes),
            lowerBoundsOnCoefficients=DenseMatrix(1, len(members), [0.0] * len(members))).fit(known)
        weights = dict(zip(members, map(float, fitted.coefficients))) | {INTERCEPT: float(fitted.intercept)}
    known.unpersist()
    return weights


def blended(weights: dict[str, float]) -> Column:
    """The blend's probability; null where a member is."""
    total = F.lit(weights[INTERCEPT])
    for member, weight in weights.items():
        if member != INTERCEPT:
            total = total + weight * log_odds(F.col(member))
    return 1.0 / (1.0 + F.exp(-total))


def weights_table(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(weights.items()), WEIGHT_SCHEMA)


def weights_from_table(table: DataFrame) -> dict[str, float]:
    return {r["member"]: r["weight"] for r in table.collect()}
