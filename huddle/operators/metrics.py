"""Forecast quality: log loss, ROC AUC (exact and binned) and calibration.

All metrics are grouped aggregations, so one pass scores every league or
season at once.  The exact AUC first collapses rows to one count pair per
distinct probability (a partial aggregation), then walks the probabilities of
each range partition in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-7


def clipped(p: Column, eps: float = EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def cross_entropy(p: Column, y: Column, eps: float = EPS) -> Column:
    """Binary cross-entropy of one forecast, probability clipped to [eps, 1-eps]."""
    q = clipped(p.cast("double"), eps)
    yy = y.cast("double")
    return -(yy * F.log(q) + (F.lit(1.0) - yy) * F.log(F.lit(1.0) - q))


def auc_by(df: DataFrame, groups: Sequence[str], p: str = "p", y: str = "y",
           name: str = "auc") -> DataFrame:
    """Exact ROC AUC per group, or of all rows: the chance that a random positive
    outranks a random negative, ties counting half; NULL without both classes.

    Probabilities are range-partitioned within their groups, so a large group is
    spread over tasks.  A probability's count of smaller negatives is that of its
    group's earlier partitions plus that of its own.
    """
    counts = df.groupBy(*groups, F.col(p).alias("_p")).agg(
        F.sum(F.col(y).cast("long")).alias("_pos"), F.sum((1 - F.col(y)).cast("long")).alias("_neg"))
    ranged = (counts.repartitionByRange(*groups, "_p").withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*groups, "_part").agg(F.sum("_neg").alias("_n")).select(
        *groups, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    smaller = (Window.partitionBy(*groups, "_part").orderBy("_p")
               .rowsBetween(Window.unboundedPreceding, -1))
    below = F.col("_offset") + F.coalesce(F.col("_own"), F.lit(0)) + F.col("_neg") * 0.5
    placed = ranged.withColumn("_own", F.sum("_neg").over(smaller)).join(offsets, [*groups, "_part"])
    pos, neg = F.sum("_pos"), F.sum("_neg")
    return placed.groupBy(*groups).agg(
        F.when((pos > 0) & (neg > 0), F.sum(F.col("_pos") * below) / (pos * neg)).alias(name))


def binned_auc_by(df: DataFrame, groups: Sequence[str], p: str = "p", y: str = "y",
                  thresholds: int = 200, name: str = "auc_approx") -> DataFrame:
    """ROC AUC from ``thresholds`` evenly spaced thresholds in [0, 1].

    A row is positive at threshold ``t_j = j / (thresholds - 1)`` when
    ``p >= t_j``, so it falls into bucket ``floor(p * (thresholds - 1))``.
    The ROC points are the cumulative bucket counts from the top, joined by
    straight lines from (0, 0); buckets are one row each, so the walk is over
    at most ``thresholds`` rows per group.
    """
    steps = thresholds - 1
    bucket = F.least(F.floor(F.col(p) * steps), F.lit(steps)).cast("int")
    counts = (df.groupBy(*groups, bucket.alias("_b"))
              .agg(F.sum(F.col(y).cast("long")).alias("_pos"),
                   F.sum((1 - F.col(y)).cast("long")).alias("_neg")))
    w = Window.partitionBy(*groups).orderBy(F.col("_b").desc())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    walked = counts.select(
        *groups, "_pos", "_neg",
        F.sum("_pos").over(upto).alias("_tp"),
        F.coalesce(F.sum("_pos").over(before), F.lit(0)).alias("_tp0"),
        F.sum("_neg").over(upto).alias("_fp"),
        F.coalesce(F.sum("_neg").over(before), F.lit(0)).alias("_fp0"))
    area = (F.col("_fp") - F.col("_fp0")) * (F.col("_tp") + F.col("_tp0")) * 0.5
    out = walked.groupBy(*groups).agg(F.sum(area).alias("_a"), F.sum("_pos").alias("_p"),
                                      F.sum("_neg").alias("_n"),
                                      F.sum(F.col("_pos") + F.col("_neg")).alias("games"))
    return out.select(*groups, "games",
                      F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                             F.col("_a") / (F.col("_p") * F.col("_n"))).alias(name))


def loss_and_auc_by(df: DataFrame, groups: Sequence[str], p: str = "p",
                    y: str = "y") -> DataFrame:
    """``games``, ``log_loss`` and exact ``auc`` per group (one row if no groups)."""
    keys = list(groups) or ["_all"]
    data = df if groups else df.withColumn("_all", F.lit(1))
    loss = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"),
                                   F.avg(cross_entropy(F.col(p), F.col(y))).alias("log_loss"))
    auc = auc_by(data, keys, p, y)
    out = loss.join(auc, keys, "left")
    return out if groups else out.drop("_all")


def calibration_bins(df: DataFrame, p: str = "p", y: str = "y", bins: int = 10) -> DataFrame:
    """Forecast versus observed rate in ``bins`` equal-width probability bins
    (p = 1 falls in the top bin)."""
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    return (df.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("games"), F.avg(p).alias("mean_p"),
                 F.avg(F.col(y).cast("double")).alias("win_rate")))
