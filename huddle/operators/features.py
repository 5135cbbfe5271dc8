"""The training feature table, the model matrix, the time split and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.operators.form import ALLOWED, TEAM_FORM_COLUMNS
from huddle.operators.games import SUMMARY_COLUMNS

SIDE_FORM = [c for c in TEAM_FORM_COLUMNS
             if c not in ("league_id", "game_id", "team", "game_date", "days_since_last")]
SIDE_COLUMNS = SIDE_FORM + ["days_rest", "elo_pre"]

# Model inputs, in model order.
FEATURES = ["epa_diff", "success_diff", "turnover_diff", "elo_diff",
            "epa_diff_ewm_3", "epa_diff_ewm_7", "rest_diff"]
DIFF_COLUMNS = ["epa_diff", "success_diff", "turnover_diff", "elo_diff",
                "epa_diff_ewm_3", "epa_diff_ewm_7", "success_diff_ewm_3",
                "turnover_diff_ewm_3", "rest_diff"]

FEATURE_TABLE_COLUMNS = (SUMMARY_COLUMNS + [f"home_{c}" for c in SIDE_COLUMNS]
                         + [f"away_{c}" for c in SIDE_COLUMNS] + DIFF_COLUMNS)

TRAIN_FRACTION = 0.8
FIT_FRACTION = 0.8


def _side_form(team_form: DataFrame, side: str) -> DataFrame:
    return team_form.select(
        "game_id", F.col("team").alias(f"{side}_team"),
        *[F.col(c).alias(f"{side}_{c}") for c in SIDE_FORM],
        F.col("days_since_last").alias(f"{side}_days_rest"))


def difference_columns() -> list[Column]:
    """Home-minus-away differences (turnovers are away minus home).

    Rolling and Elo differences stay NULL when a side is NULL; EWMA sides are
    filled with 0 first and rest sides with 7.
    """
    def filled(c: str, value) -> Column:
        return F.coalesce(F.col(c), F.lit(value))
    return [
        (F.col("home_rolling_epa") - F.col("away_rolling_epa")).alias("epa_diff"),
        (F.col("home_rolling_success") - F.col("away_rolling_success")).alias("success_diff"),
        (F.col("away_rolling_turnovers") - F.col("home_rolling_turnovers")).alias("turnover_diff"),
        (F.col("home_elo_pre") - F.col("away_elo_pre")).alias("elo_diff"),
        (filled("home_ewma_epa_3", 0.0) - filled("away_ewma_epa_3", 0.0)).alias("epa_diff_ewm_3"),
        (filled("home_ewma_epa_7", 0.0) - filled("away_ewma_epa_7", 0.0)).alias("epa_diff_ewm_7"),
        (filled("home_ewma_success_3", 0.0) - filled("away_ewma_success_3", 0.0))
        .alias("success_diff_ewm_3"),
        (filled("away_ewma_turnovers_3", 0.0) - filled("home_ewma_turnovers_3", 0.0))
        .alias("turnover_diff_ewm_3"),
        (filled("home_days_rest", 7) - filled("away_days_rest", 7)).cast("int").alias("rest_diff"),
    ]


def game_features(summary: DataFrame, team_form: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every game with both teams' pre-game form, rest and Elo, plus differences.

    All inputs are keyed by game; the joins are equi-joins on ``game_id``
    (and the side's team), which Spark runs as shuffle or broadcast joins by
    measured size.
    """
    wide = (summary
            .join(_side_form(team_form, "home"), ["game_id", "home_team"], "left")
            .join(_side_form(team_form, "away"), ["game_id", "away_team"], "left")
            .join(ratings.select("game_id", F.col("home_elo_pre"), F.col("away_elo_pre")),
                  "game_id", "left"))
    base = [c for c in FEATURE_TABLE_COLUMNS if c not in DIFF_COLUMNS]
    return wide.select(*base, *difference_columns())


# Home-minus-away differences of what the teams' defences allowed, by column of their form.
DEFENCE_DIFFS = {f"{name.removeprefix('rolling_')}_diff": name for name in ALLOWED.values()}


def with_defence(features: DataFrame, defence: DataFrame) -> DataFrame:
    """The feature table with ``DEFENCE_DIFFS``, NULL where a side has none."""
    out = features
    for side in ("home", "away"):
        out = out.join(defence.select("game_id", F.col("team").alias(f"{side}_team"),
                                      *[F.col(c).alias(f"{side}_{c}") for c in DEFENCE_DIFFS.values()]),
                       ["game_id", f"{side}_team"], "left")
    return out.select(*features.columns, *[(F.col(f"home_{c}") - F.col(f"away_{c}")).alias(name)
                                           for name, c in DEFENCE_DIFFS.items()])


FEATURE_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "league_id" else
                   T.StringType() if c in ("game_id", "home_team", "away_team") else
                   T.DateType() if c == "game_date" else
                   T.IntegerType() if c in ("season", "home_score", "away_score", "home_margin",
                                            "home_win", "home_days_rest", "away_days_rest",
                                            "rest_diff") else
                   T.DoubleType())
     for c in FEATURE_TABLE_COLUMNS])


def features_array(columns: Sequence[str] = FEATURES) -> Column:
    """The model inputs as ``array<double>``; NULL becomes 0 after subtracting."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])


def feature_matrix(features: DataFrame) -> DataFrame:
    return features.select("game_id", "game_date", features_array().alias("features"),
                           F.col("home_win").alias("label"))


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """1-based rank of every row in a total order, with no single-task window.

    Rows are range-partitioned and sorted within partitions; a row's rank is
    the number of rows in earlier partitions plus its position in its own.
    The ordered rows are checkpointed to the shared folder first, so that the
    counts and the positions come from one fixed partitioning even if tasks
    are retried.  The per-partition counts have one row per partition, so
    they are joined back as a broadcast of bounded size.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_offset"))


def split_label(rank: Column, n: int,
                train_fraction: float = TRAIN_FRACTION,
                fit_fraction: float = FIT_FRACTION) -> Column:
    """'fit', 'validation' or 'test' from a 1-based time rank among ``n`` games."""
    train = int(n * train_fraction)
    fit = int(train * fit_fraction)
    return (F.when(rank <= fit, "fit").when(rank <= train, "validation").otherwise("test"))


def time_split(features: DataFrame) -> DataFrame:
    """Assign every game to fit, validation or test by ``(game_date, game_id)``."""
    ranked = global_rank(features.select("game_id", "game_date"), ["game_date", "game_id"])
    n = features.count()
    return ranked.select("game_id", "game_date", split_label(F.col("rank"), n).alias("split"))


def with_split(features: DataFrame) -> DataFrame:
    """The feature rows with their split attached."""
    return features.join(time_split(features).select("game_id", "split"), "game_id")


SCALER_SCHEMA = "feature string, position int, mean double, sd double"


def fit_scaler(spark: SparkSession, matrix: DataFrame,
               columns: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and population standard deviation of each input over the rows
    given (the training games); a zero deviation is stored as 1."""
    stats = matrix.select(*[F.col("features")[i].alias(c) for i, c in enumerate(columns)]) \
        .agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
             *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    rows = []
    for i, c in enumerate(columns):
        mean = float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0
        sd = float(stats[f"s{i}"]) if stats[f"s{i}"] is not None else 1.0
        rows.append((c, i, mean, sd if sd != 0.0 else 1.0))
    return spark.createDataFrame(rows, SCALER_SCHEMA)


def scaler_values(scaler: DataFrame) -> tuple[list[float], list[float]]:
    """The stored statistics in feature order (one row per feature)."""
    rows = sorted(scaler.collect(), key=lambda r: r["position"])
    return [r["mean"] for r in rows], [r["sd"] for r in rows]


def scale(features: Column, means: Sequence[float], sds: Sequence[float]) -> Column:
    """Z-score an ``array<double>`` column with frozen statistics."""
    return F.array(*[(features[i] - F.lit(float(m))) / F.lit(float(s))
                     for i, (m, s) in enumerate(zip(means, sds))])
