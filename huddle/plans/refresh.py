"""The weekly refresh: ingest, rebuild features, retrain, predict, report.

Steps run in order and the first failure stops the refresh (its exception
propagates with the step's name).  Every step writes its table below one new
run folder and the next step reads what the previous one stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import features
from huddle.plans.loading import ingest_plays_into, read_stored_plays, store_current_plays
from huddle.plans.serving import predict_from_artifacts, report_from
from huddle.plans.training import fit_model, feature_table_from, prepare
from huddle.session import run_dir
from huddle.sources.plays import regular_season
from huddle.sources.tables import read_stored, read_table, write_parquet

STEP_SCHEMA = "step int, name string, table_path string, rows bigint"


class RefreshFailed(RuntimeError):
    """A refresh step failed; later steps did not run."""


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole weekly cycle; one row per completed step."""
    out = run_dir(spark, "weekly_refresh")
    log: list[tuple[int, str, str, int]] = []

    def step(name: str, action: Callable[[], tuple[str, DataFrame]]) -> DataFrame:
        try:
            path, table = action()
        except Exception as exc:
            raise RefreshFailed(f"weekly refresh stopped at step '{name}': {exc}") from exc
        log.append((len(log) + 1, name, path, table.count()))
        return table

    valid = step("ingest", lambda: (f"{out}/ingest/plays",
                                    ingest_plays_into(spark, read_table(spark, data_dir, "plays"),
                                                      f"{out}/ingest")))

    def store_current():
        path = f"{out}/current_plays"
        store_current_plays(valid, path)
        return path, read_stored_plays(spark, path)
    current = step("current_plays", store_current)

    def build_features():
        path = f"{out}/features"
        write_parquet(feature_table_from(regular_season(current)), path)
        return path, read_stored(spark, path, features.FEATURE_TABLE_SCHEMA)
    feats = step("features", build_features)

    def train():
        prep = prepare(spark, feats, out)
        fit_model(prep).save(f"{out}/model")
        return f"{out}/model", prep.rows

    step("train", train)
    predictions = step("predict", lambda: (f"{out}/predictions",
                                           predict_from_artifacts(spark, data_dir, out, out,
                                                                  current)))

    def report():
        path = f"{out}/report"
        write_parquet(report_from(predictions), path)
        return path, spark.read.parquet(path)
    step("report", report)
    return spark.createDataFrame(log, STEP_SCHEMA)
