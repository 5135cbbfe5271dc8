"""Ingested plays: copies collapse, unusable rows are set apart, and the rows are shuffled once."""

from __future__ import annotations

from huddle.plans import loading
from huddle.session import run_dir
from tests.builders import plays_frame


def test_ingest_shuffles_valid_plays_once(spark, monkeypatch):
    rows = [dict(game_id=f"g{i}", play_id=p, season=2020 + i % 3) for i in range(9) for p in range(4)]
    plays = plays_frame(spark, [*rows, *rows[:5], dict(game_id=None, play_id=1), dict(game_id=None, play_id=1)])
    plans, write = {}, loading.write_parquet

    def noted(df, path, partition_by=None):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, partition_by)

    monkeypatch.setattr(loading, "write_parquet", noted)
    out = run_dir(spark, "test_ingest")
    stored = loading.ingest_plays_into(spark, plays, out)
    assert sorted((r.game_id, r.play_id, r.season) for r in stored.collect()) == sorted((r["game_id"], r["play_id"], r["season"]) for r in rows)
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["null game_id"]
    assert plans["plays"].count("Exchange ") == 1
