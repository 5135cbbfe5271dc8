"""A backfill replaces exactly the chosen seasons, also where nothing is left of them."""

from __future__ import annotations

from huddle.plans.loading import backfill_into, store_plays
from huddle.session import run_dir
from huddle.sources.plays import current_plays
from tests.builders import plays_frame


def test_emptied_partitions_lose_their_rows(spark):
    rows = [dict(game_id=f"g{league}{season}", play_id=1, league_id=league, season=season) for league in (1, 2) for season in (2023, 2024)]
    table = f"{run_dir(spark, 'test_backfill')}/plays"
    store_plays(current_plays(plays_frame(spark, rows)), table)
    landed = plays_frame(spark, [dict(rows[0], play_id=9), dict(rows[1], play_id=9)])
    backfill_into(spark, landed, table, [2024])
    left = {(r.league_id, r.season, r.play_id) for r in spark.read.parquet(table).collect()}
    assert left == {(1, 2023, 1), (2, 2023, 1), (1, 2024, 9)}
