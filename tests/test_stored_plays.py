"""Current plays are stored by league and season with one shuffle, wherever a play's versions landed."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from huddle.plans.loading import latest_plays_by_season, moved_games, read_stored_plays, store_current_plays
from huddle.sources.plays import current_plays
from tests.builders import plays_frame, season_of_plays
from tests.compare import assert_same_rows


def test_a_play_corrected_into_another_season_is_stored_once(spark):
    first = [dict(game_id=f"g{i}", play_id=p, season=2020 + i) for i in range(4) for p in (1, 2)]
    later = dt.datetime(2024, 9, 9)
    moved = [dict(game_id="g0", play_id=1, season=2023, ingested_at=later),
             dict(game_id="g3", play_id=2, season=2023, league_id=0, ingested_at=later)]
    plays = plays_frame(spark, first + moved).repartition(5).cache()
    path = f"{tempfile.mkdtemp(prefix='huddle-stored-')}/plays"
    store_current_plays(plays, path)
    stored = read_stored_plays(spark, path)
    assert_same_rows(stored, current_plays(plays).toPandas())
    places = {(r.game_id, r.play_id): (r.league_id, r.season) for r in stored.collect()}
    assert len(places) == 8 and places["g0", 1] == (1, 2023) and places["g0", 2] == (1, 2020) and places["g3", 2] == (0, 2023)


def test_current_plays_are_shuffled_once_to_be_stored(spark):
    plays = season_of_plays(spark).cache()
    moved = moved_games(plays).persist()
    assert moved.count() == 0
    plan = latest_plays_by_season(plays, moved)._jdf.queryExecution().executedPlan().toString()
    above_the_plays = plan.split("InMemoryTableScan")[0]
    assert re.findall(r"\bExchange (\w+)", above_the_plays) == ["rangepartitioning"]
