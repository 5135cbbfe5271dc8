"""Price alerts and settled prices on made-up polls and plays that land in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import tempfile

import pytest

from huddle.sources.tables import ODDS_FEED_SCHEMA
from huddle.streaming import alerts
from tests.builders import plays_frame

TEAMS = [(1, "Home Town", "H"), (1, "Away Town", "A")]


def polls_frame(spark, polls):
    """Polls of one game of league 1 on the evening of 1 September, each ``(id, hour, home price, away price)``."""
    rows = []
    for poll_id, hour, home, away in polls:
        outcomes = [{"name": "Home Town", "price": home}, {"name": "Away Town", "price": away}]
        game = {"id": "x", "commence_time": "2024-09-01T20:00:00Z", "home_team": "Home Town", "away_team": "Away Town",
                "bookmakers": [{"key": "book", "markets": [{"key": "h2h", "outcomes": outcomes}]}]}
        row = dict(poll_id=poll_id, league_id=1, sport_key="s", polled_at=dt.datetime(2024, 9, 1, hour), http_status=200,
                   body=json.dumps([game]))
        rows.append(tuple(row.get(f.name) for f in ODDS_FEED_SCHEMA.fields))
    return spark.createDataFrame(rows, ODDS_FEED_SCHEMA)


def plays_of(spark, home_score, away_score, landed=2, game_id="g", home="H", date=1):
    return plays_frame(spark, [dict(game_id=game_id, play_id=1, home_team=home, posteam=home, play_type="run", epa=0.1,
                                    game_date=dt.date(2024, 9, date), game_seconds_remaining=0, home_score=home_score,
                                    away_score=away_score, ingested_at=dt.datetime(2024, 9, landed))])


POLLS = [(1, 10, 2.0, 1.8), (2, 11, 1.9, 1.9), (3, 12, 1.6, 2.4), (4, 21, 5.0, 1.1)]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 0, 3, 1)])
def test_alerts_do_not_depend_on_the_order_of_polls(spark, order):
    tables = alerts.AlertTables(tempfile.mkdtemp(prefix="alerts-"))
    for batch_id, i in enumerate(order):
        # Each batch is applied twice, as after a restart.
        for _ in range(2):
            alerts.apply_alert_batch(spark, polls_frame(spark, [POLLS[i]] * 2), batch_id, tables)
        if order[:batch_id + 1] == (2, 0):
            assert alerts.read_alerts(spark, tables).first()["previous_price"] == 2.0
    found = alerts.read_alerts(spark, tables).collect()
    assert [(r.poll_id, r.previous_price, r.home_price, round(r.move, 6)) for r in found] == [(3, 1.9, 1.6, 0.098684)]


def test_a_late_poll_takes_an_alert_back(spark):
    tables = alerts.AlertTables(tempfile.mkdtemp(prefix="alerts-"))
    alerts.apply_alert_batch(spark, polls_frame(spark, [(1, 10, 2.0, 2.0), (3, 12, 1.8, 2.0)]), 0, tables)
    assert alerts.read_alerts(spark, tables).count() == 1
    alerts.apply_alert_batch(spark, polls_frame(spark, [(2, 11, 1.9, 2.0)]), 1, tables)
    assert alerts.read_alerts(spark, tables).count() == 0
