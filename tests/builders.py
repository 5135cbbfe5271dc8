"""Small play and game tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from huddle.sources.plays import PLAY_SCHEMA

COLUMNS = [f.name for f in PLAY_SCHEMA.fields]


def plays_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Play rows with defaults for every column a test does not set."""
    full = []
    for r in rows:
        base = dict.fromkeys(COLUMNS)
        base.update(league_id=1, season=2024, season_type="REG", week=1,
                    game_date=dt.date(2024, 9, 1), home_team="H", away_team="A", qtr=1,
                    desc="", ingested_at=dt.datetime(2024, 9, 2))
        base.update(r)
        full.append(tuple(base[c] for c in COLUMNS))
    return spark.createDataFrame(full, PLAY_SCHEMA)


def season_of_plays(spark: SparkSession) -> DataFrame:
    """Six games in two leagues with copies, a correction and a late game."""
    rows = []
    games = [(1, "g1", "A", "B", 0), (1, "g2", "B", "C", 7), (1, "g3", "C", "A", 14),
             (2, "h1", "A", "B", 0), (2, "h2", "B", "A", 7), (1, "g0", "A", "C", -3)]
    for league, gid, home, away, day in games:
        date = dt.date(2024, 9, 8) + dt.timedelta(days=day)
        landed = dt.datetime.combine(date, dt.time(22)) + (
            dt.timedelta(days=20) if gid == "g0" else dt.timedelta(0))
        for pid in range(1, 9):
            team = home if pid % 2 else away
            rows.append(dict(game_id=gid, play_id=pid, league_id=league, game_date=date,
                             home_team=home, away_team=away, posteam=team,
                             play_type="pass" if pid % 3 else "run",
                             epa=(pid - 4) / 4 + (0.5 if team == home else 0.0),
                             yards_gained=float(pid), pass_attempt=1, rush_attempt=0,
                             interception=0, fumble_lost=0, game_seconds_remaining=3600 - pid,
                             home_score=20 + (pid == 0), away_score=17 if day % 2 else 24,
                             ingested_at=landed))
    rows.append(dict(rows[3]))
    fixed = dict(rows[5])
    fixed.update(epa=3.0, ingested_at=fixed["ingested_at"] + dt.timedelta(days=2))
    rows.append(fixed)
    return plays_frame(spark, rows)
