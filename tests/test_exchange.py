"""Plays handed over as CSV come back unchanged."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from huddle.plans import loading
from huddle.session import run_dir
from huddle.sources.plays import PLAY_COLUMNS, read_plays_exchange, write_plays_exchange
from tests.builders import plays_frame

# Made-up texts that a careless CSV writer would change.
TEXTS = [None, "", "NA", " outer blanks ", 'a "quoted", text', "back\\slash\\", "line\nbreak", "dos\r\nbreak", "old\rbreak", "\\N",
         "\\\\N", "\\N\n", '"', '""', "#", "\\", '\\"', "\u00e9 \U0001f3c8", "\t", "\n", "null", "\x00nul\x00\"", "\ufeffmark", ","]


def test_odd_texts_return_exactly(spark):
    rows = [dict(game_id="g", play_id=i, desc=t, posteam=t, epa=0.1 + i / 3, ingested_at=dt.datetime(2024, 11, 3, 1, 30, 0, i + 1))
            for i, t in enumerate(TEXTS)]
    plays = plays_frame(spark, rows).coalesce(1)
    path = f"{run_dir(spark, 'test_csv')}/plays"
    write_plays_exchange(plays, path)
    back = read_plays_exchange(spark, path)
    assert back.schema.simpleString() == plays.schema.simpleString()
    expected = {r["play_id"]: r for r in plays.collect()}
    for r in back.collect():
        assert r == expected.pop(r["play_id"])
    assert not expected
    files = glob.glob(f"{path.removeprefix('file:')}/*.csv")
    with open(files[0], newline="", encoding="utf-8") as file:
        read = list(csv.DictReader(file))
    assert [r["desc"] for r in read[3:6]] == TEXTS[3:6]


def test_all_current_plays_return(spark, sf01):
    back = loading.plays_csv_roundtrip(spark, sf01)
    current = loading.current_plays_job(spark, sf01)
    assert back.columns == PLAY_COLUMNS
    both = [t.select(F.count("*"), F.sum(F.xxhash64(*PLAY_COLUMNS).cast("decimal(38,0)"))).first() for t in (back, current)]
    assert both[0] == both[1]
