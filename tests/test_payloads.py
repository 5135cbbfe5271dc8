"""Odds payload files, read at once and as they arrive."""

from __future__ import annotations

import json

from huddle.sources import odds, payloads
from tests.compare import assert_same_rows

GAME = {"id": "x", "commence_time": "2024-09-01T20:00:00Z", "home_team": "Zürich", "away_team": "B",
        "bookmakers": [{"key": "k", "markets": [{"key": "h2h", "outcomes": [{"name": "Zürich", "price": 1.5}, {"name": "B", "price": None}]}]}]}


def test_files_read_alike_at_once_and_as_they_arrive(spark, tmp_path):
    # Made-up answers: one over several lines, one refused, one cut off, one object, one empty and one with a foreign name.
    files = {"2_7_1725184800000000_200.json": json.dumps([GAME], indent=2, ensure_ascii=False),
             "3_7_1725184800000001_429.json": json.dumps([GAME]), "4_7_1725184800000002_200.json": '[{"id": "x',
             "5_7_1725184800000003_200.json": "{}", "6_7_1725184800000004_200.json": "", "notes.json": json.dumps([GAME]),
             "1_8_1725184800000005_200.json": json.dumps([GAME])}
    folder, out = tmp_path / "files", str(tmp_path / "out")
    folder.mkdir()
    for name, body in files.items():
        (folder / name).write_text(body, encoding="utf-8")
        payloads.start_payload_stream(spark, str(folder), out, files_per_batch=1).awaitTermination()
    at_once = payloads.read_payload_files(spark, str(folder))
    stored = payloads.read_stored_polls(spark, out)
    assert_same_rows(stored.select(*at_once.columns), at_once.toPandas())
    quotes = payloads.usable_quotes(stored).orderBy("poll_id", "outcome_pos").collect()
    assert [(q.poll_id, q.league_id, q.outcome_name, q.price) for q in quotes] == [
        (1, 8, "Zürich", 1.5), (1, 8, "B", None), (2, 7, "Zürich", 1.5), (2, 7, "B", None)]
    bad = {(r.poll_id, r.status) for r in payloads.quarantined(stored).collect()}
    assert {(3, "http_error"), (4, "bad_json"), (5, "bad_json"), (None, "http_error")} <= bad


def test_any_payload_over_several_lines_is_one_poll(spark, tmp_path):
    (tmp_path / "answer.json").write_text(json.dumps([GAME], indent=2))
    polls = odds.read_landed_polls(spark, str(tmp_path), 7, "demo")
    assert odds.validate_polls(polls).first()["games"] == 1
