"""Hand-computed cases for operators that SQL does not state exactly."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.functions.odds import american_odds, edge_class, implied_probability, percent_text
from huddle.operators import elo, features, form, games, metrics, relu_net, serving
from huddle.sources import odds
from huddle.sources.plays import PLAY_SCHEMA, current_plays

D = dt.date


def team_rows(spark, values):
    rows = [(1, f"g{i}", "A", "home", D(2024, 9, 1) + dt.timedelta(days=7 * i), v, v, v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "league_id bigint, game_id string, team string, "
                                       "side string, game_date date, epa_per_play double, "
                                       "success_rate double, turnovers double")


def test_rolling_and_ewma_form(spark):
    out = form.team_form(team_rows(spark, [1.0, 2.0, None, 4.0, 8.0])).orderBy("game_id").collect()
    assert [r["rolling_epa"] for r in out] == [None, 1.0, 1.5, 1.5, 3.0]
    assert [r["ewma_epa_3"] for r in out][:4] == [None, 1.0, 1.5, 1.5]
    assert math.isclose(out[4]["ewma_epa_3"], 3.166667, abs_tol=1e-6)
    assert [r["ewma_epa_7"] for r in out][:4] == [None, 1.0, 1.25, 1.25]
    assert math.isclose(out[4]["ewma_epa_7"], 2.096154, abs_tol=1e-6)
    assert [r["days_since_last"] for r in out] == [7, 7, 7, 7, 7]


def test_rest_days_keep_off_season_gap(spark):
    rows = [(1, "a", "T", D(2024, 12, 22)), (1, "b", "T", D(2024, 12, 29)),
            (1, "c", "T", D(2025, 9, 7))]
    df = spark.createDataFrame(rows, "league_id bigint, game_id string, team string, game_date date")
    got = form.rest_table(df).orderBy("game_id").collect()
    assert [r["days_since_last"] for r in got] == [7, 7, 252]


def summary_frame(spark, rows):
    return spark.createDataFrame(
        rows, "league_id bigint, game_id string, season int, game_date date, "
              "home_team string, away_team string, home_win int")


def test_elo_hand_case(spark):
    games_ = summary_frame(spark, [
        (1, "g1", 2024, D(2024, 9, 1), "A", "B", 1),
        (1, "g2", 2024, D(2024, 9, 8), "B", "C", 0),
        (1, "g3", 2024, D(2024, 9, 15), "C", "A", 0),
    ])
    hist = elo.elo_history(games_).orderBy("game_id").collect()
    pre = [(round(r["home_elo_pre"], 6), round(r["away_elo_pre"], 6)) for r in hist]
    assert pre == [(1500.0, 1500.0), (1491.849325, 1500.0), (1511.621807, 1508.150675)]
    p = [elo.expected_home(r["home_elo_pre"], r["away_elo_pre"], 65) for r in hist]
    assert [round(x, 6) for x in p] == [0.592466, 0.58109, 0.597282]


def test_elo_is_zero_sum_and_leagues_are_independent(spark):
    rng = np.random.default_rng(3)
    rows = []
    for league in (1, 2):
        for i in range(60):
            h, a = rng.choice(6, size=2, replace=False)
            rows.append((league, f"L{league}g{i:03d}", 2024, D(2024, 1, 1) + dt.timedelta(days=i),
                         f"T{h}", f"T{a}", int(rng.integers(0, 2))))
    hist = elo.elo_history(summary_frame(spark, rows))
    cur = elo.current_elo(hist).groupBy("league_id").agg(F.sum("elo").alias("s"),
                                                         F.count("*").alias("n")).collect()
    for r in cur:
        assert math.isclose(r["s"], 1500.0 * r["n"], rel_tol=1e-12)
    one = elo.elo_history(summary_frame(spark, [r for r in rows if r[0] == 1]))
    both = {r["game_id"]: r["home_elo_pre"] for r in hist.filter("league_id = 1").collect()}
    alone = {r["game_id"]: r["home_elo_pre"] for r in one.collect()}
    assert both == alone


def test_elo_grid_matches_single_runs(spark):
    rows = [(1, f"g{i}", 2024, D(2024, 9, 1) + dt.timedelta(days=i), "AB"[i % 2], "BA"[i % 2],
             i % 3 % 2) for i in range(20)]
    games_ = summary_frame(spark, rows)
    grid = {(r["k"], r["home_adv"]): r["loss_sum"] / r["games"]
            for r in elo.elo_grid_losses(games_, [10, 30], [0, 65]).collect()}
    for (k, h), loss in grid.items():
        hist = elo.elo_history(games_, k=k, home_adv=h)
        single = hist.select(metrics.cross_entropy(
            elo.elo_probability(home_adv=h), F.col("home_win")).alias("l")).agg(F.avg("l")).first()[0]
        assert math.isclose(loss, single, rel_tol=1e-12)


def plays_frame(spark, rows):
    cols = [f.name for f in PLAY_SCHEMA.fields]
    full = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(league_id=1, season=2024, season_type="REG", week=1,
                    game_date=D(2024, 9, 1), home_team="H", away_team="A", qtr=1, desc="",
                    ingested_at=dt.datetime(2024, 9, 2))
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, PLAY_SCHEMA)


def test_team_game_stats_means_cover_no_play(spark):
    plays = plays_frame(spark, [
        dict(game_id="g", play_id=1, posteam="H", play_type="pass", epa=0.5),
        dict(game_id="g", play_id=2, posteam="H", play_type="run", epa=None),
        dict(game_id="g", play_id=3, posteam="H", play_type="no_play", epa=-0.25),
    ])
    r = games.team_game_stats(plays).first()
    assert r["plays"] == 2 and r["pass_attempts"] == 0
    assert r["epa_per_play"] == 0.125 and math.isclose(r["success_rate"], 1 / 3)


def test_turnover_flag(spark):
    plays = plays_frame(spark, [
        dict(game_id="g", play_id=1, posteam="H", interception=1, fumble_lost=1),
        dict(game_id="g", play_id=2, posteam="H", interception=None, fumble_lost=1),
        dict(game_id="g", play_id=3, posteam="H", interception=None, fumble_lost=None),
    ])
    got = games.play_flags(plays).orderBy("play_id").collect()
    assert [r["turnover"] for r in got] == [True, True, False]


def test_game_without_away_plays_is_kept(spark):
    plays = plays_frame(spark, [
        dict(game_id="g", play_id=1, posteam="H", play_type="run", epa=0.1,
             home_score=21, away_score=7, game_seconds_remaining=100),
    ])
    summary = games.game_summary(plays)
    row = games.game_table(summary, games.team_game_stats(plays)).first()
    assert row["game_date"] == D(2024, 9, 1) and row["home_win"] == 1
    assert row["away_plays"] is None and row["home_plays"] == 1


def test_current_version_wins_and_copies_count_once(spark):
    plays = plays_frame(spark, [
        dict(game_id="g", play_id=1, epa=1.0, ingested_at=dt.datetime(2024, 9, 2)),
        dict(game_id="g", play_id=1, epa=2.0, ingested_at=dt.datetime(2024, 9, 9)),
        dict(game_id="g", play_id=1, epa=2.0, ingested_at=dt.datetime(2024, 9, 9)),
    ])
    got = current_plays(plays).collect()
    assert len(got) == 1 and got[0]["epa"] == 2.0


def test_form_fill_rules(spark):
    df = spark.createDataFrame(
        [(0.3, None, 0.3, None, 3, None)],
        "home_rolling_epa double, away_rolling_epa double, home_ewma_epa_3 double, "
        "away_ewma_epa_3 double, home_days_rest int, away_days_rest int")
    for c in ("home_rolling_success", "away_rolling_success", "home_rolling_turnovers",
              "away_rolling_turnovers", "home_elo_pre", "away_elo_pre", "home_ewma_epa_7",
              "away_ewma_epa_7", "home_ewma_success_3", "away_ewma_success_3",
              "home_ewma_turnovers_3", "away_ewma_turnovers_3"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    r = df.select(*features.difference_columns()).select(
        "*", features.features_array().alias("x")).first()
    assert r["epa_diff"] is None and r["x"][0] == 0.0
    assert r["epa_diff_ewm_3"] == 0.3 and r["rest_diff"] == -4


def test_time_split_ten_games_on_one_date(spark):
    df = spark.createDataFrame([(f"g{i}", D(2024, 9, 1)) for i in range(9, -1, -1)],
                               "game_id string, game_date date")
    got = {r["game_id"]: r["split"] for r in features.time_split(df).collect()}
    assert [got[f"g{i}"] for i in range(10)] == ["fit"] * 6 + ["validation"] * 2 + ["test"] * 2


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("x"),
                                     (F.col("id") * 7919 % 1000).alias("y"))
    ranked = features.global_rank(df, ["y", "x"]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert all(r["rank"] == r["y"] + 1 for r in ranked)


def test_scaler_population_deviation(spark):
    m = spark.createDataFrame([([1.0] * 7,), ([2.0] * 7,), ([3.0] * 7,)], "features array<double>")
    scaler = features.fit_scaler(spark, m)
    means, sds = features.scaler_values(scaler)
    got = m.select(features.scale(F.col("features"), means, sds).alias("s")).collect()
    assert [round(r["s"][0], 6) for r in got] == [-1.224745, 0.0, 1.224745]
    const = spark.createDataFrame([([5.0] * 7,), ([5.0] * 7,)], "features array<double>")
    assert features.scaler_values(features.fit_scaler(spark, const))[1] == [1.0] * 7


def test_loss_and_auc(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.6), (1, 0.4), (0, 0.2)], "y int, p double")
    r = metrics.loss_and_auc_by(df, []).first()
    assert round(r["log_loss"], 6) == 0.540271 and r["auc"] == 0.75
    binned = metrics.binned_auc_by(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert abs(binned["auc_approx"] - 0.75) < 0.01


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.7), (0, 0.1)], "y int, p double")
    assert metrics.loss_and_auc_by(df, []).first()["auc"] == 0.875


def test_price_formats(spark):
    df = spark.createDataFrame([(2.0,), (2.125,), (1.21,), (1.0,), (None,), (0.0,), (-1.0,)],
                               "p double")
    got = df.select(american_odds("p").alias("us"), implied_probability("p").alias("ip")).collect()
    assert [r["us"] for r in got] == ["+100", "+112", "-476", None, None, None, None]
    assert got[0]["ip"] == 0.5 and [r["ip"] for r in got[4:]] == [None, None, None]


def test_percent_text_and_edge_class(spark):
    df = spark.createDataFrame([(0.0025,), (-0.0004,), (None,), (0.5,), (0.47619,), (0.0,)],
                               "x double")
    got = df.select(percent_text("x").alias("t"), edge_class("x").alias("c")).collect()
    assert [r["t"] for r in got] == ["0.2%", "-0.0%", None, "50.0%", "47.6%", "0.0%"]
    assert [r["c"] for r in got] == ["positive", "negative", "none", "positive", "positive",
                                     "none"]


def test_flatten_odds_keeps_rows_without_prices(spark):
    # Made-up odds bodies for the test.
    body = ('[{"id":"a","commence_time":"2027-01-10T20:25:00Z","home_team":"H","away_team":"V",'
            '"bookmakers":[]},'
            '{"id":"b","commence_time":"2027-01-10T20:25:00Z","home_team":"H","away_team":"V",'
            '"bookmakers":[{"key":"k","markets":[]}]},'
            '{"id":"c","commence_time":"2027-01-10T20:25:00Z","home_team":"H","away_team":"V",'
            '"bookmakers":[{"key":"k","markets":[{"key":"h2h","outcomes":'
            '[{"name":"h","price":2.0},{"name":"V","price":1.8},{"name":"V","price":9.0}]}]},'
            '{"key":"z","markets":[{"key":"h2h","outcomes":[{"name":"H","price":3.0}]}]}]},'
            '{"id":"a","home_team":"X","away_team":"Y"},{"home_team":"no id"}]')
    feed = spark.createDataFrame(
        [(1, 1, "s", dt.datetime(2027, 1, 9), 200, body),
         (1, 1, "s", dt.datetime(2027, 1, 9), 200, body),
         (2, 1, "s", dt.datetime(2027, 1, 9), 200, body[:40]),
         (3, 1, "s", dt.datetime(2027, 1, 9), 429, '{"message":"quota"}')],
        "poll_id bigint, league_id bigint, sport_key string, polled_at timestamp, "
        "http_status int, body string")
    status = {r["poll_id"]: (r["status"], r["games"]) for r in odds.validate_polls(feed).collect()}
    assert status == {1: ("ok", 5), 2: ("bad_json", None), 3: ("http_error", None)}
    flat = {r["odds_game_id"]: (r["home_decimal_odds"], r["away_decimal_odds"])
            for r in odds.flatten_odds(odds.game_elements(odds.valid_polls(feed))).collect()}
    assert flat == {"a": (None, None), "b": (None, None), "c": (None, 1.8)}


def test_unknown_teams_give_training_defaults(spark):
    slate = spark.createDataFrame([(1, "x", None, "ZZ")],
                                  "league_id bigint, odds_game_id string, "
                                  "home_team_abbr string, away_team_abbr string")
    snapshot = spark.createDataFrame(
        [], "league_id bigint, team string, games bigint, last_game_date date, epa double, "
            "success double, turnovers double, ewma_epa_3 double, ewma_epa_7 double, "
            "elo double, rest int")
    r = serving.matchup_inputs(slate, snapshot).first()
    assert r["features"] == [0.0] * 7
    assert r["home_has_history"] is False and r["away_has_history"] is False


def test_relu_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    theta = relu_net.init_params(1)
    x = rng.normal(size=(5, 7))
    y = np.array([1.0, 0.0, 1.0, 1.0, 0.0])
    _, g = relu_net.loss_and_grad(theta, x, y)
    for i in rng.choice(len(theta), size=25, replace=False):
        step = np.zeros_like(theta)
        step[i] = 1e-6
        num = (relu_net.loss_and_grad(theta + step, x, y)[0]
               - relu_net.loss_and_grad(theta - step, x, y)[0]) / 2e-6
        assert num == pytest.approx(g[i], abs=1e-6)


def test_csv_round_trip_keeps_types_and_nulls(spark, tmp_path):
    from huddle.sources.plays import read_plays_csv
    from huddle.sources.tables import write_csv
    from tests.builders import season_of_plays
    plays = season_of_plays(spark).withColumn(
        "epa", F.when(F.col("play_id") == 2, F.lit(None)).otherwise(F.col("epa")))
    path = str(tmp_path / "plays_csv")
    write_csv(plays.na.fill("NA", ["posteam"]).select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) for c in plays.columns]),
        path)
    back = read_plays_csv(spark, path)
    from tests.compare import assert_same_rows
    assert back.schema == PLAY_SCHEMA
    assert_same_rows(back, plays.toPandas())


def test_landed_payload_files_become_polls(spark, tmp_path):
    # Made-up odds payload for the test.
    body = ('[{"id":"x","commence_time":"2027-01-10T20:25:00Z","home_team":"H",'
            '"away_team":"V","bookmakers":[{"key":"k","markets":[{"key":"h2h","outcomes":'
            '[{"name":"V","price":2.5},{"name":"H","price":1.6}]}]}]}]')
    (tmp_path / "poll1.json").write_text(body)
    polls = odds.read_landed_polls(spark, str(tmp_path), 7, "demo")
    flat = odds.flatten_odds(odds.game_elements(odds.valid_polls(polls))).first()
    assert (flat["league_id"], flat["home_decimal_odds"], flat["away_decimal_odds"]) == (7, 1.6, 2.5)


def test_to_percent_coerces_text(spark):
    from huddle.functions.odds import to_percent
    df = spark.createDataFrame([("0.25",), ("oops",), (None,)], "x string")
    assert [r["p"] for r in df.select(to_percent("x").alias("p")).collect()] == [25.0, None, None]


def test_very_large_percentages_are_plain_digits(spark):
    from huddle.functions.odds import percent_text
    df = spark.createDataFrame([(123456.789,), (1e9,), (-2.5e7,), (0.125,)], "x double")
    assert [r["p"] for r in df.select(percent_text("x").alias("p")).collect()] == [
        "12345678.9%", "100000000000.0%", "-2500000000.0%", "12.5%"]
