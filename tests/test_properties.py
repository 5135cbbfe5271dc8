"""Laws of the training table: no leakage, ordered splits, order-free results."""

from __future__ import annotations

from pyspark.sql import functions as F

from huddle.operators import features
from huddle.plans.training import feature_table_from
from huddle.sources.plays import current_plays, regular_season
from tests.builders import season_of_plays
from tests.compare import assert_same_rows


def _features(plays):
    return feature_table_from(regular_season(current_plays(plays)))


def test_a_games_plays_never_change_its_own_or_earlier_features(spark):
    plays = season_of_plays(spark)
    before = _features(plays)
    changed = plays.withColumn(
        "epa", F.when(F.col("game_id") == "g2", F.col("epa") + 5.0).otherwise(F.col("epa"))) \
        .withColumn("home_score", F.when(F.col("game_id") == "g2", F.lit(0))
                    .otherwise(F.col("home_score")))
    after = _features(changed)
    cols = [c for c in features.FEATURE_TABLE_COLUMNS
            if c not in ("home_score", "home_margin", "home_win")]
    keep = F.col("game_date") <= F.lit("2024-09-15")
    assert_same_rows(after.filter(keep).select(*cols), before.filter(keep).select(*cols).toPandas())
    later = after.filter(F.col("game_id") == "g3").first()
    assert later["home_elo_pre"] != before.filter(F.col("game_id") == "g3").first()["home_elo_pre"]


def test_results_ignore_input_order_and_partitioning(spark):
    plays = season_of_plays(spark)
    shuffled = plays.repartition(5, "play_id").sortWithinPartitions(F.rand(7))
    assert_same_rows(_features(shuffled), _features(plays.coalesce(1)).toPandas())


def test_splits_are_disjoint_and_ordered(spark, sf01):
    from huddle.plans.training import game_features
    feats = game_features(spark, sf01)
    split = features.time_split(feats)
    rows = split.select("game_date", "game_id", "split").collect()
    assert len({r["game_id"] for r in rows}) == len(rows) == feats.count()
    order = {"fit": 0, "validation": 1, "test": 2}
    ranked = sorted(rows, key=lambda r: (r["game_date"], r["game_id"]))
    assert [order[r["split"]] for r in ranked] == sorted(order[r["split"]] for r in ranked)
    n = len(rows)
    counts = {k: sum(r["split"] == k for r in rows) for k in order}
    assert counts["test"] == n - int(0.8 * n)
    assert counts["fit"] == int(int(0.8 * n) * 0.8)
