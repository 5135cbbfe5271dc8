"""Elo ratings as each odds poll would have seen them, from only the results that had landed by then.

Landings matter to a poll only as "before" or "after", so every play record is dated by the first poll
that knows it. What a game looked like is then worked out once per poll that changed it, and one ordered
pass per league replays those changes and answers the polls in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.elo import DEFAULT_BASE, DEFAULT_HOME_ADV, DEFAULT_K, expected_home
from huddle.operators.games import summary_from_rollup, summary_keys
from huddle.session import ship_package

RESULT = ["game_date", "home_team", "away_team", "home_win"]


def known_from(plays: DataFrame, polls: DataFrame) -> DataFrame:
    """``plays`` with ``seen_at``, the time of their league's first poll at or after they landed.

    Records that no poll has seen yet are left out. The stretch between two polls is cut into days,
    so that each record meets only the few polls of its day and no league is one large join key.
    """
    first = plays.groupBy("league_id").agg((F.min("ingested_at") - F.expr("interval 1 day")).alias("first"))
    times = polls.select("league_id", "polled_at").distinct().join(first, "league_id")
    previous = F.lag("polled_at").over(Window.partitionBy("league_id").orderBy("polled_at"))
    spans = times.select("league_id", F.col("polled_at").alias("seen_at"),
                         F.least(F.coalesce(previous, "first"), "polled_at").alias("after"))
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("after"), F.to_date("seen_at"))))
    return (plays.withColumn("day", F.to_date("ingested_at")).join(days, ["league_id", "day"])
            .where("ingested_at > after and ingested_at <= seen_at").drop("day", "after"))


def result_changes(plays: DataFrame) -> DataFrame:
    """Each regular-season game's result whenever it changed, as polls came to know it.

    ``plays`` carry ``seen_at``. A change without teams says that the game is no longer one of the
    regular season. ``from_date`` is the earliest date at which the change touches the order of games.
    """
    carried = [c for c in plays.columns if c not in ("game_id", "play_id", "seen_at")]
    versions = (plays.repartition("game_id").groupBy("game_id", "play_id", "seen_at")
                .agg(F.max_by(F.struct(*carried), "ingested_at").alias("v")).select("game_id", "play_id", "seen_at", "v.*"))
    replaced = F.lead("seen_at").over(Window.partitionBy("game_id", "play_id").orderBy("seen_at"))
    game = ["league_id", "game_id"]
    spans = (versions.withColumn("until", replaced).where("season_type = 'REG'")
             .groupBy(*game, "seen_at", "until").agg(*summary_keys()).checkpoint())
    moments = spans.select(*game, F.explode(F.array("seen_at", "until")).alias("moment")).where("moment is not null").distinct()
    current = moments.join(spans, game).where("seen_at <= moment and (until is null or until > moment)")
    states = moments.join(summary_from_rollup(current, "moment"), [*game, "moment"], "left").select(*game, "moment", *RESULT)
    order = Window.partitionBy(*game).orderBy("moment")
    state = F.struct(*RESULT)
    return (states.withColumns({"before": F.lag(state).over(order), "from_date": F.least("game_date", F.lag("game_date").over(order))})
            .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state)).drop("before"))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    league = None
    settled: dict[str, float] = {}  # ratings after all games that no later landing precedes
    unsettled: dict[str, tuple] = {}  # the known games after those
    current: dict[str, float] | None = {}  # ratings after these as well, where they differ

    def play(games: list[tuple], ratings: dict[str, float]) -> None:
        for _, _, home, away, won in sorted(games):
            h, a = (ratings.get(t, settled.get(t, DEFAULT_BASE)) for t in (home, away))
            change = DEFAULT_K * (won - expected_home(h, a, DEFAULT_HOME_ADV))
            ratings[home], ratings[away] = h + change, a - change

    for rows in batches:
        found = []
        for r in rows.itertuples():
            if r.league_id != league:
                league, settled, unsettled, current = r.league_id, {}, {}, {}
            if r.kind == 0:
                unsettled.pop(r.game_id, None)
                if isinstance(r.home, str):
                    unsettled[r.game_id] = (r.game_date, r.game_id, r.home, r.away, r.home_win)
                current = None
            elif r.kind == 1:
                if current is None:
                    current = {}
                    play(list(unsettled.values()), current)
                ratings = [current.get(t, settled.get(t, DEFAULT_BASE)) for t in (r.home, r.away)]
                found.append((r.poll_id, r.game_id, *ratings))
            else:
                done = [g for g in unsettled.values() if g[0] < r.game_date]
                play(done, settled)
                for g in done:
                    del unsettled[g[1]]
        yield pd.DataFrame(found, columns=["poll_id", "odds_game_id", "home_elo", "away_elo"])


def ratings_at_polls(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """``home_elo`` and ``away_elo`` of every ``poll_id`` and ``odds_game_id`` in ``asked``, as known at ``polled_at``.

    ``asked`` names the teams by their codes; unknown ones have the starting rating. A league is
    one ordered pass, since each game moves two ratings. It holds the teams' ratings and those games that
    some result still to land precedes: as many as are played while the latest results are awaited.
    """
    ship_package(changes.sparkSession)
    changes = changes.checkpoint()
    polls = asked.select("league_id", F.col("polled_at").alias("moment")).distinct()
    touched = changes.groupBy("league_id", "moment").agg(F.min("from_date").alias("from_date"))
    later = Window.partitionBy("league_id").orderBy("moment").rowsBetween(1, Window.unboundedFollowing)
    final = F.coalesce(F.min("from_date").over(later), F.lit(dt.date.max))
    settled = polls.join(touched, ["league_id", "moment"], "left").select("league_id", "moment", final.alias("game_date"))
    none, nothing = F.lit(None).cast("string"), F.lit(0).cast("long")
    rows = changes.select("league_id", "moment", F.lit(0).alias("kind"), nothing.alias("poll_id"), "game_id", "game_date",
                          F.col("home_team").alias("home"), F.col("away_team").alias("away"), F.coalesce("home_win", F.lit(0)).alias("home_win"))
    rows = rows.union(asked.select("league_id", "polled_at", F.lit(1), "poll_id", "odds_game_id", F.lit(None).cast("date"),
                                   "home_team_abbr", "away_team_abbr", F.lit(0)))
    rows = rows.union(settled.select("league_id", "moment", F.lit(2), nothing, none, "game_date", none, none, F.lit(0)))
    ordered = rows.repartition("league_id").sortWithinPartitions("league_id", "moment", "kind")
    return ordered.mapInPandas(_replay, "poll_id long, odds_game_id string, home_elo double, away_elo double")
