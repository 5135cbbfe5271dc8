"""How drives end from each down and field position: a Markov chain with four ends.

A play's state is its down and its tenth of the field. What follows a play is counted over all games;
the chances to end in a touchdown, a field goal attempt, a punt or otherwise then solve one small
system of linear equations, as a state's chances are the average of its followers' chances.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENDS = ["touchdown", "field_goal", "punt", "other"]


def followers(reg_plays: DataFrame) -> DataFrame:
    """How often each state (``down``, ``zone``) leads to each ``end`` or next state (``next_down``, ``next_zone``).

    Plays of a game lie together after their current versions were chosen, so its window needs no
    further shuffle.
    """
    extra = F.coalesce(F.col("play_type") == "extra_point", F.lit(False))
    plays = reg_plays.filter(F.col("posteam").isNotNull() & (extra | (F.col("down").isNotNull() & F.col("yardline_100").isNotNull())))
    zone, late = F.floor(F.col("yardline_100") / 10).cast("int"), F.col("qtr") > 2
    now = F.struct(extra.alias("extra"), F.col("down").alias("down"), zone.alias("zone"), F.col("posteam").alias("team"), late.alias("late"))
    rows = plays.select("game_id", "play_id", "play_type", now.alias("now"))
    following = F.lead("now").over(Window.partitionBy("game_id").orderBy("play_id"))
    rows = rows.withColumn("next", following).filter(~F.col("now.extra"))
    same = F.coalesce((F.col("next.team") == F.col("now.team")) & F.col("next.late").eqNullSafe(F.col("now.late")), F.lit(False))
    end = (F.when(F.col("play_type").isin("field_goal", "punt"), F.col("play_type"))
           .when(~same, "other").when(F.col("next.extra"), "touchdown"))
    stays = F.col("end").isNull()
    return (rows.withColumn("end", end)
            .groupBy("now.down", "now.zone", "end", F.when(stays, F.col("next.down")).alias("next_down"), F.when(stays, F.col("next.zone")).alias("next_zone"))
            .agg(F.count(F.lit(1)).alias("n")))


def outcome_chances(counts: DataFrame) -> DataFrame:
    """``plays`` of each state and its chances for each end. There are some dozens of states, whatever the number of plays."""
    rows = counts.collect()
    states = sorted({(r.down, r.zone) for r in rows})
    place = {s: i for i, s in enumerate(states)}
    moves, ends = np.zeros((len(states), len(states))), np.zeros((len(states), len(ENDS)))
    for r in rows:
        if r.end is None:
            moves[place[r.down, r.zone], place[r.next_down, r.next_zone]] += r.n
        else:
            ends[place[r.down, r.zone], ENDS.index(r.end)] += r.n
    plays = moves.sum(axis=1) + ends.sum(axis=1)
    chances = np.linalg.solve(np.diag(plays) - moves, ends) if states else ends
    table = [(*s, int(n), *map(float, p)) for s, n, p in zip(states, plays, chances, strict=True)]
    return counts.sparkSession.createDataFrame(table, "down int, zone int, plays long, " + ", ".join(f"{e}_prob double" for e in ENDS))
