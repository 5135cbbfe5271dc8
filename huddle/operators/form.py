"""Leakage-free team form: rolling means, lagged EWMAs and rest days.

A team is ``(league_id, team)``; its games are ordered by
``(game_date, game_id)`` across seasons with no reset.  All windows share one
partitioning and ordering, so Spark shuffles and sorts the team-game rows
once for every form column.  Each value describes the team *before* the game:
the game's own result never enters its own row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.session import ship_package

# Measures tracked as form, and the names of their rolling means.
FORM_MEASURES = {"epa_per_play": "epa", "success_rate": "success", "turnovers": "turnovers"}
EWMA_SPANS = (3, 7)
DEFAULT_REST_DAYS = 7


TEAM = ("league_id", "team")


def team_window(by: Sequence[str] = TEAM) -> Window:
    return (Window.partitionBy(*by)
            .orderBy(F.col("game_date").asc(), F.col("game_id").asc()))


def rolling_mean(value: str, n: int = 3, by: Sequence[str] = TEAM) -> Column:
    """Mean of the non-NULL values over the team's ``n`` preceding games."""
    return F.avg(value).over(team_window(by).rowsBetween(-n, -1))


def rest_days(default: int = DEFAULT_REST_DAYS) -> Column:
    """Days since the team's previous game; ``default`` for its first game."""
    prev = F.lag("game_date").over(team_window())
    return F.coalesce(F.datediff(F.col("game_date"), prev), F.lit(default)).cast("int")


def ewma_before(values: Sequence[float | None], first: Sequence[bool], span: int,
                state: tuple[float | None, int]) -> tuple[list[float | None], tuple[float | None, int]]:
    """The EWMA as it stood before each value, and the state after the last one.

    ``alpha = 2 / (span + 1)``; the first non-NULL value seeds the mean; a
    later value after ``g`` NULL games is blended with ``q = (1 - alpha)^(g+1)``
    as ``(q*m + alpha*x) / (q + alpha)``.  NULL games age the mean but do not
    move it.  The state (mean, NULL games since) starts anew where ``first`` is true.
    """
    alpha = 2.0 / (span + 1)
    mean, gap = state
    out = []
    for x, starts in zip(values, first, strict=True):
        if starts:
            mean, gap = None, 0
        out.append(mean)
        if x is None:
            gap += 1
        elif mean is None:
            mean, gap = float(x), 0
        else:
            q = (1.0 - alpha) ** (gap + 1)
            mean, gap = (q * mean + alpha * x) / (q + alpha), 0
    return out, (mean, gap)


def _team_ordered(games: DataFrame, by: Sequence[str]) -> DataFrame:
    """All games of a team in one partition, in order, with ``_first`` where its ``by`` starts."""
    order = ["game_date", "game_id"]
    rows = games.withColumn("_first", F.row_number().over(team_window(by)) == 1)
    return rows.sortWithinPartitions(*by, *order)


def with_ewma(games: DataFrame, by: Sequence[str] = TEAM, spans: Sequence[int] = EWMA_SPANS) -> DataFrame:
    """``games`` with ``ewma_{name}_{span}`` for every form measure and span.

    One pass over each team's sorted games keeps only the running means, so the
    cost is linear in the games.  ``games`` must be partitioned by team.
    """
    ship_package(games.sparkSession)
    pairs = [(m, s, f"ewma_{name}_{s}") for m, name in FORM_MEASURES.items() for s in spans]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[str, tuple[float | None, int]] = {}
        for batch in batches:
            first = batch["_first"].to_pylist()
            values = {m: batch[m].to_pylist() for m in FORM_MEASURES}
            columns = []
            for m, s, name in pairs:
                out, states[name] = ewma_before(values[m], first, s, states.get(name, (None, 0)))
                columns.append(pa.array(out, pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             [*batch.schema.names, *(name for *_, name in pairs)])

    rows = _team_ordered(games, by)
    schema = T.StructType([*rows.schema.fields, *(T.StructField(name, T.DoubleType()) for *_, name in pairs)])
    return rows.mapInArrow(run, schema).drop("_first")


def rolling_form(games: DataFrame, n: int = 3) -> DataFrame:
    """``rolling_{epa,success,turnovers}`` for every team game."""
    return games.select("league_id", "game_id", "team",
                        *[rolling_mean(m, n).alias(f"rolling_{name}")
                          for m, name in FORM_MEASURES.items()])


def ewma_form(games: DataFrame) -> DataFrame:
    """``ewma_{epa,success,turnovers}_{3,7}`` for every team game."""
    rows = games.select("league_id", "game_id", "team", "game_date", *FORM_MEASURES)
    return with_ewma(rows.repartition(*TEAM)).drop("game_date", *FORM_MEASURES)


def rest_table(games: DataFrame) -> DataFrame:
    """``days_since_last`` for every team game."""
    return games.select("league_id", "game_id", "team", "game_date",
                        rest_days().alias("days_since_last"))


TEAM_FORM_COLUMNS = (["league_id", "game_id", "team", "game_date"]
                     + [f"rolling_{n}" for n in FORM_MEASURES.values()]
                     + [f"ewma_{n}_{s}" for n in FORM_MEASURES.values() for s in EWMA_SPANS]
                     + ["days_since_last"])


def team_form(games: DataFrame, n: int = 3, by: Sequence[str] = TEAM) -> DataFrame:
    """Rolling means, EWMAs and rest days of every team game, with one shuffle by team.

    ``by`` names what the means restart with; rest days never restart.
    """
    restarts = [c for c in by if c not in TEAM]
    rows = games.repartition(*TEAM).select(
        "league_id", "game_id", "team", "game_date", *restarts, *FORM_MEASURES,
        *[rolling_mean(m, n, by).alias(f"rolling_{name}") for m, name in FORM_MEASURES.items()],
        rest_days().alias("days_since_last"))
    return with_ewma(rows, by).select(*TEAM_FORM_COLUMNS[:3], *restarts, *TEAM_FORM_COLUMNS[3:])


# What a defence allows, by the opponent's statistic.
ALLOWED = {"epa_per_play": "rolling_epa_allowed", "yards_per_play": "rolling_yards_allowed",
           "success_rate": "rolling_success_allowed", "turnovers": "rolling_takeaways"}


def defensive_form(table: DataFrame, n: int = 3) -> DataFrame:
    """What each team's defence allowed over its ``n`` games before each game of ``table``.

    Means skip games whose opponent had no possession rows, and are NULL if
    there is no other.
    """
    def side(me: str, other: str) -> Column:
        return F.struct(F.col(f"{me}_team").alias("team"),
                        *[F.col(f"{other}_{v}").alias(v) for v in ALLOWED])

    allowed = table.select("league_id", "game_id", "game_date",
                           F.inline(F.array(side("home", "away"), side("away", "home"))))
    return allowed.select("league_id", "game_id", "team", "game_date",
                          *[rolling_mean(v, n).alias(name) for v, name in ALLOWED.items()])
