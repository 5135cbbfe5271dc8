"""Play-by-play records: declared schema, validation and current versions.

A play is ``(game_id, play_id)``.  The feed re-delivers rows (exact copies)
and lands corrections later (same play, later ``ingested_at``); the current
version of a play is the one that landed last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.session import pin_utc

PLAY_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("play_id", T.LongType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("season_type", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("posteam", T.StringType()),
    T.StructField("defteam", T.StringType()),
    T.StructField("qtr", T.IntegerType()),
    T.StructField("down", T.IntegerType()),
    T.StructField("ydstogo", T.IntegerType()),
    T.StructField("yardline_100", T.IntegerType()),
    T.StructField("game_seconds_remaining", T.IntegerType()),
    T.StructField("play_type", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("yards_gained", T.DoubleType()),
    T.StructField("epa", T.DoubleType()),
    T.StructField("pass_attempt", T.IntegerType()),
    T.StructField("rush_attempt", T.IntegerType()),
    T.StructField("interception", T.IntegerType()),
    T.StructField("fumble_lost", T.IntegerType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PLAY_COLUMNS = [f.name for f in PLAY_SCHEMA.fields]
PLAY_KEY = ["game_id", "play_id"]

# Columns a delivered row must carry to be usable at all.
REQUIRED_COLUMNS = ["game_id", "play_id", "league_id", "season", "season_type",
                    "game_date", "home_team", "away_team", "ingested_at"]
# Season phases of the feed, exact text.
SEASON_TYPES = ["PRE", "REG", "POST"]
# Play types of the feed, exact text.
PLAY_TYPES = ["pass", "run", "punt", "field_goal", "kickoff", "extra_point",
              "no_play", "qb_kneel", "qb_spike"]
# 0/1 indicator columns.
FLAG_COLUMNS = ["pass_attempt", "rush_attempt", "interception", "fumble_lost"]


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read landed play records with the declared schema (no inference)."""
    pin_utc(spark)
    return spark.read.schema(PLAY_SCHEMA).parquet(path)


def read_plays_csv(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """Read header CSV play files in which a bare ``NA`` is a missing value.

    A quoted ``"NA"`` is text, such as a team's code, and quoted texts may hold line breaks.
    Columns are found by name and cast to their declared types; text that does not parse becomes NULL,
    and a column the files lack is NULL throughout. Each file is parsed by one task, in blocks.
    """
    pin_utc(spark)
    names = [f.name for f in PLAY_SCHEMA.fields]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                if not len(content.as_buffer()):
                    continue
                yield from csv.open_csv(
                    pa.BufferReader(content.as_buffer()),
                    read_options=csv.ReadOptions(block_size=CSV_BLOCK_BYTES),
                    parse_options=csv.ParseOptions(newlines_in_values=True),
                    convert_options=csv.ConvertOptions(
                        column_types=dict.fromkeys(names, pa.string()), include_columns=names, include_missing_columns=True,
                        null_values=[null_value], strings_can_be_null=True, quoted_strings_can_be_null=False))

    files = spark.read.format("binaryFile").load(path).select("content")
    raw = files.mapInArrow(parse, ", ".join(f"`{n}` string" for n in names))
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in PLAY_SCHEMA.fields])


MISSING = r"\N"
CSV_ROWS_PER_FILE = 200_000
CSV_BLOCK_BYTES = 8_000_000  # no record may be longer
# U+FFFF is no character; the default there is NUL, which texts can hold and would lose.
EXCHANGE_OPTIONS = {"header": True, "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": "\uffff",
                    "nullValue": MISSING, "emptyValue": "",
                    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_plays_exchange(plays: DataFrame, path: str) -> None:
    """Write plays as header CSV that ``read_plays_exchange`` restores exactly.

    Every field is quoted, with quotes inside doubled.  ``MISSING`` marks a missing
    value; a text that reads like the mark gets one more backslash.  Times carry
    their offset, so the session's time zone does not matter.  A file with line breaks
    in its fields is read by one task, so files are kept small.
    """
    def text(field: T.StructField) -> Column:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        elif isinstance(field.dataType, T.StringType):
            c = F.regexp_replace(c, r"^(\\+N)\z", r"\\$1")
        return c.cast("string").alias(field.name)

    (plays.select(*[text(f) for f in PLAY_SCHEMA.fields])
     .write.mode("errorifexists").options(**EXCHANGE_OPTIONS)
     .option("quoteAll", True).option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path))


def read_plays_exchange(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``write_plays_exchange`` wrote: columns by name, with their declared types."""
    raw = spark.read.options(**EXCHANGE_OPTIONS).option("multiLine", True).csv(path)

    def typed(field: T.StructField) -> Column:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.regexp_replace(c, r"^\\(\\+N)\z", "$1")
        return c.cast(field.dataType).alias(field.name)

    return raw.select(*[typed(f) for f in PLAY_SCHEMA.fields])


def invalid_reason() -> Column:
    """Why a delivered row is unusable, or NULL for a valid row."""
    checks: list[tuple[Column, str]] = []
    for c in REQUIRED_COLUMNS:
        checks.append((F.col(c).isNull(), f"null {c}"))
    checks.append((~F.col("season_type").isin(SEASON_TYPES), "bad season_type"))
    checks.append((F.col("play_type").isNotNull() & ~F.col("play_type").isin(PLAY_TYPES),
                   "bad play_type"))
    for c in FLAG_COLUMNS:
        checks.append((F.col(c).isNotNull() & ~F.col(c).isin(0, 1), f"bad {c}"))
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def split_valid(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid rows, and distinct invalid rows with a ``reason``.

    Valid rows are brought together by league, season and game first. Copies then meet in one task that
    holds only its own games, and the result can be written by league and season without another shuffle.
    """
    tagged = plays.select(*PLAY_COLUMNS).withColumn("reason", invalid_reason())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    invalid = tagged.filter(F.col("reason").isNotNull())
    return valid.repartitionByRange("league_id", "season", "game_id").distinct(), invalid.distinct()


def current_plays(plays: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest landed version of every play, one row per ``(game_id, play_id)``.

    ``columns`` limits the carried columns (the key is always kept), so that
    downstream jobs never drag wide text such as ``desc`` through the shuffle.
    Rows that share the latest ``ingested_at`` are copies, so any of them is
    the current version.  Plays are clustered by game first, which every later
    aggregation by game reuses, so the plays are shuffled once.  A game has a
    few hundred plays, so no game is a hot key.  The result is order-free and
    idempotent, so it also serves as the merge of new landings into a stored
    table: ``current_plays(stored.unionByName(batch))``.
    """
    wanted = list(columns) if columns is not None else PLAY_COLUMNS
    carried = [c for c in wanted if c not in PLAY_KEY]
    latest = (plays.repartition("game_id").groupBy(*PLAY_KEY)
              .agg(F.max_by(F.struct(*carried), F.col("ingested_at")).alias("_v")))
    out = latest.select(*PLAY_KEY, *[F.col("_v")[c].alias(c) for c in carried])
    order = [c for c in PLAY_COLUMNS if c in PLAY_KEY or c in carried]
    return out.select(*order, *[c for c in carried if c not in order])


def regular_season(plays: DataFrame) -> DataFrame:
    """Keep regular-season rows (``season_type`` exactly ``REG``)."""
    return plays.filter(F.col("season_type") == "REG")


def in_seasons(plays: DataFrame, seasons: Iterable[int]) -> DataFrame:
    """Keep the rows of the chosen seasons; an empty choice keeps nothing."""
    chosen = sorted(set(int(s) for s in seasons))
    if not chosen:
        return plays.filter(F.lit(False))
    return plays.filter(F.col("season").isin(chosen))
