"""The head-to-head odds feed: poll validation and parsing of the JSON bodies.

A poll's body is a JSON array of upcoming games, each with bookmakers,
markets and outcomes.  Bodies are parsed with a declared schema by
``from_json`` (JVM-side, no inference) and taken apart with array functions,
so one poll is always handled by one task and never shuffled for parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTCOME = T.StructType([T.StructField("name", T.StringType()),
                        T.StructField("price", T.DoubleType())])
MARKET = T.StructType([T.StructField("key", T.StringType()),
                       T.StructField("last_update", T.StringType()),
                       T.StructField("outcomes", T.ArrayType(OUTCOME))])
BOOKMAKER = T.StructType([T.StructField("key", T.StringType()),
                          T.StructField("title", T.StringType()),
                          T.StructField("last_update", T.StringType()),
                          T.StructField("markets", T.ArrayType(MARKET))])
GAME = T.StructType([T.StructField("id", T.StringType()),
                     T.StructField("sport_key", T.StringType()),
                     T.StructField("sport_title", T.StringType()),
                     T.StructField("commence_time", T.StringType()),
                     T.StructField("home_team", T.StringType()),
                     T.StructField("away_team", T.StringType()),
                     T.StructField("bookmakers", T.ArrayType(BOOKMAKER))])
BODY_SCHEMA = T.ArrayType(GAME)

OK_STATUS = 200


def read_landed_polls(spark, path: str, league_id: int, sport_key: str) -> DataFrame:
    """Landed odds payload files (one JSON answer per file) as feed polls.

    Each file becomes one poll of ``league_id``: its whole text is the body,
    its modification time the poll time, and a hash of its path the poll id,
    so the same validation and parsing apply as to the feed table.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("poll_id"),
        F.lit(league_id).cast("bigint").alias("league_id"),
        F.lit(sport_key).alias("sport_key"),
        F.col("_metadata.file_modification_time").alias("polled_at"),
        F.lit(OK_STATUS).alias("http_status"),
        F.col("value").alias("body"))


def poll_status() -> Column:
    """'http_error', 'bad_json' (not a JSON array) or 'ok'."""
    return (F.when(F.col("http_status") != OK_STATUS, "http_error")
            .when(F.json_array_length("body").isNull(), "bad_json")
            .otherwise("ok"))


def distinct_polls(feed: DataFrame) -> DataFrame:
    """One row per poll; re-delivered polls are copies and collapse map-side."""
    return feed.dropDuplicates(["poll_id"])


def validate_polls(feed: DataFrame) -> DataFrame:
    """Every distinct poll with its status and, for usable polls, its game count."""
    polls = distinct_polls(feed).withColumn("status", poll_status())
    return polls.withColumn(
        "games", F.when(F.col("status") == "ok", F.json_array_length("body")).cast("int"))


def valid_polls(feed: DataFrame) -> DataFrame:
    """Usable polls with the parsed body in ``games``.

    The status filter is applied before de-duplication (copies of a poll are
    equal), so it reaches the Parquet scan as a pushed filter.
    """
    ok = feed.filter(F.col("http_status") == OK_STATUS)
    polls = distinct_polls(ok).filter(F.json_array_length("body").isNotNull())
    return polls.select("poll_id", "league_id", "sport_key", "polled_at",
                        F.from_json("body", BODY_SCHEMA).alias("games"))


def game_elements(polls: DataFrame) -> DataFrame:
    """One row per game element of each poll, keeping only elements with an id
    seen for the first time in that body."""
    exploded = polls.select("poll_id", "league_id", "polled_at", "games",
                            F.posexplode("games").alias("game_pos", "g"))
    ids = F.transform(F.col("games"), lambda x: x["id"])
    first = F.array_position(ids, F.col("g")["id"]) == F.col("game_pos") + 1
    return exploded.filter(F.col("g")["id"].isNotNull() & first).select(
        "poll_id", "league_id", "polled_at",
        F.col("g")["id"].alias("odds_game_id"),
        F.try_to_timestamp(F.col("g")["commence_time"]).alias("commence_time"),
        F.col("g")["home_team"].alias("home_team"),
        F.col("g")["away_team"].alias("away_team"),
        F.col("g")["bookmakers"].alias("bookmakers"))


def side_price(outcomes: Column, name: Column) -> Column:
    """Price of the first outcome whose name equals ``name`` exactly."""
    return F.get(F.filter(outcomes, lambda o: o["name"] == name), 0)["price"]


def first_market_outcomes(bookmaker: Column) -> Column:
    return F.get(bookmaker["markets"], 0)["outcomes"]


def flatten_odds(elements: DataFrame) -> DataFrame:
    """One row per poll and game with the first bookmaker's first-market prices."""
    outcomes = first_market_outcomes(F.get(F.col("bookmakers"), 0))
    return elements.select(
        "poll_id", "league_id", "odds_game_id", "commence_time", "home_team", "away_team",
        side_price(outcomes, F.col("home_team")).alias("home_decimal_odds"),
        side_price(outcomes, F.col("away_team")).alias("away_decimal_odds"),
        "polled_at")


def odds_quotes(elements: DataFrame) -> DataFrame:
    """One row per outcome of every market of every bookmaker, in nested order."""
    books = elements.select(
        "poll_id", "league_id", "polled_at", "odds_game_id", "commence_time", "home_team",
        "away_team", F.posexplode("bookmakers").alias("book_pos", "b"))
    markets = books.select("*", F.explode(F.col("b")["markets"]).alias("m"))
    outcomes = markets.select("*", F.posexplode(F.col("m")["outcomes"])
                              .alias("outcome_pos", "o"))
    return outcomes.select(
        "poll_id", "league_id", "polled_at", "odds_game_id", "commence_time", "home_team",
        "away_team", F.col("book_pos").cast("int").alias("book_pos"),
        F.col("b")["key"].alias("bookmaker"), F.col("m")["key"].alias("market"),
        F.col("outcome_pos").cast("int").alias("outcome_pos"),
        F.col("o")["name"].alias("outcome_name"), F.col("o")["price"].alias("price"))


def book_prices(elements: DataFrame, *more: Column) -> DataFrame:
    """One row per poll, game and bookmaker with both side prices, and ``more`` columns of the bookmaker ``b``.

    A side price is the first outcome of the bookmaker's first market whose
    name equals the side's name exactly; a bookmaker key repeated within a
    game counts only at its first position.
    """
    books = elements.select(
        "poll_id", "league_id", "polled_at", "odds_game_id", "commence_time", "home_team",
        "away_team", "bookmakers", F.posexplode("bookmakers").alias("book_pos", "b"))
    keys = F.transform(F.col("bookmakers"), lambda b: b["key"])
    first = F.array_position(keys, F.col("b")["key"]) == F.col("book_pos") + 1
    outcomes = first_market_outcomes(F.col("b"))
    return books.filter(F.col("b")["key"].isNotNull() & first).select(
        "poll_id", "league_id", "polled_at", "odds_game_id", "commence_time", "home_team",
        "away_team", F.col("book_pos").cast("int").alias("book_pos"),
        F.col("b")["key"].alias("bookmaker"),
        side_price(outcomes, F.col("home_team")).alias("home_price"),
        side_price(outcomes, F.col("away_team")).alias("away_price"), *more)


def timed_quotes(elements: DataFrame) -> DataFrame:
    """When each bookmaker's prices for a game came into force before kickoff: one row per such moment.

    A quote starts at the bookmaker's own update time, or at the poll's where that is missing or
    unreadable. Of quotes with the same start, the latest poll's counts. A bookmaker without outcomes
    quotes nothing.
    """
    start = F.coalesce(F.try_to_timestamp(F.col("b")["last_update"]), F.col("polled_at")).alias("quoted_at")
    outcomes = F.size(F.coalesce(first_market_outcomes(F.col("b")), F.array())).alias("outcomes")
    quotes = book_prices(elements, start, outcomes).filter("outcomes > 0 and quoted_at < commence_time")
    return latest_by(quotes.select("league_id", "odds_game_id", "bookmaker", "quoted_at", "polled_at", "poll_id", "home_price", "away_price"),
                     ["league_id", "odds_game_id", "bookmaker", "quoted_at"])


def best_in_force(quotes: DataFrame) -> DataFrame:
    """The best price on each side at every moment when a bookmaker's quote for the game starts.

    An as-of join of moments and quotes: each moment meets each bookmaker of the game, and one pass in
    order of time carries that bookmaker's last quote forward. Rows grow with quotes times bookmakers, not with
    pairs of quotes. ``quotes`` are those of ``timed_quotes``.
    """
    game = ["league_id", "odds_game_id"]
    prices = F.struct(F.col("home_price").alias("home"), F.col("away_price").alias("away"))
    moments = quotes.groupBy(*game, "quoted_at").agg(
        F.map_from_entries(F.collect_list(F.struct("bookmaker", prices))).alias("changed"))
    known = quotes.groupBy(*game).agg(F.collect_set("bookmaker").alias("known"))
    each = moments.join(known, game).select(*game, "quoted_at", "changed", F.explode("known").alias("bookmaker"))
    so_far = Window.partitionBy(*game, "bookmaker").orderBy("quoted_at").rowsBetween(Window.unboundedPreceding, 0)
    held = each.select(*game, "quoted_at", F.last(F.try_element_at("changed", F.col("bookmaker")), ignorenulls=True).over(so_far).alias("p"))

    def best(side: str) -> Column:
        return F.max(F.when(F.col("p")[side] > 0, F.col("p")[side])).alias(f"best_{side}_price")

    found = held.groupBy(*game, "quoted_at").agg(F.count("p").alias("books"), best("home"), best("away"))
    return found.withColumn("total_implied", 1.0 / F.col("best_home_price") + 1.0 / F.col("best_away_price"))


def team_codes(teams: DataFrame) -> DataFrame:
    """Full name to code per league; a name with several codes maps to NULL."""
    return (teams.groupBy("league_id", "full_name")
            .agg(F.count_distinct("team_code").alias("_codes"), F.min("team_code").alias("_code"))
            .select("league_id", "full_name",
                    F.when(F.col("_codes") == 1, F.col("_code")).alias("team_code")))


def resolve_teams(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_team_abbr`` and ``away_team_abbr`` by exact full-name match
    within the row's league; unknown names keep the row with NULL codes."""
    codes = team_codes(teams)
    home = codes.select("league_id", F.col("full_name").alias("home_team"),
                        F.col("team_code").alias("home_team_abbr"))
    away = codes.select("league_id", F.col("full_name").alias("away_team"),
                        F.col("team_code").alias("away_team_abbr"))
    return (rows.join(home, ["league_id", "home_team"], "left")
            .join(away, ["league_id", "away_team"], "left"))


def latest_by(df: DataFrame, keys: list[str], time_col: str = "polled_at",
              tie_col: str = "poll_id") -> DataFrame:
    """Per key, the row of the latest ``time_col`` (ties: larger ``tie_col``).

    ``max_by`` over a struct aggregates partially, so polls are reduced on
    the map side.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(F.col(time_col), F.col(tie_col))
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_r"))
    return out.select(*keys, *[F.col("_r")[c].alias(c) for c in others])
