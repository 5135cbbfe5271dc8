"""Odds-feed jobs: validation, quotes, prices, closing lines and market quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.odds import american_odds as us_odds
from huddle.functions.odds import implied_probability as implied
from huddle.functions.odds import percent_text
from huddle.operators import elo, metrics
from huddle.plans.games import elo_history, game_summary
from huddle.session import run_dir
from huddle.sources import odds
from huddle.sources.tables import read_table, write_parquet


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "odds_feed")


def elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.game_elements(odds.valid_polls(_feed(spark, data_dir)))


def odds_poll_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every distinct poll; unusable polls are written to quarantine."""
    checked = odds.validate_polls(_feed(spark, data_dir)).checkpoint(eager=True)
    write_parquet(checked.filter(F.col("status") != "ok"),
                  f"{run_dir(spark, 'odds_poll_validation')}/quarantine")
    return checked.select("poll_id", "league_id", "polled_at", "status", "games")


def odds_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long row per quoted outcome of the valid polls."""
    return odds.odds_quotes(elements(spark, data_dir))


def flatten_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per poll and game with the first bookmaker's first-market prices."""
    return odds.flatten_odds(elements(spark, data_dir)).drop("polled_at")


def resolve_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full team names of the feed mapped to codes of the poll's league."""
    flat = odds.flatten_odds(elements(spark, data_dir))
    resolved = odds.resolve_teams(flat, read_table(spark, data_dir, "teams"))
    return resolved.select("poll_id", "odds_game_id", "league_id", "home_team", "away_team",
                           "home_team_abbr", "away_team_abbr")


def implied_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied probabilities of the first bookmaker's prices per poll and game."""
    flat = odds.flatten_odds(elements(spark, data_dir))
    return flat.select("poll_id", "odds_game_id", "home_decimal_odds", "away_decimal_odds",
                       implied("home_decimal_odds").alias("home_implied_prob"),
                       implied("away_decimal_odds").alias("away_implied_prob"))


def percent_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied probabilities as one-decimal percentage text."""
    probs = implied_probability(spark, data_dir)
    return probs.select("poll_id", "odds_game_id",
                        percent_text("home_implied_prob").alias("home_pct"),
                        percent_text("away_implied_prob").alias("away_pct"))


def american_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quoted price in US moneyline notation."""
    quotes = odds.odds_quotes(elements(spark, data_dir))
    return quotes.select("poll_id", "odds_game_id", "book_pos", "market", "outcome_pos",
                         "price", us_odds("price").alias("us_odds"))


def book_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.book_prices(elements(spark, data_dir))


def closing_prices(prices: DataFrame) -> DataFrame:
    """Per game and bookmaker, the prices of the latest poll before kickoff."""
    before = prices.filter(F.col("polled_at") < F.col("commence_time"))
    return odds.latest_by(before.select(
        "league_id", "odds_game_id", "bookmaker", "poll_id", "polled_at", "commence_time",
        "home_team", "away_team", "home_price", "away_price"),
        ["league_id", "odds_game_id", "bookmaker"])


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bookmaker's last quote before kickoff for every game."""
    return closing_prices(book_prices(spark, data_dir)).select(
        "league_id", "odds_game_id", "bookmaker", "commence_time", "home_team", "away_team",
        "home_price", "away_price", "polled_at")


def best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best price in force on each side of a game at every moment before kickoff.

    ``total_implied`` below 1 means that backing both sides at these prices wins for certain.
    """
    return odds.best_in_force(odds.timed_quotes(elements(spark, data_dir)))


def bookmaker_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overround of each bookmaker's quote: implied probabilities minus one."""
    prices = book_prices(spark, data_dir)
    margin = F.when((F.col("home_price") > 0) & (F.col("away_price") > 0),
                    1.0 / F.col("home_price") + 1.0 / F.col("away_price") - 1.0)
    return prices.select("poll_id", "odds_game_id", "bookmaker", "home_price", "away_price",
                         margin.alias("margin"))


def consensus(closing: DataFrame) -> DataFrame:
    positive = F.col("home_price") > 0
    return (closing.groupBy("league_id", "odds_game_id")
            .agg(F.count(F.when(positive, 1)).alias("books"),
                 F.avg(F.when(positive, 1.0 / F.col("home_price"))).alias("consensus_home_prob"),
                 F.min(F.when(positive, F.col("home_price"))).alias("min_home_price"),
                 F.max(F.when(positive, F.col("home_price"))).alias("max_home_price")))


def consensus_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean closing implied home probability over bookmakers per game."""
    return consensus(closing_prices(book_prices(spark, data_dir)))


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each bookmaker's home price moved from first to last pre-kickoff quote."""
    prices = book_prices(spark, data_dir).filter(
        (F.col("polled_at") < F.col("commence_time")) & (F.col("home_price") > 0))
    opening_order = F.struct(F.col("polled_at"), -F.col("poll_id"))
    closing_order = F.struct(F.col("polled_at"), F.col("poll_id"))
    out = (prices.groupBy("league_id", "odds_game_id", "bookmaker")
           .agg(F.count_distinct("poll_id").alias("polls"),
                F.min_by("home_price", opening_order).alias("opening_price"),
                F.max_by("home_price", closing_order).alias("closing_price"))
           .filter(F.col("polls") >= 2))
    return out.withColumn("move", 1.0 / F.col("closing_price") - 1.0 / F.col("opening_price"))


def odds_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct odds games with names and kickoff from their latest poll, resolved to codes."""
    els = elements(spark, data_dir).select(
        "league_id", "odds_game_id", "poll_id", "polled_at", "commence_time", "home_team",
        "away_team")
    latest = odds.latest_by(els, ["league_id", "odds_game_id"])
    return odds.resolve_teams(latest, read_table(spark, data_dir, "teams"))


def link_games(odds_games_df: DataFrame, summary: DataFrame) -> DataFrame:
    """Match odds games to played games by league, both codes and kickoff date.

    The game date must be the UTC kickoff date or the day before (late
    kickoffs fall on the next UTC day); ambiguous matches are dropped.
    """
    games_ = summary.select("league_id", F.col("home_team").alias("home_team_abbr"),
                            F.col("away_team").alias("away_team_abbr"), "game_id", "game_date")
    kick = F.to_date(F.col("commence_time"))
    cand = (odds_games_df.filter(F.col("home_team_abbr").isNotNull()
                                 & F.col("away_team_abbr").isNotNull())
            .join(games_, ["league_id", "home_team_abbr", "away_team_abbr"])
            .filter((F.col("game_date") == kick) | (F.col("game_date") == F.date_sub(kick, 1))))
    out = (cand.groupBy("league_id", "odds_game_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.first("game_id").alias("game_id"),
                F.first("commence_time").alias("commence_time")))
    return out.filter(F.col("_n") == 1).select("league_id", "odds_game_id", "game_id",
                                               "commence_time")


def odds_game_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds-feed games linked to the played regular-season games."""
    return link_games(odds_games(spark, data_dir), game_summary(spark, data_dir))


def market_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and AUC of the closing consensus per league and season."""
    summary = game_summary(spark, data_dir)
    link = link_games(odds_games(spark, data_dir), summary)
    cons = consensus(closing_prices(book_prices(spark, data_dir)))
    rows = (cons.filter(F.col("consensus_home_prob").isNotNull())
            .join(link, ["league_id", "odds_game_id"])
            .join(summary.select("game_id", "season", "home_win"), "game_id")
            .select("league_id", "season", F.col("consensus_home_prob").alias("p"),
                    F.col("home_win").alias("y")))
    return metrics.loss_and_auc_by(rows, ["league_id", "season"])


def linked_closing_prices(spark: SparkSession, data_dir: str, summary: DataFrame) -> DataFrame:
    """The first bookmaker's last prices before kickoff for the games of ``summary`` in the odds feed."""
    flat = odds.flatten_odds(elements(spark, data_dir))
    closing = odds.latest_by(
        flat.filter(F.col("polled_at") < F.col("commence_time")).select(
            "league_id", "odds_game_id", "poll_id", "polled_at", "home_decimal_odds",
            "away_decimal_odds"),
        ["league_id", "odds_game_id"])
    return link_games(odds_games(spark, data_dir), summary).join(closing, ["league_id", "odds_game_id"])


def elo_edge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat one-unit bets wherever the pre-game Elo forecast beats the first
    bookmaker's closing implied probability."""
    history = elo_history(spark, data_dir)
    summary = history.select("league_id", "game_id", "season", "home_team", "away_team",
                             "game_date")
    summary_scores = game_summary(spark, data_dir).select("game_id", "home_score", "away_score")
    p = elo.elo_probability()
    games_ = (linked_closing_prices(spark, data_dir, summary)
              .join(history.select("game_id", "season", p.alias("p")), "game_id")
              .join(summary_scores, "game_id"))
    hp, ap = F.col("home_decimal_odds"), F.col("away_decimal_odds")
    home_bet = (hp > 1) & (F.col("p") - 1.0 / hp > 0)
    away_bet = (ap > 1) & ((1.0 - F.col("p")) - 1.0 / ap > 0)
    home_won = F.col("home_score") > F.col("away_score")
    away_won = F.col("away_score") > F.col("home_score")
    bets = games_.select(
        "league_id", "season",
        F.inline(F.array(
            F.struct(home_bet.alias("bet"), F.coalesce(home_won, F.lit(False)).alias("won"),
                     hp.alias("price")),
            F.struct(away_bet.alias("bet"), F.coalesce(away_won, F.lit(False)).alias("won"),
                     ap.alias("price")))))
    placed = F.coalesce(F.col("bet"), F.lit(False))
    out = (bets.groupBy("league_id", "season")
           .agg(F.sum(placed.cast("long")).alias("bets"),
                F.sum((placed & F.col("won")).cast("long")).alias("wins"),
                F.sum(F.when(placed, F.when(F.col("won"), F.col("price") - 1.0)
                             .otherwise(F.lit(-1.0))).otherwise(F.lit(0.0))).alias("profit")))
    return out.withColumn("roi", F.when(F.col("bets") > 0, F.col("profit") / F.col("bets")))
