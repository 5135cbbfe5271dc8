-- One row per regular-season game: teams and date first, scores last in clock order.
WITH reg AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
     AND season_type = 'REG'
), games AS (
  SELECT league_id, game_id,
    first(season ORDER BY game_seconds_remaining ASC NULLS LAST, season) FILTER (WHERE season IS NOT NULL) AS season,
    first(game_date ORDER BY game_seconds_remaining ASC NULLS LAST, game_date) FILTER (WHERE game_date IS NOT NULL) AS game_date,
    first(home_team ORDER BY game_seconds_remaining ASC NULLS LAST, home_team) FILTER (WHERE home_team IS NOT NULL) AS home_team,
    first(away_team ORDER BY game_seconds_remaining ASC NULLS LAST, away_team) FILTER (WHERE away_team IS NOT NULL) AS away_team,
    last(home_score ORDER BY game_seconds_remaining ASC NULLS LAST, home_score) FILTER (WHERE home_score IS NOT NULL) AS home_score,
    last(away_score ORDER BY game_seconds_remaining ASC NULLS LAST, away_score) FILTER (WHERE away_score IS NOT NULL) AS away_score
  FROM reg GROUP BY league_id, game_id
), summary AS (
  SELECT league_id, game_id, season, game_date, home_team, away_team, home_score, away_score,
         home_score - away_score AS home_margin,
         CASE WHEN home_score - away_score > 0 THEN 1 ELSE 0 END AS home_win
  FROM games
)
SELECT * FROM summary
