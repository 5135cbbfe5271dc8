-- Regular-season games with both sides' statistics.
WITH reg AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
     AND season_type = 'REG'
), stats AS (
  SELECT league_id, game_id, posteam AS team,
         sum(CASE WHEN coalesce(play_type <> 'no_play', false) THEN 1 ELSE 0 END)::BIGINT AS plays,
         sum(CASE WHEN coalesce(interception, 0) <> 0 OR coalesce(fumble_lost, 0) <> 0
                  THEN 1 ELSE 0 END)::BIGINT AS turnovers,
         coalesce(sum(pass_attempt), 0)::BIGINT AS pass_attempts,
         coalesce(sum(rush_attempt), 0)::BIGINT AS rush_attempts,
         avg(epa) AS epa_per_play, avg(yards_gained) AS yards_per_play,
         avg(CASE WHEN coalesce(epa > 0, false) THEN 1.0 ELSE 0.0 END) AS success_rate
  FROM reg WHERE posteam IS NOT NULL GROUP BY league_id, game_id, posteam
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
), wide AS (
  SELECT s.*,
         h.plays AS home_plays, h.turnovers AS home_turnovers, h.pass_attempts AS home_pass_attempts,
         h.rush_attempts AS home_rush_attempts, h.epa_per_play AS home_epa_per_play,
         h.yards_per_play AS home_yards_per_play, h.success_rate AS home_success_rate,
         a.plays AS away_plays, a.turnovers AS away_turnovers, a.pass_attempts AS away_pass_attempts,
         a.rush_attempts AS away_rush_attempts, a.epa_per_play AS away_epa_per_play,
         a.yards_per_play AS away_yards_per_play, a.success_rate AS away_success_rate
  FROM summary s
  LEFT JOIN stats h ON h.game_id = s.game_id AND h.team = s.home_team
  LEFT JOIN stats a ON a.game_id = s.game_id AND a.team = s.away_team
)
SELECT * FROM wide
