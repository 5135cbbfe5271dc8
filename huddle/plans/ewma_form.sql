-- Lagged EWMA form (spans 3 and 7) of every team game, by a recursive fold per team.
WITH RECURSIVE reg AS (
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
), long AS (
  SELECT league_id, game_id, home_team AS team, 'home' AS side, game_date,
         home_epa_per_play AS epa_per_play, home_success_rate AS success_rate, home_turnovers AS turnovers
  FROM wide
  UNION ALL
  SELECT league_id, game_id, away_team AS team, 'away' AS side, game_date,
         away_epa_per_play, away_success_rate, away_turnovers
  FROM wide
), long_rn AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY game_date, game_id) AS rn
  FROM long
), ew AS (
  SELECT league_id, team, 0::BIGINT AS rn, NULL::DOUBLE AS m_epa_3, 0 AS g_epa_3, NULL::DOUBLE AS m_epa_7, 0 AS g_epa_7, NULL::DOUBLE AS m_success_3, 0 AS g_success_3, NULL::DOUBLE AS m_success_7, 0 AS g_success_7, NULL::DOUBLE AS m_turnovers_3, 0 AS g_turnovers_3, NULL::DOUBLE AS m_turnovers_7, 0 AS g_turnovers_7
  FROM (SELECT DISTINCT league_id, team FROM long)
  UNION ALL
  SELECT e.league_id, e.team, e.rn + 1, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL THEN e.m_epa_3 WHEN e.m_epa_3 IS NULL THEN CAST(l.epa_per_play AS DOUBLE) ELSE (pow(0.5, e.g_epa_3 + 1) * e.m_epa_3 + 0.5 * CAST(l.epa_per_play AS DOUBLE)) / (pow(0.5, e.g_epa_3 + 1) + 0.5) END, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL AND e.m_epa_3 IS NOT NULL THEN e.g_epa_3 + 1 ELSE 0 END, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL THEN e.m_epa_7 WHEN e.m_epa_7 IS NULL THEN CAST(l.epa_per_play AS DOUBLE) ELSE (pow(0.75, e.g_epa_7 + 1) * e.m_epa_7 + 0.25 * CAST(l.epa_per_play AS DOUBLE)) / (pow(0.75, e.g_epa_7 + 1) + 0.25) END, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL AND e.m_epa_7 IS NOT NULL THEN e.g_epa_7 + 1 ELSE 0 END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL THEN e.m_success_3 WHEN e.m_success_3 IS NULL THEN CAST(l.success_rate AS DOUBLE) ELSE (pow(0.5, e.g_success_3 + 1) * e.m_success_3 + 0.5 * CAST(l.success_rate AS DOUBLE)) / (pow(0.5, e.g_success_3 + 1) + 0.5) END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL AND e.m_success_3 IS NOT NULL THEN e.g_success_3 + 1 ELSE 0 END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL THEN e.m_success_7 WHEN e.m_success_7 IS NULL THEN CAST(l.success_rate AS DOUBLE) ELSE (pow(0.75, e.g_success_7 + 1) * e.m_success_7 + 0.25 * CAST(l.success_rate AS DOUBLE)) / (pow(0.75, e.g_success_7 + 1) + 0.25) END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL AND e.m_success_7 IS NOT NULL THEN e.g_success_7 + 1 ELSE 0 END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL THEN e.m_turnovers_3 WHEN e.m_turnovers_3 IS NULL THEN CAST(l.turnovers AS DOUBLE) ELSE (pow(0.5, e.g_turnovers_3 + 1) * e.m_turnovers_3 + 0.5 * CAST(l.turnovers AS DOUBLE)) / (pow(0.5, e.g_turnovers_3 + 1) + 0.5) END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL AND e.m_turnovers_3 IS NOT NULL THEN e.g_turnovers_3 + 1 ELSE 0 END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL THEN e.m_turnovers_7 WHEN e.m_turnovers_7 IS NULL THEN CAST(l.turnovers AS DOUBLE) ELSE (pow(0.75, e.g_turnovers_7 + 1) * e.m_turnovers_7 + 0.25 * CAST(l.turnovers AS DOUBLE)) / (pow(0.75, e.g_turnovers_7 + 1) + 0.25) END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL AND e.m_turnovers_7 IS NOT NULL THEN e.g_turnovers_7 + 1 ELSE 0 END
  FROM ew e JOIN long_rn l ON l.league_id = e.league_id AND l.team = e.team AND l.rn = e.rn + 1
)
SELECT l.league_id, l.game_id, l.team, e.m_epa_3 AS ewma_epa_3, e.m_epa_7 AS ewma_epa_7, e.m_success_3 AS ewma_success_3, e.m_success_7 AS ewma_success_7, e.m_turnovers_3 AS ewma_turnovers_3, e.m_turnovers_7 AS ewma_turnovers_7
FROM long_rn l JOIN ew e ON e.league_id = l.league_id AND e.team = l.team AND e.rn = l.rn - 1
