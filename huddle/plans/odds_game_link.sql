-- Odds games (names and kickoff from their latest poll) linked to played REG games by
-- league, both team codes and the UTC kickoff date or the day before; ambiguous links dropped.
WITH polls AS (
  SELECT DISTINCT * FROM odds_feed
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
), parsed AS (
  SELECT poll_id, league_id, polled_at,
    from_json(body, '[{"id":"VARCHAR","commence_time":"VARCHAR","home_team":"VARCHAR","away_team":"VARCHAR","bookmakers":[{"key":"VARCHAR","markets":[{"key":"VARCHAR","outcomes":[{"name":"VARCHAR","price":"DOUBLE"}]}]}]}]') AS g
  FROM polls
), elems AS (
  SELECT poll_id, league_id, polled_at, g, unnest(g) AS e, generate_subscripts(g, 1) AS pos
  FROM parsed
), firsts AS (
  SELECT poll_id, league_id, polled_at, e.id AS odds_game_id,
    try_strptime(e.commence_time, '%Y-%m-%dT%H:%M:%SZ') AS commence_time,
    e.home_team AS home_team, e.away_team AS away_team, e.bookmakers AS bookmakers
  FROM elems
  WHERE e.id IS NOT NULL AND list_position(list_transform(g, lambda x: x.id), e.id) = pos
)
, latest AS (
  SELECT * FROM firsts
  QUALIFY row_number() OVER (PARTITION BY league_id, odds_game_id
                             ORDER BY polled_at DESC, poll_id DESC) = 1
), codes AS (
  SELECT league_id, full_name, CASE WHEN count(DISTINCT team_code) = 1 THEN min(team_code) END AS code
  FROM teams GROUP BY league_id, full_name
), named AS (
  SELECT l.league_id, l.odds_game_id, l.commence_time, h.code AS home_code, a.code AS away_code
  FROM latest l
  LEFT JOIN codes h ON h.league_id = l.league_id AND h.full_name = l.home_team
  LEFT JOIN codes a ON a.league_id = l.league_id AND a.full_name = l.away_team
), reg AS (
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
, cand AS (
  SELECT n.league_id, n.odds_game_id, n.commence_time, s.game_id
  FROM named n JOIN summary s
    ON s.league_id = n.league_id AND s.home_team = n.home_code AND s.away_team = n.away_code
  WHERE s.game_date = CAST(n.commence_time AS DATE)
     OR s.game_date = CAST(n.commence_time AS DATE) - INTERVAL 1 DAY
)
SELECT league_id, odds_game_id, min(game_id) AS game_id, min(commence_time) AS commence_time
FROM cand GROUP BY league_id, odds_game_id HAVING count(*) = 1
