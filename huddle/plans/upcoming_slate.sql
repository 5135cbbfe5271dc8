-- Games kicking off two or more days after the league's last played date, freshest poll each.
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
), flat AS (
  SELECT poll_id, league_id, polled_at, odds_game_id, commence_time, home_team, away_team,
    list_filter(bookmakers[1].markets[1].outcomes, lambda o: o.name = home_team)[1].price AS home_decimal_odds,
    list_filter(bookmakers[1].markets[1].outcomes, lambda o: o.name = away_team)[1].price AS away_decimal_odds
  FROM firsts
), codes AS (
  SELECT league_id, full_name, CASE WHEN count(DISTINCT team_code) = 1 THEN min(team_code) END AS code
  FROM teams GROUP BY league_id, full_name
)
, cur AS (
  SELECT league_id, game_date FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
), last AS (SELECT league_id, max(game_date) AS last_date FROM cur GROUP BY league_id)
, slate AS (
  SELECT f.* FROM flat f JOIN last l USING (league_id)
  WHERE f.commence_time >= CAST(l.last_date + INTERVAL 2 DAY AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY f.league_id, f.odds_game_id
                             ORDER BY f.polled_at DESC, f.poll_id DESC) = 1
)
SELECT s.league_id, s.odds_game_id, s.commence_time, s.home_team, s.away_team,
  h.code AS home_team_abbr, a.code AS away_team_abbr, s.home_decimal_odds, s.away_decimal_odds,
  s.polled_at
FROM slate s
LEFT JOIN codes h ON h.league_id = s.league_id AND h.full_name = s.home_team
LEFT JOIN codes a ON a.league_id = s.league_id AND a.full_name = s.away_team
