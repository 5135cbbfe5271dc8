-- First bookmaker's first-market prices per poll and game, exact name match.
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
SELECT poll_id, league_id, odds_game_id, commence_time, home_team, away_team,
  list_filter(bookmakers[1].markets[1].outcomes, lambda o: o.name = home_team)[1].price AS home_decimal_odds,
  list_filter(bookmakers[1].markets[1].outcomes, lambda o: o.name = away_team)[1].price AS away_decimal_odds
FROM firsts
