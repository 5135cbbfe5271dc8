-- First to last pre-kickoff home price per bookmaker quoted at least twice.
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
), booked AS (
  SELECT *, unnest(bookmakers) AS b, generate_subscripts(bookmakers, 1) AS bpos FROM firsts
), prices AS (
  SELECT poll_id, league_id, polled_at, odds_game_id, commence_time, home_team, away_team,
    b.key AS bookmaker,
    list_filter(b.markets[1].outcomes, lambda o: o.name = home_team)[1].price AS home_price,
    list_filter(b.markets[1].outcomes, lambda o: o.name = away_team)[1].price AS away_price
  FROM booked
  WHERE b.key IS NOT NULL AND list_position(list_transform(bookmakers, lambda x: x.key), b.key) = bpos
), closing AS (
  SELECT * FROM prices WHERE polled_at < commence_time
  QUALIFY row_number() OVER (PARTITION BY league_id, odds_game_id, bookmaker
                             ORDER BY polled_at DESC, poll_id DESC) = 1
)
, pre AS (SELECT * FROM prices WHERE polled_at < commence_time AND home_price > 0)
SELECT league_id, odds_game_id, bookmaker, count(DISTINCT poll_id)::BIGINT AS polls,
  arg_min(home_price, (polled_at, -poll_id)) AS opening_price,
  arg_max(home_price, (polled_at, poll_id)) AS closing_price,
  1.0 / arg_max(home_price, (polled_at, poll_id)) - 1.0 / arg_min(home_price, (polled_at, -poll_id)) AS move
FROM pre GROUP BY league_id, odds_game_id, bookmaker HAVING count(DISTINCT poll_id) >= 2
