-- Every quoted price in US moneyline text, halves to even.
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
, books AS (
  SELECT *, unnest(bookmakers) AS b, generate_subscripts(bookmakers, 1) - 1 AS book_pos FROM firsts
), markets AS (
  SELECT *, unnest(b.markets) AS m FROM books
), outcomes AS (
  SELECT *, unnest(m.outcomes) AS o, generate_subscripts(m.outcomes, 1) - 1 AS outcome_pos FROM markets
)
SELECT poll_id, odds_game_id, book_pos::INTEGER AS book_pos, m.key AS market,
  outcome_pos::INTEGER AS outcome_pos, o.price AS price,
  CASE WHEN o.price >= 2 THEN '+' || CAST(CAST(round_even((o.price - 1) * 100, 0) AS BIGINT) AS VARCHAR)
       WHEN o.price > 1 THEN '-' || CAST(CAST(round_even(100 / (o.price - 1), 0) AS BIGINT) AS VARCHAR)
  END AS us_odds
FROM outcomes
