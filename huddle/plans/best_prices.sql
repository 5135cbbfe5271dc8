-- At each start of a quote before kickoff, the best prices among each bookmaker's latest quote.
WITH polls AS (
  SELECT DISTINCT * FROM odds_feed
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
), parsed AS (
  SELECT poll_id, league_id, polled_at,
    from_json(body, '[{"id":"VARCHAR","commence_time":"VARCHAR","home_team":"VARCHAR","away_team":"VARCHAR","bookmakers":[{"key":"VARCHAR","last_update":"VARCHAR","markets":[{"key":"VARCHAR","outcomes":[{"name":"VARCHAR","price":"DOUBLE"}]}]}]}]') AS g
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
  SELECT poll_id, league_id, polled_at, odds_game_id, commence_time, b.key AS bookmaker,
    coalesce(try_strptime(b.last_update, '%Y-%m-%dT%H:%M:%SZ'), polled_at) AS quoted_at,
    list_filter(b.markets[1].outcomes, lambda o: o.name = home_team)[1].price AS home_price,
    list_filter(b.markets[1].outcomes, lambda o: o.name = away_team)[1].price AS away_price
  FROM booked
  WHERE b.key IS NOT NULL AND list_position(list_transform(bookmakers, lambda x: x.key), b.key) = bpos
    AND len(b.markets[1].outcomes) > 0
), quotes AS (
  SELECT * FROM prices WHERE quoted_at < commence_time
  QUALIFY row_number() OVER (PARTITION BY league_id, odds_game_id, bookmaker, quoted_at
                             ORDER BY polled_at DESC, poll_id DESC) = 1
), spans AS (
  SELECT *, lead(quoted_at) OVER (PARTITION BY league_id, odds_game_id, bookmaker ORDER BY quoted_at) AS until
  FROM quotes
), moments AS (
  SELECT DISTINCT league_id, odds_game_id, quoted_at FROM quotes
), best AS (
  SELECT m.league_id, m.odds_game_id, m.quoted_at, count(*) AS books,
    max(home_price) FILTER (WHERE home_price > 0) AS best_home_price,
    max(away_price) FILTER (WHERE away_price > 0) AS best_away_price
  FROM moments m JOIN spans s ON m.league_id = s.league_id AND m.odds_game_id = s.odds_game_id
    AND s.quoted_at <= m.quoted_at AND (s.until IS NULL OR m.quoted_at < s.until)
  GROUP BY ALL
)
SELECT *, 1.0 / best_home_price + 1.0 / best_away_price AS total_implied FROM best
