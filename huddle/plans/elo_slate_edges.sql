-- Current Elo forecast of each upcoming game against the market's implied probability.
WITH RECURSIVE reg AS (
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
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY game_date, game_id) AS rn
  FROM summary
), elo AS (
  SELECT league_id, 0::BIGINT AS rn, MAP([]::VARCHAR[], []::DOUBLE[]) AS r,
    NULL::VARCHAR AS game_id, NULL::DOUBLE AS h, NULL::DOUBLE AS a
  FROM (SELECT DISTINCT league_id FROM summary)
  UNION ALL
  SELECT league_id, rn, map_concat(map_concat(r, MAP([home_team], [h + d])), MAP([away_team], [a - d])),
    game_id, h, a
  FROM (
    SELECT e.league_id, g.rn, e.r, g.game_id, g.home_team, g.away_team, s.h, s.a,
      20.0 * (g.home_win - 1.0 / (1.0 + pow(10.0, (s.a - (s.h + 65.0)) / 400.0))) AS d
    FROM elo e JOIN ordered g ON g.league_id = e.league_id AND g.rn = e.rn + 1,
    LATERAL (SELECT coalesce(e.r[g.home_team], 1500.0) AS h,
                    coalesce(e.r[g.away_team], 1500.0) AS a) s
  )
)
, final AS (
  SELECT league_id, r FROM elo
  QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY rn DESC) = 1
), ratings AS (
  SELECT league_id, unnest(map_keys(r)) AS team, unnest(map_values(r)) AS elo FROM final
), sides AS (
  SELECT league_id, home_team AS team, game_date FROM summary
  UNION ALL
  SELECT league_id, away_team, game_date FROM summary
)
, elo_now AS (
SELECT s.league_id, s.team, count(*)::BIGINT AS games, any_value(r.elo) AS elo,
  max(s.game_date) AS last_game_date
FROM sides s JOIN ratings r USING (league_id, team)
GROUP BY s.league_id, s.team
), polls AS (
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
, slate_rows AS (
SELECT s.league_id, s.odds_game_id, s.commence_time, s.home_team, s.away_team,
  h.code AS home_team_abbr, a.code AS away_team_abbr, s.home_decimal_odds, s.away_decimal_odds,
  s.polled_at
FROM slate s
LEFT JOIN codes h ON h.league_id = s.league_id AND h.full_name = s.home_team
LEFT JOIN codes a ON a.league_id = s.league_id AND a.full_name = s.away_team
)
, j AS (
  SELECT s.league_id, s.odds_game_id, s.home_decimal_odds, s.away_decimal_odds,
    1.0 / (1.0 + pow(10.0, (coalesce(a.elo, 1500.0) - (coalesce(h.elo, 1500.0) + 65.0)) / 400.0)) AS p
  FROM slate_rows s
  LEFT JOIN elo_now h ON h.league_id = s.league_id AND h.team = s.home_team_abbr
  LEFT JOIN elo_now a ON a.league_id = s.league_id AND a.team = s.away_team_abbr
)
SELECT league_id, odds_game_id, p AS home_elo_prob, 1.0 - p AS away_elo_prob,
  p - CASE WHEN home_decimal_odds > 0 THEN 1.0 / home_decimal_odds END AS home_edge,
  (1.0 - p) - CASE WHEN away_decimal_odds > 0 THEN 1.0 / away_decimal_odds END AS away_edge
FROM j
