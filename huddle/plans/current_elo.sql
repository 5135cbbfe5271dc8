-- Each team's rating after its last regular-season game.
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
SELECT s.league_id, s.team, count(*)::BIGINT AS games, any_value(r.elo) AS elo,
  max(s.game_date) AS last_game_date
FROM sides s JOIN ratings r USING (league_id, team)
GROUP BY s.league_id, s.team
