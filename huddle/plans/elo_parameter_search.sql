-- Log loss of the Elo forecast for every (k, home advantage) of the grid; the best is flagged.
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
)
, grid AS (
  SELECT k, h FROM (VALUES (10), (15), (20), (25), (30), (40)) ks(k),
                   (VALUES (0), (25), (50), (65), (80), (100)) hs(h)
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY game_date, game_id) AS rn
  FROM summary
), fold AS (
  SELECT league_id, k, h, 0::BIGINT AS rn, MAP([]::VARCHAR[], []::DOUBLE[]) AS r, NULL::DOUBLE AS loss
  FROM (SELECT DISTINCT league_id FROM summary), grid
  UNION ALL
  SELECT league_id, k, h, rn,
    map_concat(map_concat(r, MAP([home_team], [hr + k * (y - e)])), MAP([away_team], [ar - k * (y - e)])),
    -(y * ln(least(greatest(e, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(e, 1e-7), 1 - 1e-7)))
  FROM (
    SELECT f.league_id, f.k, f.h, g.rn, f.r, g.home_team, g.away_team, g.home_win::DOUBLE AS y, s.hr, s.ar,
      1.0 / (1.0 + pow(10.0, (s.ar - (s.hr + f.h)) / 400.0)) AS e
    FROM fold f JOIN ordered g ON g.league_id = f.league_id AND g.rn = f.rn + 1,
    LATERAL (SELECT coalesce(f.r[g.home_team], 1500.0) AS hr, coalesce(f.r[g.away_team], 1500.0) AS ar) s
  )
), totals AS (
  SELECT k::INTEGER AS k, h::INTEGER AS home_adv, count(*)::BIGINT AS games, avg(loss) AS log_loss
  FROM fold WHERE rn > 0 GROUP BY k, h
)
SELECT k, home_adv, games, log_loss,
  row_number() OVER (ORDER BY log_loss, k, home_adv) = 1 AS best
FROM totals
