-- Current result streak and longest winning streak per team, from runs of equal
-- results in game order (a game without a score breaks runs and is no result).
WITH reg AS (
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
, results AS (
  SELECT league_id, home_team AS team, game_date, game_id,
    CASE WHEN home_score > away_score THEN 'W' WHEN home_score < away_score THEN 'L'
         WHEN home_score = away_score THEN 'T' END AS r
  FROM summary
  UNION ALL
  SELECT league_id, away_team, game_date, game_id,
    CASE WHEN away_score > home_score THEN 'W' WHEN away_score < home_score THEN 'L'
         WHEN away_score = home_score THEN 'T' END
  FROM summary
), flagged AS (
  SELECT *, CASE WHEN r IS NOT NULL AND r IS NOT DISTINCT FROM
                      lag(r) OVER (PARTITION BY league_id, team ORDER BY game_date, game_id)
                 THEN 0 ELSE 1 END AS brk
  FROM results
), grouped AS (
  SELECT *, sum(brk) OVER (PARTITION BY league_id, team ORDER BY game_date, game_id
                           ROWS UNBOUNDED PRECEDING) AS grp
  FROM flagged
), runs AS (
  SELECT league_id, team, grp, any_value(r) AS r, count(*) AS n
  FROM grouped GROUP BY league_id, team, grp
), last_runs AS (
  SELECT r.league_id, r.team, r.r, r.n FROM runs r
  JOIN (SELECT league_id, team, max(grp) AS grp FROM runs GROUP BY league_id, team) m
    USING (league_id, team, grp)
), longest AS (
  SELECT league_id, team, max(n) AS longest_win FROM runs WHERE r = 'W' GROUP BY league_id, team
)
SELECT l.league_id, l.team, l.r AS current_type,
  (CASE WHEN l.r IS NULL THEN 0 ELSE l.n END)::INTEGER AS current_length,
  coalesce(g.longest_win, 0)::INTEGER AS longest_win
FROM last_runs l LEFT JOIN longest g USING (league_id, team)
