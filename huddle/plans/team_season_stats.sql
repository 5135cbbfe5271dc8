-- Standings and offensive efficiency per team season.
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
  SELECT league_id, season, home_team AS team, home_score AS pf, away_score AS pa FROM summary
  UNION ALL
  SELECT league_id, season, away_team, away_score, home_score FROM summary
), standings AS (
  SELECT league_id, season, team, count(*)::BIGINT AS games,
    coalesce(sum(CASE WHEN pf > pa THEN 1 ELSE 0 END), 0)::BIGINT AS wins,
    coalesce(sum(CASE WHEN pf < pa THEN 1 ELSE 0 END), 0)::BIGINT AS losses,
    coalesce(sum(CASE WHEN pf = pa THEN 1 ELSE 0 END), 0)::BIGINT AS ties,
    coalesce(sum(pf), 0)::BIGINT AS points_for, coalesce(sum(pa), 0)::BIGINT AS points_against
  FROM results GROUP BY league_id, season, team
), offence AS (
  SELECT league_id, season, posteam AS team, avg(epa) AS epa_per_play,
    avg(CASE WHEN coalesce(epa > 0, false) THEN 1.0 ELSE 0.0 END) AS success_rate,
    sum(CASE WHEN coalesce(play_type <> 'no_play', false) THEN 1 ELSE 0 END)::BIGINT AS plays
  FROM reg WHERE posteam IS NOT NULL GROUP BY league_id, season, posteam
)
SELECT s.*, o.epa_per_play, o.success_rate, coalesce(o.plays, 0)::BIGINT AS plays
FROM standings s LEFT JOIN offence o USING (league_id, season, team)
