-- Five best offenses per league season by EPA per play (at least 100 plays with EPA).
WITH reg AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
     AND season_type = 'REG'
)
, teams AS (
  SELECT league_id, season, posteam AS team, avg(epa) AS epa_per_play, count(*)::BIGINT AS plays
  FROM reg WHERE posteam IS NOT NULL AND epa IS NOT NULL
  GROUP BY league_id, season, posteam HAVING count(*) >= 100
)
SELECT league_id, season, rank::INTEGER AS rank, team, epa_per_play, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY epa_per_play DESC, team) AS rank
  FROM teams) WHERE rank <= 5
