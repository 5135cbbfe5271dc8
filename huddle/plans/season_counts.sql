-- Current plays (latest landing per play) counted per season.
WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
)
SELECT season, count(*)::BIGINT AS plays FROM cur GROUP BY season
