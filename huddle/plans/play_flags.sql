-- Regular-season possession plays with real-play, turnover and success flags.
WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
)
SELECT game_id, play_id, league_id, posteam,
       coalesce(play_type <> 'no_play', false) AS is_play,
       (coalesce(interception, 0) <> 0 OR coalesce(fumble_lost, 0) <> 0) AS turnover,
       coalesce(epa > 0, false) AS success
FROM cur WHERE season_type = 'REG' AND posteam IS NOT NULL
