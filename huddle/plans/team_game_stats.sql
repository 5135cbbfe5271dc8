-- Offensive statistics per team and regular-season game.
WITH reg AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
     AND season_type = 'REG'
), stats AS (
  SELECT league_id, game_id, posteam AS team,
         sum(CASE WHEN coalesce(play_type <> 'no_play', false) THEN 1 ELSE 0 END)::BIGINT AS plays,
         sum(CASE WHEN coalesce(interception, 0) <> 0 OR coalesce(fumble_lost, 0) <> 0
                  THEN 1 ELSE 0 END)::BIGINT AS turnovers,
         coalesce(sum(pass_attempt), 0)::BIGINT AS pass_attempts,
         coalesce(sum(rush_attempt), 0)::BIGINT AS rush_attempts,
         avg(epa) AS epa_per_play, avg(yards_gained) AS yards_per_play,
         avg(CASE WHEN coalesce(epa > 0, false) THEN 1.0 ELSE 0.0 END) AS success_rate
  FROM reg WHERE posteam IS NOT NULL GROUP BY league_id, game_id, posteam
)
SELECT * FROM stats
