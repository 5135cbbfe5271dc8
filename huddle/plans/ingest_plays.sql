-- Distinct delivered rows that pass validation.
SELECT DISTINCT * FROM plays
WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND league_id IS NOT NULL
  AND season IS NOT NULL AND season_type IS NOT NULL AND game_date IS NOT NULL
  AND home_team IS NOT NULL AND away_team IS NOT NULL AND ingested_at IS NOT NULL
  AND season_type IN ('PRE', 'REG', 'POST')
  AND (play_type IS NULL OR play_type IN ('pass', 'run', 'punt', 'field_goal', 'kickoff',
                                          'extra_point', 'no_play', 'qb_kneel', 'qb_spike'))
  AND (pass_attempt IS NULL OR pass_attempt IN (0, 1))
  AND (rush_attempt IS NULL OR rush_attempt IN (0, 1))
  AND (interception IS NULL OR interception IN (0, 1))
  AND (fumble_lost IS NULL OR fumble_lost IN (0, 1))
