-- Latest landed version of every play.
SELECT * FROM plays
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
