-- Current plays of the default backfill seasons 2024 and 2025.
SELECT * FROM plays
WHERE season IN (2024, 2025)
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
