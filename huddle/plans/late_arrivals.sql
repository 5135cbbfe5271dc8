-- Games with rows landing at least three days after game day (UTC midnight).
WITH d AS (SELECT DISTINCT * FROM plays)
SELECT league_id, game_id, min(game_date) AS game_date,
       sum(CASE WHEN ingested_at >= CAST(game_date + INTERVAL 3 DAY AS TIMESTAMP)
                THEN 1 ELSE 0 END)::BIGINT AS late_rows,
       min(ingested_at) AS first_landing, max(ingested_at) AS last_landing
FROM d GROUP BY league_id, game_id
HAVING sum(CASE WHEN ingested_at >= CAST(game_date + INTERVAL 3 DAY AS TIMESTAMP)
                THEN 1 ELSE 0 END) > 0
