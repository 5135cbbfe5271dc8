-- Per league: delivered rows, repeats, corrected plays, and missing fields of current plays.
WITH per_play AS (
  SELECT league_id, game_id, play_id, count(*) AS n_rows,
         count(DISTINCT ingested_at) AS versions
  FROM plays GROUP BY league_id, game_id, play_id
), cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
), per_game AS (
  SELECT league_id, game_id,
         min(home_score) AS h_min, max(home_score) AS h_max,
         min(away_score) AS a_min, max(away_score) AS a_max
  FROM cur GROUP BY league_id, game_id
), landed AS (
  SELECT league_id, sum(n_rows)::BIGINT AS rows,
         sum(n_rows - versions)::BIGINT AS repeated_rows,
         sum(CASE WHEN versions > 1 THEN 1 ELSE 0 END)::BIGINT AS corrected_plays
  FROM per_play GROUP BY league_id
), current AS (
  SELECT league_id, count(*)::BIGINT AS plays,
         sum(CASE WHEN posteam IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_posteam,
         sum(CASE WHEN epa IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_epa,
         sum(CASE WHEN game_seconds_remaining IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_clock
  FROM cur GROUP BY league_id
), games AS (
  SELECT league_id, count(*)::BIGINT AS games,
         sum(CASE WHEN h_min IS NULL OR a_min IS NULL OR h_min <> h_max OR a_min <> a_max
                  THEN 1 ELSE 0 END)::BIGINT AS inconsistent_score_games
  FROM per_game GROUP BY league_id
)
SELECT l.league_id, l.rows, l.repeated_rows, l.corrected_plays, c.plays, c.null_posteam,
       c.null_epa, c.null_clock, g.games, g.inconsistent_score_games
FROM landed l JOIN current c USING (league_id) JOIN games g USING (league_id)
