-- Seven model inputs per upcoming game from both teams' snapshots, training defaults otherwise.
WITH RECURSIVE reg AS (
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
), wide AS (
  SELECT s.*,
         h.plays AS home_plays, h.turnovers AS home_turnovers, h.pass_attempts AS home_pass_attempts,
         h.rush_attempts AS home_rush_attempts, h.epa_per_play AS home_epa_per_play,
         h.yards_per_play AS home_yards_per_play, h.success_rate AS home_success_rate,
         a.plays AS away_plays, a.turnovers AS away_turnovers, a.pass_attempts AS away_pass_attempts,
         a.rush_attempts AS away_rush_attempts, a.epa_per_play AS away_epa_per_play,
         a.yards_per_play AS away_yards_per_play, a.success_rate AS away_success_rate
  FROM summary s
  LEFT JOIN stats h ON h.game_id = s.game_id AND h.team = s.home_team
  LEFT JOIN stats a ON a.game_id = s.game_id AND a.team = s.away_team
), long AS (
  SELECT league_id, game_id, home_team AS team, 'home' AS side, game_date,
         home_epa_per_play AS epa_per_play, home_success_rate AS success_rate, home_turnovers AS turnovers
  FROM wide
  UNION ALL
  SELECT league_id, game_id, away_team AS team, 'away' AS side, game_date,
         away_epa_per_play, away_success_rate, away_turnovers
  FROM wide
), long_rn AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY game_date, game_id) AS rn
  FROM long
), ew AS (
  SELECT league_id, team, 0::BIGINT AS rn, NULL::DOUBLE AS m_epa_3, 0 AS g_epa_3, NULL::DOUBLE AS m_epa_7, 0 AS g_epa_7, NULL::DOUBLE AS m_success_3, 0 AS g_success_3, NULL::DOUBLE AS m_success_7, 0 AS g_success_7, NULL::DOUBLE AS m_turnovers_3, 0 AS g_turnovers_3, NULL::DOUBLE AS m_turnovers_7, 0 AS g_turnovers_7
  FROM (SELECT DISTINCT league_id, team FROM long)
  UNION ALL
  SELECT e.league_id, e.team, e.rn + 1, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL THEN e.m_epa_3 WHEN e.m_epa_3 IS NULL THEN CAST(l.epa_per_play AS DOUBLE) ELSE (pow(0.5, e.g_epa_3 + 1) * e.m_epa_3 + 0.5 * CAST(l.epa_per_play AS DOUBLE)) / (pow(0.5, e.g_epa_3 + 1) + 0.5) END, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL AND e.m_epa_3 IS NOT NULL THEN e.g_epa_3 + 1 ELSE 0 END, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL THEN e.m_epa_7 WHEN e.m_epa_7 IS NULL THEN CAST(l.epa_per_play AS DOUBLE) ELSE (pow(0.75, e.g_epa_7 + 1) * e.m_epa_7 + 0.25 * CAST(l.epa_per_play AS DOUBLE)) / (pow(0.75, e.g_epa_7 + 1) + 0.25) END, CASE WHEN CAST(l.epa_per_play AS DOUBLE) IS NULL AND e.m_epa_7 IS NOT NULL THEN e.g_epa_7 + 1 ELSE 0 END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL THEN e.m_success_3 WHEN e.m_success_3 IS NULL THEN CAST(l.success_rate AS DOUBLE) ELSE (pow(0.5, e.g_success_3 + 1) * e.m_success_3 + 0.5 * CAST(l.success_rate AS DOUBLE)) / (pow(0.5, e.g_success_3 + 1) + 0.5) END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL AND e.m_success_3 IS NOT NULL THEN e.g_success_3 + 1 ELSE 0 END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL THEN e.m_success_7 WHEN e.m_success_7 IS NULL THEN CAST(l.success_rate AS DOUBLE) ELSE (pow(0.75, e.g_success_7 + 1) * e.m_success_7 + 0.25 * CAST(l.success_rate AS DOUBLE)) / (pow(0.75, e.g_success_7 + 1) + 0.25) END, CASE WHEN CAST(l.success_rate AS DOUBLE) IS NULL AND e.m_success_7 IS NOT NULL THEN e.g_success_7 + 1 ELSE 0 END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL THEN e.m_turnovers_3 WHEN e.m_turnovers_3 IS NULL THEN CAST(l.turnovers AS DOUBLE) ELSE (pow(0.5, e.g_turnovers_3 + 1) * e.m_turnovers_3 + 0.5 * CAST(l.turnovers AS DOUBLE)) / (pow(0.5, e.g_turnovers_3 + 1) + 0.5) END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL AND e.m_turnovers_3 IS NOT NULL THEN e.g_turnovers_3 + 1 ELSE 0 END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL THEN e.m_turnovers_7 WHEN e.m_turnovers_7 IS NULL THEN CAST(l.turnovers AS DOUBLE) ELSE (pow(0.75, e.g_turnovers_7 + 1) * e.m_turnovers_7 + 0.25 * CAST(l.turnovers AS DOUBLE)) / (pow(0.75, e.g_turnovers_7 + 1) + 0.25) END, CASE WHEN CAST(l.turnovers AS DOUBLE) IS NULL AND e.m_turnovers_7 IS NOT NULL THEN e.g_turnovers_7 + 1 ELSE 0 END
  FROM ew e JOIN long_rn l ON l.league_id = e.league_id AND l.team = e.team AND l.rn = e.rn + 1
)
, form AS (
SELECT l.league_id, l.game_id, l.team, l.game_date,
  avg(l.epa_per_play) OVER w AS rolling_epa,
  avg(l.success_rate) OVER w AS rolling_success,
  avg(l.turnovers) OVER w AS rolling_turnovers,
  e.m_epa_3 AS ewma_epa_3, e.m_epa_7 AS ewma_epa_7, e.m_success_3 AS ewma_success_3, e.m_success_7 AS ewma_success_7, e.m_turnovers_3 AS ewma_turnovers_3, e.m_turnovers_7 AS ewma_turnovers_7,
  coalesce(datediff('day', lag(l.game_date) OVER (PARTITION BY l.league_id, l.team
           ORDER BY l.game_date, l.game_id), l.game_date), 7)::INTEGER AS days_since_last
FROM long_rn l JOIN ew e ON e.league_id = l.league_id AND e.team = l.team AND e.rn = l.rn - 1
WINDOW w AS (PARTITION BY l.league_id, l.team ORDER BY l.game_date, l.game_id
             ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY game_date, game_id) AS rn
  FROM summary
), elo AS (
  SELECT league_id, 0::BIGINT AS rn, MAP([]::VARCHAR[], []::DOUBLE[]) AS r,
    NULL::VARCHAR AS game_id, NULL::DOUBLE AS h, NULL::DOUBLE AS a
  FROM (SELECT DISTINCT league_id FROM summary)
  UNION ALL
  SELECT league_id, rn, map_concat(map_concat(r, MAP([home_team], [h + d])), MAP([away_team], [a - d])),
    game_id, h, a
  FROM (
    SELECT e.league_id, g.rn, e.r, g.game_id, g.home_team, g.away_team, s.h, s.a,
      20.0 * (g.home_win - 1.0 / (1.0 + pow(10.0, (s.a - (s.h + 65.0)) / 400.0))) AS d
    FROM elo e JOIN ordered g ON g.league_id = e.league_id AND g.rn = e.rn + 1,
    LATERAL (SELECT coalesce(e.r[g.home_team], 1500.0) AS h,
                    coalesce(e.r[g.away_team], 1500.0) AS a) s
  )
)
, ratings AS (SELECT game_id, h AS home_elo_pre, a AS away_elo_pre FROM elo WHERE rn > 0)
, wide_f AS (
  SELECT s.*, fh.rolling_epa AS home_rolling_epa, fh.rolling_success AS home_rolling_success, fh.rolling_turnovers AS home_rolling_turnovers, fh.ewma_epa_3 AS home_ewma_epa_3, fh.ewma_epa_7 AS home_ewma_epa_7, fh.ewma_success_3 AS home_ewma_success_3, fh.ewma_success_7 AS home_ewma_success_7, fh.ewma_turnovers_3 AS home_ewma_turnovers_3, fh.ewma_turnovers_7 AS home_ewma_turnovers_7, fh.days_since_last AS home_days_rest, r.home_elo_pre, fa.rolling_epa AS away_rolling_epa, fa.rolling_success AS away_rolling_success, fa.rolling_turnovers AS away_rolling_turnovers, fa.ewma_epa_3 AS away_ewma_epa_3, fa.ewma_epa_7 AS away_ewma_epa_7, fa.ewma_success_3 AS away_ewma_success_3, fa.ewma_success_7 AS away_ewma_success_7, fa.ewma_turnovers_3 AS away_ewma_turnovers_3, fa.ewma_turnovers_7 AS away_ewma_turnovers_7, fa.days_since_last AS away_days_rest, r.away_elo_pre
  FROM summary s
  LEFT JOIN form fh ON fh.game_id = s.game_id AND fh.team = s.home_team
  LEFT JOIN form fa ON fa.game_id = s.game_id AND fa.team = s.away_team
  LEFT JOIN ratings r ON r.game_id = s.game_id
), feats AS (
  SELECT *,
    home_rolling_epa - away_rolling_epa AS epa_diff,
    home_rolling_success - away_rolling_success AS success_diff,
    away_rolling_turnovers - home_rolling_turnovers AS turnover_diff,
    home_elo_pre - away_elo_pre AS elo_diff,
    coalesce(home_ewma_epa_3, 0) - coalesce(away_ewma_epa_3, 0) AS epa_diff_ewm_3,
    coalesce(home_ewma_epa_7, 0) - coalesce(away_ewma_epa_7, 0) AS epa_diff_ewm_7,
    coalesce(home_ewma_success_3, 0) - coalesce(away_ewma_success_3, 0) AS success_diff_ewm_3,
    coalesce(away_ewma_turnovers_3, 0) - coalesce(home_ewma_turnovers_3, 0) AS turnover_diff_ewm_3,
    (coalesce(home_days_rest, 7) - coalesce(away_days_rest, 7))::INTEGER AS rest_diff
  FROM wide_f
), hist AS (
  SELECT league_id, game_id, game_date, home_team AS team, home_rolling_epa AS rolling_epa,
    home_rolling_success AS rolling_success, home_rolling_turnovers AS rolling_turnovers,
    home_ewma_epa_3 AS ewma_epa_3, home_ewma_epa_7 AS ewma_epa_7, home_elo_pre AS elo_pre,
    home_days_rest AS days_rest FROM feats
  UNION ALL
  SELECT league_id, game_id, game_date, away_team, away_rolling_epa, away_rolling_success,
    away_rolling_turnovers, away_ewma_epa_3, away_ewma_epa_7, away_elo_pre, away_days_rest FROM feats
), hist_rn AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY game_date DESC, game_id DESC) AS rn
  FROM hist
), snapshot AS (
  SELECT league_id, team, count(*)::BIGINT AS games, max(game_date) AS last_game_date,
    avg(CASE WHEN rn <= 3 THEN rolling_epa END) AS epa,
    avg(CASE WHEN rn <= 3 THEN rolling_success END) AS success,
    avg(CASE WHEN rn <= 3 THEN rolling_turnovers END) AS turnovers,
    avg(CASE WHEN rn <= 3 THEN ewma_epa_3 END) AS ewma_epa_3,
    avg(CASE WHEN rn <= 3 THEN ewma_epa_7 END) AS ewma_epa_7,
    coalesce(nullif(max(CASE WHEN rn = 1 THEN elo_pre END), 0), 1500.0) AS elo,
    coalesce(nullif(max(CASE WHEN rn = 1 THEN days_rest END), 0), 7)::INTEGER AS rest
  FROM hist_rn GROUP BY league_id, team
)
, polls AS (
  SELECT DISTINCT * FROM odds_feed
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
), parsed AS (
  SELECT poll_id, league_id, polled_at,
    from_json(body, '[{"id":"VARCHAR","commence_time":"VARCHAR","home_team":"VARCHAR","away_team":"VARCHAR","bookmakers":[{"key":"VARCHAR","markets":[{"key":"VARCHAR","outcomes":[{"name":"VARCHAR","price":"DOUBLE"}]}]}]}]') AS g
  FROM polls
), elems AS (
  SELECT poll_id, league_id, polled_at, g, unnest(g) AS e, generate_subscripts(g, 1) AS pos
  FROM parsed
), firsts AS (
  SELECT poll_id, league_id, polled_at, e.id AS odds_game_id,
    try_strptime(e.commence_time, '%Y-%m-%dT%H:%M:%SZ') AS commence_time,
    e.home_team AS home_team, e.away_team AS away_team, e.bookmakers AS bookmakers
  FROM elems
  WHERE e.id IS NOT NULL AND list_position(list_transform(g, lambda x: x.id), e.id) = pos
), flat AS (
  SELECT poll_id, league_id, polled_at, odds_game_id, commence_time, home_team, away_team,
    list_filter(bookmakers[1].markets[1].outcomes, lambda o: o.name = home_team)[1].price AS home_decimal_odds,
    list_filter(bookmakers[1].markets[1].outcomes, lambda o: o.name = away_team)[1].price AS away_decimal_odds
  FROM firsts
), codes AS (
  SELECT league_id, full_name, CASE WHEN count(DISTINCT team_code) = 1 THEN min(team_code) END AS code
  FROM teams GROUP BY league_id, full_name
)
, cur AS (
  SELECT league_id, game_date FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
), last AS (SELECT league_id, max(game_date) AS last_date FROM cur GROUP BY league_id)
, slate AS (
  SELECT f.* FROM flat f JOIN last l USING (league_id)
  WHERE f.commence_time >= CAST(l.last_date + INTERVAL 2 DAY AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY f.league_id, f.odds_game_id
                             ORDER BY f.polled_at DESC, f.poll_id DESC) = 1
)
, slate_rows AS (
SELECT s.league_id, s.odds_game_id, s.commence_time, s.home_team, s.away_team,
  h.code AS home_team_abbr, a.code AS away_team_abbr, s.home_decimal_odds, s.away_decimal_odds,
  s.polled_at
FROM slate s
LEFT JOIN codes h ON h.league_id = s.league_id AND h.full_name = s.home_team
LEFT JOIN codes a ON a.league_id = s.league_id AND a.full_name = s.away_team
)
, joined AS (
  SELECT s.league_id, s.odds_game_id,
    h.team IS NOT NULL AS home_has_history, a.team IS NOT NULL AS away_has_history,
    CASE WHEN h.team IS NULL THEN 0.0 ELSE h.epa END AS h_epa, CASE WHEN a.team IS NULL THEN 0.0 ELSE a.epa END AS a_epa,
    CASE WHEN h.team IS NULL THEN 0.0 ELSE h.success END AS h_suc, CASE WHEN a.team IS NULL THEN 0.0 ELSE a.success END AS a_suc,
    CASE WHEN h.team IS NULL THEN 0.0 ELSE h.turnovers END AS h_tov, CASE WHEN a.team IS NULL THEN 0.0 ELSE a.turnovers END AS a_tov,
    CASE WHEN h.team IS NULL THEN 1500.0 ELSE h.elo END AS h_elo, CASE WHEN a.team IS NULL THEN 1500.0 ELSE a.elo END AS a_elo,
    coalesce(CASE WHEN h.team IS NULL THEN 0.0 ELSE h.ewma_epa_3 END, 0.0) AS h3,
    coalesce(CASE WHEN a.team IS NULL THEN 0.0 ELSE a.ewma_epa_3 END, 0.0) AS a3,
    coalesce(CASE WHEN h.team IS NULL THEN 0.0 ELSE h.ewma_epa_7 END, 0.0) AS h7,
    coalesce(CASE WHEN a.team IS NULL THEN 0.0 ELSE a.ewma_epa_7 END, 0.0) AS a7,
    CASE WHEN h.team IS NULL THEN 7 ELSE h.rest END AS h_rest, CASE WHEN a.team IS NULL THEN 7 ELSE a.rest END AS a_rest
  FROM slate_rows s
  LEFT JOIN snapshot h ON h.league_id = s.league_id AND h.team = s.home_team_abbr
  LEFT JOIN snapshot a ON a.league_id = s.league_id AND a.team = s.away_team_abbr
)
SELECT league_id, odds_game_id,
  [coalesce(h_epa - a_epa, 0.0), coalesce(h_suc - a_suc, 0.0), coalesce(a_tov - h_tov, 0.0), coalesce(h_elo - a_elo, 0.0),
   coalesce(h3 - a3, 0.0), coalesce(h7 - a7, 0.0), coalesce(CAST(h_rest - a_rest AS DOUBLE), 0.0)] AS features,
  home_has_history, away_has_history
FROM joined
