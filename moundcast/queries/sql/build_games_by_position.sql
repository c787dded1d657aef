-- Every schedule row with each odds row whose position in its sheet gives it the same start.
WITH sheet AS (SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY src_row) AS n FROM timed_schedule),
quoted AS (SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY src_row) AS n FROM betting_odds),
placed AS (SELECT quoted.*, sheet.date_start FROM quoted LEFT JOIN sheet USING (league_id, season, n))
SELECT s.date_start, s.league_id, s.season, s.src_row, o.src_row AS odds_row, s.start_time, s.away, s.away_score,
    s.home, s.home_score, s.status, s.away_starter, s.home_starter, coalesce(s.save, 'No Save') AS save, s.notes,
    o.ou_line, o.over_odds, o.under_odds, o.away_ml, o.home_ml, o.home_rl_spread, o.rl_away, o.rl_home
FROM sheet s
LEFT JOIN placed o ON s.league_id = o.league_id AND s.season = o.season
    AND s.date_start IS NOT DISTINCT FROM o.date_start
