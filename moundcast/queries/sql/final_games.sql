-- The first final row of every game, with its first odds row.
WITH games AS (
    SELECT * FROM timed_schedule WHERE status = 'Final'
    QUALIFY row_number() OVER (PARTITION BY league_id, season, date_start, away, home ORDER BY src_row) = 1),
opening AS (
    SELECT * FROM numeric_odds
    QUALIFY row_number() OVER (PARTITION BY league_id, season, date_start, away, home ORDER BY src_row) = 1)
SELECT g.src_row, g.league_id, g.season, g.date_start, g.away, g.away_score, g.home, g.home_score,
    g.away_starter, g.home_starter, o.src_row AS odds_row,
    o.ou_line, o.over_odds, o.under_odds, o.away_ml, o.home_ml, o.home_rl_spread, o.rl_away, o.rl_home,
    CASE WHEN g.home_score > g.away_score THEN 1 ELSE 0 END AS home_win,
    CASE WHEN g.date_start < '2025-09-01' THEN 'train' WHEN g.date_start IS NOT NULL THEN 'test' END AS split
FROM games g
LEFT JOIN opening o ON g.league_id = o.league_id AND g.season = o.season
    AND g.date_start IS NOT DISTINCT FROM o.date_start
    AND g.away IS NOT DISTINCT FROM o.away AND g.home IS NOT DISTINCT FROM o.home
