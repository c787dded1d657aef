-- The last schedule row of every game, with its first and last moneylines.
WITH games AS (
    SELECT * FROM timed_schedule
    QUALIFY row_number() OVER (PARTITION BY league_id, season, date_start, away, home ORDER BY src_row DESC) = 1)
SELECT g.src_row, g.league_id, g.season, g.date_start, g.away, away_score, g.home, home_score, status,
    count(o.src_row) AS quotes,
    first(away_ml ORDER BY o.src_row) AS open_away_ml, first(home_ml ORDER BY o.src_row) AS open_home_ml,
    last(away_ml ORDER BY o.src_row) AS last_away_ml, last(home_ml ORDER BY o.src_row) AS last_home_ml
FROM games g
LEFT JOIN numeric_odds o ON g.league_id = o.league_id AND g.season = o.season
    AND g.date_start IS NOT DISTINCT FROM o.date_start
    AND g.away IS NOT DISTINCT FROM o.away AND g.home IS NOT DISTINCT FROM o.home
GROUP BY ALL
