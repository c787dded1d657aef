-- Odds rows with their prices and lines as numbers.
SELECT src_row, league_id, season, date_start, away, home,
    CASE WHEN isfinite(ou_line) THEN ou_line END AS ou_line,
    CASE WHEN isfinite(home_rl_spread) THEN home_rl_spread END AS home_rl_spread,
    try_cast(regexp_extract(COLUMNS('_odds$|_ml$|^rl_'), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)
FROM timed_odds
