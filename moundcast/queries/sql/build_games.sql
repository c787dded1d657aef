-- Every schedule row with each odds row of the same game.
SELECT s.date_start, s.league_id, s.season, s.src_row, o.src_row AS odds_row, s.start_time, s.away, s.away_score,
    s.home, s.home_score, s.status, s.away_starter, s.home_starter, coalesce(s.save, 'No Save') AS save, s.notes,
    o.ou_line, o.over_odds, o.under_odds, o.away_ml, o.home_ml, o.home_rl_spread, o.rl_away, o.rl_home
FROM timed_schedule s
LEFT JOIN timed_odds o ON s.league_id = o.league_id AND s.season = o.season
    AND s.date_start IS NOT DISTINCT FROM o.date_start
    AND s.away IS NOT DISTINCT FROM o.away AND s.home IS NOT DISTINCT FROM o.home
