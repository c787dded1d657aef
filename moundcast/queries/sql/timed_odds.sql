-- Odds rows with their start.
SELECT o.*, game_date + since_midnight AS date_start FROM betting_odds o LEFT JOIN clock_times USING (start_time)
