-- Schedule rows with their start.
SELECT s.*, game_date + since_midnight AS date_start FROM game_schedule s LEFT JOIN clock_times USING (start_time)
