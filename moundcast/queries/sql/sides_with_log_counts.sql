-- Every side of a finished game with the size of its starter's log: in all, on the day and before it.
SELECT s.src_row, at_home, name, s.season, s.game_date, k.pitcher_key, count(l.src_row) AS log_rows,
    count(*) FILTER (l.game_date = s.game_date) AS that_day, count(*) FILTER (l.game_date < s.game_date) AS earlier
FROM game_sides s
LEFT JOIN starter_name_keys k USING (name)
LEFT JOIN game_logs l ON l.pitcher_key = k.pitcher_key AND l.season = s.season
GROUP BY ALL
