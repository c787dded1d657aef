-- Sides counted by how much was known about their starter.
SELECT season, date_trunc('month', game_date)::DATE AS month, count(*) AS sides,
    count(*) FILTER (name IS NULL) AS no_starter,
    count(*) FILTER (name IS NOT NULL AND log_rows = 0) AS no_log,
    count(*) FILTER (log_rows > 0 AND that_day = 0) AS no_outing,
    count(*) FILTER (that_day > 0 AND earlier = 0) AS first_outing,
    count(*) FILTER (that_day > 0 AND earlier IN (1, 2)) AS short_history,
    count(*) FILTER (that_day > 0 AND earlier >= 3) AS full_history
FROM sides_with_log_counts
WHERE game_date IS NOT NULL
GROUP BY ALL
