-- How many of each starter's games the log has.
SELECT name, season, pitcher_key, count(*) AS starts, log_rows, count(*) FILTER (that_day > 0) AS covered_starts,
    CASE WHEN log_rows = 0 THEN 'no_log' WHEN covered_starts = starts THEN 'complete' ELSE 'partial' END AS status
FROM sides_with_log_counts
WHERE name IS NOT NULL
GROUP BY name, season, pitcher_key, log_rows
