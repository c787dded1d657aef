-- The market's picks and scores by week.
SELECT date_trunc('week', date_start)::DATE AS week_start, count(*) AS games,
    count(*) FILTER (prediction = label) AS correct, correct / games AS accuracy, avg((score - label) ** 2) AS brier
FROM market_baseline JOIN final_games USING (src_row)
WHERE date_start IS NOT NULL
GROUP BY week_start
