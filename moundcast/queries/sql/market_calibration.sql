-- Priced games by the tenth in which their score falls.
SELECT season, least(floor(10 * round(score, 9)), 9)::INT AS bin, count(*) AS games, avg(score) AS mean_score,
    avg(label) AS home_win_share, avg((score - label) ** 2) AS brier,
    avg(-ln(CASE WHEN label = 1 THEN score ELSE 1 - score END)) AS log_loss
FROM market_baseline JOIN final_games USING (src_row)
WHERE home_ml IS NOT NULL AND away_ml IS NOT NULL
GROUP BY ALL
