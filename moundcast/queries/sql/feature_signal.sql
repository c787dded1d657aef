-- Each feature against the result of the training games; the AUC comes from the rank sum of the wins.
WITH ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM (SELECT feature, home_win, coalesce(value, 0) AS value FROM feature_values WHERE split = 'train')
    WINDOW w AS (PARTITION BY feature ORDER BY round(value, 9)))
SELECT feature, count(*) AS games, avg(value) FILTER (home_win = 1) AS mean_if_win,
    avg(value) FILTER (home_win = 0) AS mean_if_loss,
    CASE WHEN min(value) < max(value) AND min(home_win) < max(home_win) THEN corr(value, home_win) END AS correlation,
    (sum(home_win * mean_rank) - sum(home_win) * (sum(home_win) + 1) / 2)
        / nullif(sum(home_win) * sum(1 - home_win), 0) AS auc
FROM ranked
GROUP BY feature
