-- The AUC from the rank sum of the positives, tied scores sharing their mean rank.
WITH scoped AS (
    SELECT split, scope, CASE WHEN scope = 'league' THEN league_id END AS league_id, label, round(score, 9) AS score
    FROM (SELECT *, unnest(['league', 'all']) AS scope FROM market_baseline JOIN final_games USING (src_row, split))),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank FROM scoped
    WINDOW w AS (PARTITION BY split, scope, league_id ORDER BY score))
SELECT split, scope, league_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY split, scope, league_id
