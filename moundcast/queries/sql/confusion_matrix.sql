-- The market's picks against the results.
SELECT split, count(*) AS games,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    (tn + tp) / games AS accuracy, (fp + tp) / games AS home_pick_share, (fn + tp) / games AS home_win_share
FROM market_baseline WHERE split IS NOT NULL GROUP BY split
