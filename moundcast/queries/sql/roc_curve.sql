-- The origin, then one point per distinct market score.
WITH steps AS (
    SELECT split, row_number() OVER w AS point_no, threshold,
        (sum(sum(label)) OVER w)::BIGINT AS tp, (sum(sum(1 - label)) OVER w)::BIGINT AS fp
    FROM (SELECT split, label, round(score, 9) AS threshold FROM market_baseline WHERE split IS NOT NULL)
    GROUP BY split, threshold
    WINDOW w AS (PARTITION BY split ORDER BY threshold DESC))
SELECT *, tp / max(tp) OVER whole AS tpr, fp / max(fp) OVER whole AS fpr
FROM (SELECT * FROM steps UNION ALL SELECT DISTINCT split, 0, NULL, 0, 0 FROM steps)
WINDOW whole AS (PARTITION BY split)
QUALIFY max(tp) OVER whole > 0 AND max(fp) OVER whole > 0
