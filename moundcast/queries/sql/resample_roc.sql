-- For each of 300 even rates, the last curve point at or before it and the line on to the next one.
WITH stretches AS (
    SELECT *, max(fp) OVER (PARTITION BY split) AS all_fp, lead(fpr) OVER w AS next_fpr, lead(tpr) OVER w AS next_tpr
    FROM roc_curve
    WINDOW w AS (PARTITION BY split ORDER BY point_no)),
grid AS (SELECT split, unnest(range(300)) AS n FROM roc_curve WHERE point_no = 0)
SELECT split, n::INT AS point_no, n / 299 AS fpr,
    CASE WHEN fp * 299 = n * all_fp THEN s.tpr
        ELSE s.tpr + (next_tpr - s.tpr) * (n / 299 - s.fpr) / (next_fpr - s.fpr) END AS tpr
FROM grid JOIN stretches s USING (split)
WHERE fp * 299 <= n * all_fp
QUALIFY row_number() OVER (PARTITION BY split, n ORDER BY s.point_no DESC) = 1
