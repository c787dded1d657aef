-- Running totals and rates through every outing.
WITH totals AS (
    SELECT src_row, pitcher_key, season, game_date, row_number() OVER w - 1 AS appearance,
        (sum(outs) OVER w)::BIGINT AS cum_outs,
        CASE WHEN er IS NOT NULL THEN sum(er) OVER w END::BIGINT AS cum_er,
        CASE WHEN so IS NOT NULL THEN sum(so) OVER w END::BIGINT AS cum_so,
        CASE WHEN bb IS NOT NULL THEN sum(bb) OVER w END::BIGINT AS cum_bb,
        CASE WHEN hr IS NOT NULL THEN sum(hr) OVER w END::BIGINT AS cum_hr,
        CASE WHEN h IS NOT NULL THEN sum(h) OVER w END::BIGINT AS cum_h,
        CASE WHEN gs IS NOT NULL THEN sum(gs) OVER w END::BIGINT AS cum_gs,
        cum_outs / 3 AS innings
    FROM outings_with_outs
    WINDOW w AS (PARTITION BY pitcher_key, season ORDER BY game_date, src_row))
SELECT * EXCLUDE (innings),
    9 * cum_er / nullif(innings, 0) AS era,
    (13 * cum_hr + 3 * cum_bb - 2 * cum_so) / nullif(innings, 0) + 3.1 AS fip,
    (cum_h + cum_bb) / nullif(innings, 0) AS whip,
    9 * cum_so / nullif(innings, 0) AS k9,
    9 * cum_bb / nullif(innings, 0) AS bb9,
    9 * cum_hr / nullif(innings, 0) AS hr9,
    innings / nullif(cum_gs, 0) AS ip_per_start
FROM totals
