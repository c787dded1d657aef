-- Runs of three or more outings with the same form.
WITH forms AS (
    SELECT src_row, s.pitcher_key, s.season, s.game_date, appearance,
        CASE sign(er * cum_outs - cum_er * outs) * sign(cum_outs) * sign(outs)
            WHEN -1 THEN 'hot' WHEN 1 THEN 'slump' END AS form
    FROM season_to_date_rates s JOIN last3_totals USING (src_row)),
runs AS (
    SELECT *, appearance - row_number() OVER (PARTITION BY pitcher_key, season, form ORDER BY appearance) AS run
    FROM forms WHERE form IS NOT NULL)
SELECT arg_min(src_row, appearance) AS first_row, pitcher_key, season, form,
    min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS outings
FROM runs
GROUP BY pitcher_key, season, form, run
HAVING count(*) >= 3
