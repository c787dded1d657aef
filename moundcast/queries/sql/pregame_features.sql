-- The 13 statistics of the preceding outing.
SELECT src_row, pitcher_key, season, game_date,
    lag(era, 1, 0) OVER w AS era_before,
    lag(fip, 1, 0) OVER w AS fip_before,
    lag(whip, 1, 0) OVER w AS whip_before,
    lag(k9, 1, 0) OVER w AS k9_before,
    lag(bb9, 1, 0) OVER w AS bb9_before,
    lag(hr9, 1, 0) OVER w AS hr9_before,
    lag(ip_per_start, 1, 0) OVER w AS ip_per_start_before,
    lag(era_last3, 1, 0) OVER w AS era_last3_before,
    lag(whip_last3, 1, 0) OVER w AS whip_last3_before,
    lag(k9_last3, 1, 0) OVER w AS k9_last3_before,
    lag(bb9_last3, 1, 0) OVER w AS bb9_last3_before,
    lag(hr9_last3, 1, 0) OVER w AS hr9_last3_before,
    lag(ip_last3, 1, 0) OVER w AS ip_last3_before
FROM form_after_outings
WINDOW w AS (PARTITION BY pitcher_key, season ORDER BY game_date, src_row)
