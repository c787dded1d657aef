-- The form that each pitcher's last outing left behind.
SELECT pitcher_key, season, appearance + 1 AS outings, game_date AS last_date,
    era, fip, whip, k9, bb9, hr9, ip_per_start,
    era_last3, whip_last3, k9_last3, bb9_last3, hr9_last3, ip_last3
FROM form_after_outings
QUALIFY appearance = max(appearance) OVER (PARTITION BY pitcher_key, season)
