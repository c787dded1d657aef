-- Schedule rows that have a start, with the form of each starter's last outing before that day.
WITH latest AS (
    SELECT s.src_row AS schedule_row, name, f.*
    FROM (SELECT src_row, season, date_start, unnest([home_starter, away_starter]) AS name FROM timed_schedule) s
    JOIN starter_name_keys k USING (name)
    JOIN form_after_outings f
        ON f.pitcher_key = k.pitcher_key AND f.season = s.season AND f.game_date < s.date_start::DATE
    QUALIFY row_number() OVER (PARTITION BY s.src_row, name ORDER BY appearance DESC) = 1)
SELECT g.src_row, league_id, g.season, date_start, away, home, away_starter, home_starter, status,
    coalesce(h.era, 0) AS home_era_before, coalesce(h.fip, 0) AS home_fip_before,
    coalesce(h.whip, 0) AS home_whip_before, coalesce(h.k9, 0) AS home_k9_before,
    coalesce(h.bb9, 0) AS home_bb9_before, coalesce(h.hr9, 0) AS home_hr9_before,
    coalesce(h.ip_per_start, 0) AS home_ip_per_start_before, coalesce(h.era_last3, 0) AS home_era_last3_before,
    coalesce(h.whip_last3, 0) AS home_whip_last3_before, coalesce(h.k9_last3, 0) AS home_k9_last3_before,
    coalesce(h.bb9_last3, 0) AS home_bb9_last3_before, coalesce(h.hr9_last3, 0) AS home_hr9_last3_before,
    coalesce(h.ip_last3, 0) AS home_ip_last3_before, coalesce(a.era, 0) AS away_era_before,
    coalesce(a.fip, 0) AS away_fip_before, coalesce(a.whip, 0) AS away_whip_before,
    coalesce(a.k9, 0) AS away_k9_before, coalesce(a.bb9, 0) AS away_bb9_before,
    coalesce(a.hr9, 0) AS away_hr9_before, coalesce(a.ip_per_start, 0) AS away_ip_per_start_before,
    coalesce(a.era_last3, 0) AS away_era_last3_before, coalesce(a.whip_last3, 0) AS away_whip_last3_before,
    coalesce(a.k9_last3, 0) AS away_k9_last3_before, coalesce(a.bb9_last3, 0) AS away_bb9_last3_before,
    coalesce(a.hr9_last3, 0) AS away_hr9_last3_before, coalesce(a.ip_last3, 0) AS away_ip_last3_before
FROM timed_schedule g
LEFT JOIN latest h ON h.schedule_row = g.src_row AND h.name = home_starter
LEFT JOIN latest a ON a.schedule_row = g.src_row AND a.name = away_starter
WHERE date_start IS NOT NULL
