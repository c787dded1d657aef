-- Finished games with what each starter brought into their first outing of that day.
WITH form AS (
    SELECT name, p.* FROM pregame_features p JOIN starter_name_keys USING (pitcher_key)
    QUALIFY row_number() OVER (PARTITION BY name, season, game_date ORDER BY src_row) = 1)
SELECT g.src_row, league_id, g.season, date_start, away, away_score, home, home_score, away_starter, home_starter,
    away_ml, home_ml, home_win,
    h.era_before AS home_era_before, h.fip_before AS home_fip_before,
    h.whip_before AS home_whip_before, h.k9_before AS home_k9_before,
    h.bb9_before AS home_bb9_before, h.hr9_before AS home_hr9_before,
    h.ip_per_start_before AS home_ip_per_start_before, h.era_last3_before AS home_era_last3_before,
    h.whip_last3_before AS home_whip_last3_before, h.k9_last3_before AS home_k9_last3_before,
    h.bb9_last3_before AS home_bb9_last3_before, h.hr9_last3_before AS home_hr9_last3_before,
    h.ip_last3_before AS home_ip_last3_before, a.era_before AS away_era_before,
    a.fip_before AS away_fip_before, a.whip_before AS away_whip_before,
    a.k9_before AS away_k9_before, a.bb9_before AS away_bb9_before,
    a.hr9_before AS away_hr9_before, a.ip_per_start_before AS away_ip_per_start_before,
    a.era_last3_before AS away_era_last3_before, a.whip_last3_before AS away_whip_last3_before,
    a.k9_last3_before AS away_k9_last3_before, a.bb9_last3_before AS away_bb9_last3_before,
    a.hr9_last3_before AS away_hr9_last3_before, a.ip_last3_before AS away_ip_last3_before
FROM final_games g
LEFT JOIN form h ON h.name = home_starter AND h.season = g.season AND h.game_date = date_start::DATE
LEFT JOIN form a ON a.name = away_starter AND a.season = g.season AND a.game_date = date_start::DATE
