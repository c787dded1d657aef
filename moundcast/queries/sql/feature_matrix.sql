-- Model inputs: 26 values, then the home indicators, then the away indicators.
WITH homes AS (
    SELECT home, row_number() OVER (ORDER BY home) AS n FROM final_games WHERE home IS NOT NULL GROUP BY home),
aways AS (
    SELECT away, row_number() OVER (ORDER BY away) AS n FROM final_games WHERE away IS NOT NULL GROUP BY away)
SELECT src_row, split, g.home_win AS label,
    list_transform([
        home_era_before, home_fip_before, home_whip_before, home_k9_before,
        home_bb9_before, home_hr9_before, home_ip_per_start_before, away_era_before,
        away_fip_before, away_whip_before, away_k9_before, away_bb9_before,
        away_hr9_before, away_ip_per_start_before, home_era_last3_before, home_whip_last3_before,
        home_k9_last3_before, home_bb9_last3_before, home_hr9_last3_before, home_ip_last3_before,
        away_era_last3_before, away_whip_last3_before, away_k9_last3_before, away_bb9_last3_before,
        away_hr9_last3_before, away_ip_last3_before
    ], lambda value: coalesce(value, 0)) AS pitcher_values,
    (25 + homes.n)::INT AS home_position,
    (25 + (SELECT count(*) FROM homes) + aways.n)::INT AS away_position,
    (26 + (SELECT count(*) FROM homes) + (SELECT count(*) FROM aways))::INT AS width
FROM final_games g
JOIN build_game_features USING (src_row)
LEFT JOIN homes ON homes.home = g.home
LEFT JOIN aways ON aways.away = g.away
WHERE split IS NOT NULL
