-- The 13 statistics after every outing, nulls as 0.
SELECT src_row, pitcher_key, season, game_date, appearance,
    coalesce(COLUMNS('^(era|fip|whip|k9|bb9|hr9|ip)(_per_start|_last3)?$'), 0)
FROM season_to_date_rates JOIN last3_rates USING (src_row, pitcher_key, season, game_date)
