-- The features over all log rows, and which games the rows loaded since 15 September 2025 can reach.
WITH reached AS (
    SELECT s.src_row
    FROM game_sides s JOIN starter_name_keys USING (name) JOIN game_logs l USING (pitcher_key, season)
    WHERE l.loaded_at >= '2025-09-15' AND l.game_date <= s.game_date)
SELECT src_row, league_id, season, home_win, src_row IN (SELECT src_row FROM reached) AS affected, COLUMNS('_before$')
FROM build_game_features
