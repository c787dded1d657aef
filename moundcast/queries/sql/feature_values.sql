-- One row per finished game and feature.
SELECT split, home_win, feature, value
FROM (SELECT split, f.* FROM build_game_features f JOIN final_games USING (src_row))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_before$')))
