-- Every finished game once from each side's point of view.
SELECT src_row, league_id, season, date_start::DATE AS game_date, true AS at_home, home AS team, away AS opponent,
    home_score AS runs, away_score AS runs_against, home_ml AS ml, away_ml AS opponent_ml, home_starter AS name
FROM final_games
UNION ALL
SELECT src_row, league_id, season, date_start::DATE, false, away, home,
    away_score, home_score, away_ml, home_ml, away_starter
FROM final_games
