-- What the moneylines imply.
SELECT src_row, split, home_win AS label,
    coalesce(CASE WHEN home_ml < 0 THEN -home_ml / (100 - home_ml) ELSE 100 / (home_ml + 100) END, 0.5) AS p_home,
    coalesce(CASE WHEN away_ml < 0 THEN -away_ml / (100 - away_ml) ELSE 100 / (away_ml + 100) END, 0.5) AS p_away,
    p_home + p_away AS book_total, p_home / book_total AS score, (p_home > p_away)::INT AS prediction
FROM final_games
