-- Each team's mean moneyline.
SELECT league_id, season, team, count(*) AS games, count(ml) AS priced_games,
    count(*) FILTER (ml < opponent_ml) AS favored_games, avg(ml) AS avg_ml
FROM game_sides WHERE team IS NOT NULL GROUP BY ALL
