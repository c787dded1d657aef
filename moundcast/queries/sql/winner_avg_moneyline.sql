-- Each team's mean moneyline in its wins.
SELECT league_id, season, team, count(*) AS wins, count(ml) AS priced_wins,
    count(*) FILTER (ml > 0) AS underdog_wins, avg(ml) AS avg_winning_ml
FROM game_sides WHERE team IS NOT NULL AND runs > runs_against GROUP BY ALL
