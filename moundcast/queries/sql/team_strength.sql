-- Each team's market chances, summed and averaged.
SELECT league_id, season, team, count(*) AS games, count(*) FILTER (runs > runs_against) AS wins,
    sum(CASE WHEN at_home THEN score ELSE 1 - score END) AS expected_wins, expected_wins / games AS strength
FROM game_sides JOIN market_baseline USING (src_row)
WHERE team IS NOT NULL
GROUP BY league_id, season, team
