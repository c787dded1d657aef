-- Each team's games and wins at home and away.
SELECT league_id, season, team, count(*) FILTER (at_home) AS home_games, count(*) FILTER (NOT at_home) AS away_games,
    count(*) FILTER (at_home AND runs > runs_against) AS home_wins,
    count(*) FILTER (NOT at_home AND runs > runs_against) AS away_wins,
    home_wins / nullif(home_wins + away_wins, 0) AS home_share
FROM game_sides WHERE team IS NOT NULL GROUP BY league_id, season, team
