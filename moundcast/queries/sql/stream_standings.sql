-- Each team's record in its finished games that have both scores.
SELECT league_id, season, team, count(*) FILTER (s.runs > s.runs_against) AS wins,
    count(*) FILTER (s.runs < s.runs_against) AS losses, count(*) FILTER (s.runs = s.runs_against) AS ties,
    sum(s.runs)::BIGINT AS runs_for, sum(s.runs_against)::BIGINT AS runs_against
FROM game_sides s
WHERE team IS NOT NULL AND s.runs + s.runs_against IS NOT NULL
GROUP BY ALL
