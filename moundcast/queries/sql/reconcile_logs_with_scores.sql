-- Each team's finished games and logged outings, day by day.
WITH played AS (
    SELECT league_id, season, date_start::DATE AS game_date, unnest([home, away]) AS team,
        unnest([away_score, home_score]) AS allowed
    FROM final_games),
scores AS (
    SELECT league_id, season, game_date, team, count(*) AS n_games,
        CASE WHEN count(allowed) = count(*) THEN sum(allowed)::BIGINT END AS runs_against
    FROM played GROUP BY league_id, season, game_date, team),
logged AS (
    SELECT league_id, season, game_date, team, count(*) AS n_outings, count(*) FILTER (gs = 1) AS n_starts,
        CASE WHEN count(r) = count(*) THEN sum(r)::BIGINT END AS runs_logged
    FROM game_logs GROUP BY league_id, season, game_date, team)
SELECT coalesce(s.league_id, l.league_id) AS league_id, coalesce(s.season, l.season) AS season,
    coalesce(s.game_date, l.game_date) AS game_date, coalesce(s.team, l.team) AS team,
    coalesce(n_games, 0) AS games, runs_against, coalesce(n_outings, 0) AS outings,
    coalesce(n_starts, 0) AS starts, runs_logged,
    CASE WHEN n_games IS NULL THEN 'no_game' WHEN n_outings IS NULL THEN 'no_log'
        WHEN n_starts <> n_games THEN 'starts_differ' WHEN runs_against + runs_logged IS NULL THEN 'runs_unknown'
        WHEN runs_against <> runs_logged THEN 'runs_differ' ELSE 'ok' END AS status
FROM scores s
FULL JOIN logged l ON s.league_id = l.league_id AND s.season = l.season
    AND s.game_date = l.game_date AND s.team IS NOT DISTINCT FROM l.team
