-- Each side's record in its games of earlier days.
WITH records AS (
    SELECT s.src_row, s.at_home, count(p.src_row) AS games, coalesce(avg(p.runs), 0) AS runs,
        coalesce(avg((p.runs > p.runs_against)::INT), 0) AS win_share
    FROM game_sides s
    LEFT JOIN game_sides p ON p.league_id = s.league_id AND p.season = s.season AND p.team = s.team
        AND p.game_date < s.game_date AND p.runs + p.runs_against IS NOT NULL
    GROUP BY ALL)
SELECT src_row, h.games AS home_games_before, h.runs AS home_runs_before, h.win_share AS home_win_share_before,
    a.games AS away_games_before, a.runs AS away_runs_before, a.win_share AS away_win_share_before
FROM records h JOIN records a USING (src_row)
WHERE h.at_home AND NOT a.at_home
