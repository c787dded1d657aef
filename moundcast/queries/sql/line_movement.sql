-- The first and the last full quote of every finished game that has two different ones.
WITH implied AS (
    SELECT *, CASE WHEN home_ml < 0 THEN -home_ml / (100 - home_ml) ELSE 100 / (home_ml + 100) END AS p_home,
        CASE WHEN away_ml < 0 THEN -away_ml / (100 - away_ml) ELSE 100 / (away_ml + 100) END AS p_away,
        p_home / (p_home + p_away) AS score
    FROM numeric_odds WHERE home_ml + away_ml IS NOT NULL
    QUALIFY src_row = min(src_row) OVER (PARTITION BY league_id, season, date_start, away, home, home_ml, away_ml)),
games AS (
    SELECT g.src_row, g.season, home_win, list(score ORDER BY o.src_row) AS scores
    FROM final_games g
    JOIN implied o ON g.league_id = o.league_id AND g.season = o.season
        AND g.date_start IS NOT DISTINCT FROM o.date_start
        AND g.away IS NOT DISTINCT FROM o.away AND g.home IS NOT DISTINCT FROM o.home
    GROUP BY ALL)
SELECT season, count(*) AS games, avg(abs(scores[-1] - scores[1])) AS mean_move,
    count(*) FILTER ((scores[1] > 0.5) <> (scores[-1] > 0.5)) AS picks_changed,
    avg((scores[1] - home_win) ** 2) AS opening_brier, avg((scores[-1] - home_win) ** 2) AS closing_brier
FROM games
WHERE len(scores) > 1
GROUP BY season
