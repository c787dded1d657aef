-- Each side's relief outings of earlier days.
WITH records AS (
    SELECT s.src_row, s.at_home, coalesce(sum(outs), 0)::BIGINT AS relief_outs,
        coalesce(27 * sum(er) / nullif(sum(outs), 0), 0) AS era
    FROM game_sides s
    LEFT JOIN outings_with_outs l ON l.league_id = s.league_id AND l.season = s.season AND l.team = s.team
        AND l.game_date < s.game_date AND gs = 0 AND er IS NOT NULL
    GROUP BY ALL)
SELECT src_row, h.relief_outs AS home_relief_outs, h.era AS home_bullpen_era,
    a.relief_outs AS away_relief_outs, a.era AS away_bullpen_era
FROM records h JOIN records a USING (src_row)
WHERE h.at_home AND NOT a.at_home
