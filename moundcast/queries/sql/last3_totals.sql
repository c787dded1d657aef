-- The sums over every outing and the two before it.
SELECT src_row, pitcher_key, season, game_date,
    CASE WHEN count(outs) OVER w = 3 THEN sum(outs) OVER w END::BIGINT AS outs,
    CASE WHEN count(er) OVER w = 3 THEN sum(er) OVER w END::BIGINT AS er,
    CASE WHEN count(so) OVER w = 3 THEN sum(so) OVER w END::BIGINT AS so,
    CASE WHEN count(bb) OVER w = 3 THEN sum(bb) OVER w END::BIGINT AS bb,
    CASE WHEN count(hr) OVER w = 3 THEN sum(hr) OVER w END::BIGINT AS hr,
    CASE WHEN count(h) OVER w = 3 THEN sum(h) OVER w END::BIGINT AS h
FROM outings_with_outs
WINDOW w AS (PARTITION BY pitcher_key, season ORDER BY game_date, src_row ROWS 2 PRECEDING)
