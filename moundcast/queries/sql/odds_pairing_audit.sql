-- Each game's own odds row against the first one that pairing by position gives it.
WITH firsts AS (SELECT src_row, min(odds_row) AS slot_row FROM build_games_by_position GROUP BY src_row),
picks AS (
    SELECT f.src_row, slot_row,
        (coalesce(CASE WHEN home_ml < 0 THEN -home_ml / (100 - home_ml) ELSE 100 / (home_ml + 100) END, 0.5)
         > coalesce(CASE WHEN away_ml < 0 THEN -away_ml / (100 - away_ml) ELSE 100 / (away_ml + 100) END, 0.5)
        )::INT AS slot_pick
    FROM firsts f LEFT JOIN numeric_odds o ON o.src_row = slot_row)
SELECT league_id, season, count(*) AS games, count(*) FILTER (odds_row IS DISTINCT FROM slot_row) AS mispaired,
    count(*) FILTER (prediction <> slot_pick) AS picks_changed, count(*) FILTER (prediction = label) AS correct_own,
    count(*) FILTER (slot_pick = label) AS correct_positional
FROM final_games JOIN market_baseline USING (src_row) JOIN picks USING (src_row)
GROUP BY ALL
