-- One unit on every bet that could be placed.
WITH offered AS (
    SELECT season, 'home_ml' AS kind, home_ml AS price, (home_score - away_score)::DOUBLE AS margin FROM final_games
    UNION ALL SELECT season, 'away_ml', away_ml, away_score - home_score FROM final_games
    UNION ALL SELECT season, 'over_odds', over_odds, home_score + away_score - ou_line FROM final_games
    UNION ALL SELECT season, 'under_odds', under_odds, ou_line - (home_score + away_score) FROM final_games
    UNION ALL SELECT season, 'rl_home', rl_home, home_score + home_rl_spread - away_score FROM final_games
    UNION ALL SELECT season, 'rl_away', rl_away, away_score - (home_score + home_rl_spread) FROM final_games)
SELECT season, kind, count(*) AS bets, count(*) FILTER (margin > 0) AS won, count(*) FILTER (margin = 0) AS pushed,
    sum(CASE WHEN margin < 0 THEN -1 WHEN margin = 0 THEN 0 WHEN price > 0 THEN price / 100 ELSE -100 / price END)
        AS profit,
    profit / bets AS roi
FROM offered
WHERE abs(price) >= 100 AND margin IS NOT NULL
GROUP BY season, kind
