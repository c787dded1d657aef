-- Rates over every outing and the two before it.
SELECT src_row, pitcher_key, season, game_date,
    9 * er / nullif(outs / 3, 0) AS era_last3,
    (h + bb) / nullif(outs / 3, 0) AS whip_last3,
    9 * so / nullif(outs / 3, 0) AS k9_last3,
    9 * bb / nullif(outs / 3, 0) AS bb9_last3,
    9 * hr / nullif(outs / 3, 0) AS hr9_last3,
    outs / 3 AS ip_last3
FROM last3_totals
