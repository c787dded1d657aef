-- Each starter's first candidate in the register.
SELECT name, arg_min(player_id, src_row) AS player_id, count(DISTINCT player_id) AS candidates,
    CASE candidates WHEN 0 THEN 'not_found' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status
FROM starter_name_keys LEFT JOIN register_candidates USING (name)
GROUP BY name
