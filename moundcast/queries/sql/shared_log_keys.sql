-- Log keys that several names fall on.
SELECT pitcher_key, list(name ORDER BY name) AS names, count(*) AS name_count, sum(listings)::BIGINT AS listings,
    count(DISTINCT player_id) AS player_ids, count(DISTINCT player_id) > 1 AS conflict
FROM starter_name_keys JOIN resolve_player_ids USING (name)
GROUP BY pitcher_key
HAVING count(*) > 1
