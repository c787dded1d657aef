-- Every name with all the names that can be reached from it.
WITH RECURSIVE links AS (
    SELECT a.name, b.name AS other FROM starter_name_keys a JOIN starter_name_keys b USING (slug) WHERE slug <> ''
    UNION
    SELECT a.name, b.name FROM register_candidates a JOIN register_candidates b USING (player_id)),
reached AS (
    SELECT name, name AS other FROM starter_name_keys
    UNION
    SELECT r.name, l.other FROM reached r JOIN links l ON l.name = r.other)
SELECT r.name, first(other ORDER BY listings DESC, other) AS canonical_name, count(*) AS group_size,
    sum(listings)::BIGINT AS group_listings
FROM reached r JOIN starter_name_keys k ON k.name = r.other
GROUP BY r.name
