-- The nearest register entry for each unknown name, found by comparing it with all of them.
WITH unknown AS (
    SELECT name, slug FROM starter_name_keys JOIN resolve_player_ids USING (name) ANTI JOIN slug_overrides USING (name)
    WHERE status = 'not_found'),
entries AS (SELECT src_row, player_id, slug FROM players JOIN name_forms ON name = name_first || ' ' || name_last)
SELECT name, player_id, levenshtein(u.slug, e.slug)::INT AS distance, u.slug || '-' || player_id AS suggested_slug
FROM unknown u LEFT JOIN entries e ON u.slug <> '' AND e.slug <> '' AND levenshtein(u.slug, e.slug) <= 2
QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, src_row) = 1
