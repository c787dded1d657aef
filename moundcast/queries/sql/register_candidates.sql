-- Every register entry that matches a starter's lookup words.
SELECT name, src_row, player_id
FROM starter_name_keys
JOIN players ON lower(name_first) = lower(lookup_first) AND lower(name_last) = lower(lookup_last)
