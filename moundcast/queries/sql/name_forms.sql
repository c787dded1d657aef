-- The log key and the slug of every name on the schedule, in the register or on the override list.
WITH known AS (
    SELECT unnest([home_starter, away_starter]) AS name FROM game_schedule
    UNION SELECT name_first || ' ' || name_last FROM players
    UNION SELECT name FROM slug_overrides),
folded AS (
    SELECT name, translate(strip_accents(name), 'øØłŁđĐ', 'oOlLdD')
        .replace('ß', 'ss').replace('ẞ', 'SS').replace('æ', 'ae').replace('Æ', 'AE')
        .replace('œ', 'oe').replace('Œ', 'OE') AS plain
    FROM known WHERE name IS NOT NULL)
SELECT name, regexp_replace(plain, '[^A-Za-z0-9_-]', '_', 'g') AS pitcher_key,
    trim(regexp_replace(lower(plain), '[^a-z0-9]+', '-', 'g'), '-') AS slug
FROM folded
