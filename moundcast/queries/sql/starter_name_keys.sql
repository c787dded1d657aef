-- The distinct starters with their keys.
WITH listed AS (
    SELECT name, count(*) AS listings, list_filter(
        regexp_extract_all(name, '[^\s\pZ]+'),
        lambda word: rtrim(lower(word), '.') NOT IN ('jr', 'sr', 'ii', 'iii', 'iv', 'v')) AS words
    FROM (SELECT unnest([home_starter, away_starter]) AS name FROM game_schedule)
    GROUP BY name)
SELECT name, listings, pitcher_key, slug, words[1] AS lookup_first, words[-1] AS lookup_last
FROM listed JOIN name_forms USING (name)
