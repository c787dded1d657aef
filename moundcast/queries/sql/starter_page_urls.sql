-- Each starter's page address per season.
SELECT name, season, k.pitcher_key,
    CASE WHEN o.slug IS NOT NULL THEN 'override' WHEN player_id IS NOT NULL THEN 'register' ELSE 'none' END AS source,
    coalesce(o.slug, k.slug || '-' || player_id) AS page_slug,
    'https://stats.example/player/' || page_slug || '?stats=gamelogs&season=' || season AS url
FROM (SELECT DISTINCT unnest([home_starter, away_starter]) AS name, season FROM game_schedule)
JOIN starter_name_keys k USING (name)
JOIN resolve_player_ids USING (name)
LEFT JOIN slug_overrides o USING (name)
