-- Starters without a stored log, and the fetches of their address.
SELECT name, season, pitcher_key, url, count(page_id) AS fetches, max(fetched_at) AS last_fetched_at
FROM starter_page_urls
ANTI JOIN game_logs USING (pitcher_key, season)
LEFT JOIN player_pages USING (url)
GROUP BY ALL
