-- The first scheduled row of each game that has no final row.
SELECT * EXCLUDE (status)
FROM schedule_with_latest_form
WINDOW game AS (PARTITION BY league_id, season, date_start, away, home)
QUALIFY src_row = min(src_row) FILTER (status = 'Scheduled') OVER game
    AND count(*) FILTER (status = 'Final') OVER game = 0
