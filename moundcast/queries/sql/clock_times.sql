-- Every readable start time, as the time since midnight.
WITH parts AS (
    SELECT start_time, regexp_extract(
        upper(trim(start_time, ' ')), '^(\d\d?):([0-5]\d)(?::([0-5]\d))?(?: ?([AP])M)?$', ['h', 'm', 's', 'half']) AS t
    FROM (SELECT start_time FROM game_schedule UNION SELECT start_time FROM betting_odds)),
hours AS (SELECT *, try_cast(t.h AS INT) AS h FROM parts)
SELECT start_time, to_seconds(
    3600 * CASE t.half WHEN 'A' THEN h % 12 WHEN 'P' THEN h % 12 + 12 ELSE h END
    + 60 * try_cast(t.m AS INT) + coalesce(try_cast(t.s AS INT), 0)) AS since_midnight
FROM hours
WHERE CASE WHEN t.half = '' THEN h <= 23 ELSE h BETWEEN 1 AND 12 END
