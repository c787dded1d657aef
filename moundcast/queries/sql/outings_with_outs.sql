-- Log rows with their innings as outs.
SELECT *, CASE WHEN isfinite(ip) THEN 3 * trunc(ip) + round_even(10 * (ip - trunc(ip)), 0) ELSE 0 END::BIGINT AS outs
FROM game_logs
