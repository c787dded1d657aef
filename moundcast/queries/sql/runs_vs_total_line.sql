-- Total runs against each over/under line.
SELECT ou_line, count(*) AS games, avg(total) AS avg_runs, avg(abs(total - ou_line)) AS mean_abs_error,
    count(*) FILTER (total > ou_line) AS overs, count(*) FILTER (total < ou_line) AS unders,
    count(*) FILTER (total = ou_line) AS pushes
FROM (SELECT ou_line, home_score + away_score AS total FROM final_games)
WHERE total + ou_line IS NOT NULL
GROUP BY ou_line
