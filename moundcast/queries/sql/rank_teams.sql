-- Teams ranked by market strength and checked against the playoff list.
WITH ranked AS (
    SELECT league_id, season, team, strength,
        (row_number() OVER (PARTITION BY league_id, season ORDER BY round(strength, 9) DESC, team))::INT AS rank,
        (row_number() OVER (PARTITION BY league_id, season ORDER BY round(strength, 9), team DESC))::INT
            AS rank_from_bottom
    FROM team_strength),
fields AS (
    SELECT league_id, season, list(DISTINCT team) AS teams FROM playoff_teams WHERE team IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT ranked.*, coalesce(len(teams), 0)::INT AS field_size, rank <= field_size AS picked,
        coalesce(list_contains(teams, team), false) AS actual
    FROM ranked LEFT JOIN fields USING (league_id, season))
SELECT *, (count(*) FILTER (picked AND actual) OVER (PARTITION BY league_id, season))::INT AS hits FROM judged
